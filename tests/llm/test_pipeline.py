import json
import struct
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm import bpe, queries
from tablewright.llm.secret_scan import find_secrets
from tablewright.sources.tables import read_table, write_table
from tests.llm.corpus import with_conflicting_columns
from tests.llm.test_simhash import brute_force_clusters
from tests.support import assert_rows_equal, rows_of, write_tables


def run_stages(spark, docs, output_dir):
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, "unused"), str(output_dir / name))
        yield docs


def test_each_stage_transforms_previous_stage_output(
    spark, sample_dir, sample_docs, tmp_path
):
    results = run_stages(spark, read_table(spark, sample_dir, "documents"), tmp_path)
    filtered, deduped, redacted, mixed, tokenized = map(rows_of, results)
    assert set(filtered) <= {tuple(vars(doc).values()) for doc in sample_docs}
    assert len(filtered) >= 0.98 * sum(bool(doc.text) for doc in sample_docs)
    assert_rows_equal(
        deduped,
        [
            row
            for row, (doc_id, _, min_id) in zip(
                filtered, brute_force_clusters(filtered)
            )
            if doc_id == min_id
        ],
    )

    unredacted = {row[0]: row for row in deduped}
    assert len(redacted) == len(deduped) and any(
        find_secrets(row[1]) for row in deduped
    )
    for row in redacted:
        assert not find_secrets(row[1])
        assert (
            row[4] == len(row[1])
            if find_secrets(unredacted[row[0]][1])
            else row == unredacted[row[0]]
        )

    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}
    words_before, words_after = (
        sum(len(row[1].split()) for row in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.02)

    reference_tokenizer = Tokenizer.from_str(
        json.dumps(bpe.load_tokenizer(queries.TOKENIZER))
    )
    token_ids = {
        row[0]: reference_tokenizer.encode(row[1], add_special_tokens=False).ids
        for row in set(mixed)
    }
    expected = [
        (row[0], struct.pack(f"<{len(token_ids[row[0]])}I", *token_ids[row[0]]))
        for row in mixed
    ]
    assert_rows_equal([(row[0], row[-1]) for row in tokenized], expected)


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_each_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, odd_docs, odd_rows, name, stage
):
    docs = with_conflicting_columns(
        odd_docs,
        "score",
        "lang_pred",
        "fingerprint",
        "redacted",
        "n_masks",
        "copies",
        "packed_ids",
    )
    result = stage(spark, docs, "unused")
    if name == "bpe_encoding":
        assert len(rows_of(result)) == len(odd_rows)
    else:
        rows = rows_of(result)
        assert result.dtypes == docs.dtypes and len(rows) > 50
        assert all(set(row[5:-1]) == {"extra"} for row in rows)
        ids_with_secrets = {
            row[0]
            for row in odd_rows
            if name == "secret_scan" and find_secrets(row[1] or "")
        }
        assert {row[0] for row in rows if row[:5] not in odd_rows} == ids_with_secrets


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    assert (
        rows_of(
            corpus_pipeline.run_pipeline(
                spark, write_tables(tmp_path, sample_dir, {"documents": []})
            )
        )
        == []
    )
