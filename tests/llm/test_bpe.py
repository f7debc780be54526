import copy
import hashlib
import json
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tablewright.llm import bpe, queries
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, rows_of

TEXT_FRAGMENTS = [
    *" \n\t'.,<|>aAeEsS1é́  　\x85\x1cΣİ",
    "'re",
    "'ll",
    "the",
    "<|endoftext|>",
    "  ",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return bpe.load_tokenizer(request.param)


@pytest.fixture(scope="module")
def library(tokenizer):
    return Tokenizer.from_str(json.dumps(tokenizer))


def test_encode_and_decode_match_reference_library(tokenizer, library):
    encoder = bpe.Encoder(tokenizer)
    decoder = bpe.Decoder(tokenizer)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=4)).map(
                "".join
            ),
            min_size=1,
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            library.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = encoder.encode(pa.array(texts))
        assert ids.to_pylist() == expected
        assert decoder.decode(ids).to_pylist() == library.decode_batch(
            expected, skip_special_tokens=False
        )

    assert_matches_reference()


def test_word_encoder_matches_reference_with_ties_and_unreachable_merges():
    rng = random.Random(1)
    for _ in range(200):
        vocabulary, merges = {"a": 0, "b": 1}, []
        for _ in range(14):
            left, right = rng.choices(list(vocabulary), k=2)
            if left + right not in vocabulary:
                vocabulary[left + right] = len(vocabulary)
                merges.append((left, right))
        encoder, reference = bpe.WordEncoder(
            {"vocab": vocabulary, "merges": merges}
        ), BPE(vocabulary, merges)
        for _ in range(30):
            word = "".join(rng.choices(list(vocabulary), k=rng.randint(1, 5)))
            assert encoder.encode(word) == [
                token.id for token in reference.tokenize(word)
            ], (merges, word)


def test_encodes_and_decodes_edge_case_rows(odd_docs, odd_rows, tokenizer, library):
    docs_df = with_conflicting_columns(odd_docs, "Token_Ids", "decoded")
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    assert result_df.columns == [
        *odd_docs.columns,
        "_0",
        "row",
        "a.b`c",
        "tags",
        "token_ids",
        "decoded",
    ]
    ids = [
        library.encode(row[1] or "", add_special_tokens=False).ids for row in odd_rows
    ]
    expected = zip(
        (row[0] for row in odd_rows),
        ids,
        library.decode_batch(ids, skip_special_tokens=False),
    )
    assert_rows_equal(result_df.select("doc_id", "token_ids", "decoded"), expected)


def test_decoding_skips_null_and_unknown_ids(spark, tokenizer, library):
    token_ids_df = create_small_df(
        spark,
        enumerate([None, [], [300, None, -7, 10**6, 160]]),
        "doc_id long, token_ids array<int>",
    )
    expected = [(0, ""), (1, ""), (2, library.decode([300, 160]))]
    assert_rows_equal(bpe.decode(token_ids_df, tokenizer, keep=["doc_id"]), expected)


def test_round_trip_handles_empty_input(no_docs, tokenizer):
    assert rows_of(bpe.round_trip(no_docs, tokenizer)) == []


def test_rejects_unsupported_tokenizer_config(tokenizer, tmp_path):
    unsupported_config = copy.deepcopy(tokenizer)
    unsupported_config["model"]["dropout"] = 0.1
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="Unsupported model"):
        bpe.load_tokenizer("changed.json", str(tmp_path))


def test_sample_digests_match_reference_library(spark, sample_dir, sample_docs):
    reference = Tokenizer.from_str(json.dumps(bpe.load_tokenizer(queries.TOKENIZER)))

    def build_expected_row(doc):
        ids = reference.encode(doc.text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        return (
            doc.doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, sample_dir), map(build_expected_row, sample_docs)
    )
