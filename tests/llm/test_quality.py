import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tablewright.llm import quality, queries
from tablewright.llm.columns import WORD_PATTERN
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import create_texts_df, with_conflicting_columns, words
from tests.support import assert_rows_equal, rows_of, table

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
PROSE = " ".join(
    f"word{first}{second}" for first in "abcdefgh" for second in "abcdefgh"
)


def measure(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeat_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_edge_case_metrics_match_reference(odd_docs, odd_rows):
    docs = with_conflicting_columns(odd_docs, "words", "n_words", "failures")
    metrics = quality.compute_quality_metrics(docs, keep=["doc_id", "words", "n_words"])
    assert_rows_equal(
        metrics.select("doc_id", "words", *METRIC_COLUMNS),
        [(row[0], "extra", *measure(row[1])) for row in odd_rows],
    )


def test_overlapping_repeats_are_counted_once(spark):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=rng.randint(0, 40)))
        for _ in range(400)
    ]
    metrics = quality.compute_quality_metrics(create_texts_df(spark, texts))
    assert_rows_equal(
        metrics.select("doc_id", *METRIC_COLUMNS),
        [(doc_id, *measure(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    cases = {
        "": PROSE,
        "few_words,under_fifty_words": "just a few words",
        "repeated_phrases": f"{PROSE} {PROSE}",
        "many_symbols": PROSE.replace("a ", "a## "),
        "odd_word_length": PROSE.replace("word", "word" * 5),
        "repeated_lines": f"menu\nmenu\nmenu\n{PROSE}",
        "shouting": PROSE.upper(),
        "few_letters": PROSE.replace("word", "1234"),
        "mostly_bullets": f"- {PROSE}",
        "many_ellipses": f"well...\nso…\n{PROSE}",
    }
    result = quality.apply_policy(
        quality.compute_quality_metrics(create_texts_df(spark, cases.values())),
        quality.STRICT,
    )
    expected = [
        (doc_id, not reasons, reasons, "3-strict")
        for doc_id, reasons in enumerate(cases)
    ]
    assert_rows_equal(
        result.select("doc_id", "kept", F.array_join("reasons", ","), "policy"),
        expected,
    )


def test_ablations_and_policy_comparisons_use_failure_bitmask(spark):
    metrics = create_small_df(
        spark,
        [(0, 1), (1, 2), (1, 4), (3, 8), (6, 16), (514, 32)],
        "failures long, n_words long",
    )
    policy = quality.QualityPolicy(
        "trial", ("few_words", "repeated_phrases", "many_symbols", "shouting")
    )
    assert_rows_equal(
        quality.compute_rule_ablations(metrics, policy),
        [
            ("few_words", 3, 2, 6, 0, 2),
            ("repeated_phrases", 3, 1, 32, 0, 5),
            ("many_symbols", 1, 0, 0, 2, 2),
            ("shouting", 0, 0, 0, 0, 0),
        ],
    )
    lenient = quality.QualityPolicy("lenient", ("many_symbols",))
    assert_rows_equal(
        quality.compare_policies(metrics, policy, lenient),
        [(True, True, 1, 1), (False, True, 4, 46), (False, False, 1, 16)],
    )


def test_empty_input_writes_empty_metrics_table(no_docs, tmp_path):
    metrics = quality.write_quality_metrics(no_docs, str(tmp_path / "ledger"))
    assert rows_of(quality.apply_policy(metrics, quality.STANDARD)) == []
    assert rows_of(quality.compute_rule_ablations(metrics, quality.STANDARD)) == []


def test_filtered_metrics_plan_tokenizes_once_without_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    quality.compute_quality_metrics(docs).where(quality.STANDARD.keeps()).explain()
    plan = capsys.readouterr().out
    assert (
        len(re.findall(rf"regexp_extract_all\([^[]*{re.escape(WORD_PATTERN)}", plan))
        == 1
    )
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_quality_verdicts_on_sample_data(spark, sample_dir, sample_docs):
    result = queries.quality_verdicts(spark, sample_dir)
    expected_metrics = [(doc.doc_id, *measure(doc.text)) for doc in sample_docs]
    expected = [
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_metrics
    ]
    assert_rows_equal(result.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected)
    assert result.where("base_failed AND kept").isEmpty()

    kept_by_id = dict(rows_of(result.where("NOT base_failed").select("doc_id", "kept")))
    confusion_matrix = Counter(
        (label.quality, kept_by_id.get(label.doc_id))
        for label in table(sample_dir, "labels")
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]
