"""Rule-based quality filtering with a failure bitmask. Only built-in Spark functions are used.

Texts are scanned once to compute metrics and evaluate every rule. The metrics table stores the metrics and one bit
per failed rule. A policy is a version and a bitmask of the rules it enforces, so applying policies, comparing them
and running rule ablations only read the narrow metrics table, never the texts.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import let_sql, evaluate_once
from tablewright.llm.columns import WORD_PATTERN, passthrough_columns, named
from tablewright.sources.tables import write_table


class QualityRule(NamedTuple):
    name: str
    fails_if: str


# A rule's index is its bit position in stored metrics tables, so new rules must be appended.
RULES = (
    QualityRule("few_words", "n_words < 10"),
    QualityRule("repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule("many_symbols", "10 * n_symbols > n_words AND n_symbols > 3"),
    QualityRule(
        "odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"
    ),
    QualityRule(
        "repeated_lines", "100 * n_dup_lines > 30 * n_lines AND n_dup_lines > 1"
    ),
    QualityRule("shouting", "2 * n_capitals > n_letters"),
    QualityRule("few_letters", "2 * n_letters < word_chars"),
    QualityRule("mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(
        "many_ellipses",
        "100 * n_ellipsis_lines > 30 * n_lines AND n_ellipsis_lines > 1",
    ),
    QualityRule("under_fifty_words", "n_words < 50"),
)

_PHRASE_WORDS = 5


def rule_bitmask(rule_names: Iterable[str]) -> int:
    """Return the bitmask for the named rules. An unknown name raises `KeyError`."""
    masks = {rule.name: 1 << bit for bit, rule in enumerate(RULES)}
    return sum(masks[name] for name in set(rule_names))


@dataclass(frozen=True)
class QualityPolicy:
    version: str
    rules: tuple[str, ...]

    def violations(self) -> Column:
        """Return the `failures` bitmask restricted to the rules this policy enforces."""
        return F.col("failures").bitwiseAND(rule_bitmask(self.rules))

    def keeps(self) -> Column:
        return self.violations() == 0


MINIMAL = QualityPolicy("1-minimal", ("few_words", "repeated_phrases"))
STANDARD = QualityPolicy(
    "2-standard",
    (
        *MINIMAL.rules,
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "shouting",
        "few_letters",
    ),
)
STRICT = QualityPolicy(
    "3-strict",
    (*STANDARD.rules, "mostly_bullets", "many_ellipses", "under_fifty_words"),
)


def compute_quality_metrics(
    docs: DataFrame, text_column: str = "text", keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute metrics over each full text, and set a bit in `failures` for each rule that it fails.

    A null text is treated as empty: all its metrics are 0, and it fails for having too few words. Lines are split on
    `\\n` and counted only if they contain a word.
    """
    metrics = _metric_columns()
    passthrough = F.struct(
        *map(named, passthrough_columns(docs, keep, [*metrics, "failures"]))
    ).alias("row")
    tokenized_df = docs.select(
        passthrough, F.coalesce(named(text_column), F.lit("")).alias("text")
    ).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    failures_sql = " | ".join(
        f"if({rule.fails_if}, {1 << bit}L, 0L)" for bit, rule in enumerate(RULES)
    )
    return (
        tokenized_df.select("row", evaluate_once(metrics_struct).alias("measured"))
        .select("row.*", "measured.*")
        .withColumn("failures", F.expr(failures_sql))
    )


def write_quality_metrics(
    docs: DataFrame,
    path: str,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write the quality metrics to a new Parquet table, and return the stored table."""
    return write_table(compute_quality_metrics(docs, text_column, keep), path)


def apply_policy(metrics_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """Add the `policy` version, a `kept` flag and the rejection `reasons` to a metrics table."""
    reasons = [
        F.when(F.getbit(policy.violations(), F.lit(bit)) == 1, rule.name)
        for bit, rule in enumerate(RULES)
    ]
    return metrics_df.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(),
            "reasons": F.array_compact(F.array(*reasons)),
        }
    )


def compute_rule_ablations(metrics_df: DataFrame, policy: QualityPolicy) -> DataFrame:
    """For each `rule` in a policy, count what it rejects and what would be recovered by removing only that rule.

    `always_with` is the bitmask of the policy's other rules that fail whenever this one does; any of them makes it
    redundant. `ever_with` is the bitmask of those that fail with it at least once. Empty input returns no rows.
    """
    violation_counts = metrics_df.groupBy(policy.violations().alias("violations")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(rule_bitmask([name])).alias("bit"))
        for name in policy.rules
    ]
    return (
        violation_counts.select(
            "*",
            F.inline(F.array(*rules).cast("array<struct<rule: string, bit: long>>")),
        )
        .withColumn(
            "others", F.expr("if(violations & bit != 0, violations ^ bit, NULL)")
        )
        .groupBy("rule")
        .agg(
            F.expr("sum(if(others IS NOT NULL, documents, 0)) AS documents_failed"),
            F.expr("sum(if(others = 0, documents, 0)) AS documents_regained"),
            F.expr("sum(if(others = 0, words, 0)) AS words_regained"),
            F.expr("coalesce(bit_and(others), 0) AS always_with"),
            F.expr("coalesce(bit_or(others), 0) AS ever_with"),
        )
    )


def compare_policies(
    metrics_df: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count the `documents` and `words` for each combination of `kept_before` and `kept_after` that occurs."""
    return metrics_df.groupBy(
        old_policy.keeps().alias("kept_before"), new_policy.keeps().alias("kept_after")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))


def _metric_columns() -> dict[str, Column]:
    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    word_chars = F.length(F.concat_ws("", "words"))
    return {
        "n_words": F.size("words"),
        "word_chars": word_chars,
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_phrase_words(),
        "n_lines": F.size("lines"),
        "n_letters": word_chars - F.length(F.regexp_replace("text", r"[\p{L}\s]+", "")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": F.size(
            F.filter("lines", lambda line: line.endswith("...") | line.endswith("…"))
        ),
    }


def _count_repeated_phrase_words() -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    If all n-gram hashes are distinct, the count is 0. Otherwise the n-grams themselves are sorted, in O(n log n), to
    make duplicates adjacent. Each repeated n-gram then contributes the words not covered by the previous one.
    """
    positions = f"sequence(0, size(words) - {_PHRASE_WORDS})"
    ngram = ", ".join(f"words[place + {offset}]" for offset in range(_PHRASE_WORDS))
    distinct_hashes = (
        f"array_distinct(transform({positions}, place -> xxhash64({ngram})))"
    )
    sorted_ngrams = f"sort_array(transform({positions}, place -> struct(concat_ws(' ', {ngram}) AS phrase, place)))"
    repeat_starts = """sort_array(filter(ordered,
        (this, i) -> this.phrase = get(ordered, i - 1).phrase OR this.phrase = get(ordered, i + 1).phrase).place)"""
    covered_words = f"""aggregate(transform(starts, (start, i) -> least(start - get(starts, i - 1), {_PHRASE_WORDS})),
        0, (total, added) -> total + added)"""
    count_sql = let_sql(
        "ordered", sorted_ngrams, let_sql("starts", repeat_starts, covered_words)
    )
    may_repeat = f"size(words) > {_PHRASE_WORDS} AND size({distinct_hashes}) <= size(words) - {_PHRASE_WORDS}"
    return F.expr(f"if({may_repeat}, {count_sql}, 0)")
