"""A smoothed unigram language model, used as a baseline for stronger models.

A text is tokenized into ASCII-lowercased words plus one end token. The vocabulary is a table of any size. Its
most frequent words, which are also the hot join keys, are broadcast. All other words are looked up with a join.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    split_batches,
    lengths_to_offsets,
    map_batches,
    preaggregate_counts,
    with_batch_columns,
)
from tablewright.llm.columns import passthrough_columns, named
from tablewright.operators.lineage import pin_table, materialize_as_parquet

MAX_BROADCAST_WORDS = 200_000

_MAX_BROADCAST_WORD_LENGTH = 64


@dataclass(frozen=True)
class UnigramModel:
    """The count `n` of each `word`, plus the total number of training texts, words and distinct words."""

    counts: DataFrame
    texts: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.texts

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + bool(self.texts)


def train(docs: DataFrame, text: str = "text") -> UnigramModel:
    """Train a model by counting the tokens in all texts. A null or empty text contributes only an end token."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The end token is represented by the empty string.
        token_batches = (
            pa.concat_arrays([_words(batch[0])[0], pa.repeat("", len(batch))])
            for batch in split_batches(batches)
        )
        return preaggregate_counts(
            (tokens.value_counts().flatten() for tokens in token_batches), "word"
        )

    counts, metrics = pin_table(
        map_batches(
            docs.select(named(text).alias("text")), count_tokens, "word string, n long"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        texts=F.expr("coalesce(sum(if(word = '', n, 0)), 0)"),
        words=F.expr("coalesce(sum(if(word != '', n, 0)), 0)"),
        distinct_words=F.expr("count_if(word != '')"),
    )
    return UnigramModel(counts.where("word != ''"), **metrics)


def score(
    docs: DataFrame,
    model: UnigramModel,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Add `n_tokens`, `n_known` (the in-vocabulary token count) and `base_score` (the text's log10 probability).

    A token with count c has probability (c + 0.5) / (tokens + 0.5 * (distinct tokens + 1)). Null texts are treated as
    empty. Apart from rounding, the result does not depend on `broadcast_words`.
    """
    top_words = docs.sparkSession.sparkContext.broadcast(
        _collect_top_words(model.counts, broadcast_words)
    )
    smoothed_total = model.tokens + 0.5 * (model.distinct_tokens + 1)

    def score_top_words(texts: pa.Array) -> list:
        words, text_indices = _words(texts)
        counts = (
            top_words.value["n"]
            .take(pc.index_in(words, top_words.value["word"]))
            .fill_null(0)
            .to_numpy()
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        is_rare = counts == 0
        fields = {
            "words": np.diff(offsets),
            "subtotal": np.bincount(
                text_indices,
                np.log10((counts + 0.5) / smoothed_total) * ~is_rare,
                len(texts),
            ).astype(np.float64),
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(is_rare)[offsets], words.filter(is_rare)
            ),
        }
        return [pa.record_batch(fields).to_struct_array()]

    def log_probability(count: Column | int) -> Column:
        return F.log10((F.lit(count) + 0.5) / smoothed_total)

    row = F.struct(
        *map(
            named,
            passthrough_columns(docs, keep, ["n_tokens", "n_known", "base_score"]),
        )
    ).alias("row")
    input_df = docs.select(row, named(text).alias("text"))
    output_schema = "found struct<words: long, subtotal: double, rare: array<string>>"
    top_word_scores = with_batch_columns(
        input_df, [F.col("text")], score_top_words, output_schema, ["row"]
    ).select("row", "found.*")
    # Row ids are nondeterministic, so materialize them to keep them stable.
    partial_scores = materialize_as_parquet(
        top_word_scores.withColumn("row_no", F.monotonically_increasing_id())
    )
    rare_word_scores = (
        partial_scores.select("row_no", F.explode("rare").alias("word"))
        .join(model.counts, "word")
        .groupBy("row_no")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log_probability(F.col("n"))).alias("rare_subtotal"),
        )
    )
    oov_count = F.expr("rare - coalesce(rare_known, 0)")
    total_word_score = F.expr(
        "subtotal + coalesce(rare_subtotal, 0)"
    ) + oov_count * log_probability(0)
    return (
        partial_scores.withColumn("rare", F.size("rare"))
        .join(rare_word_scores, "row_no", "left")
        .select(
            "row.*",
            F.expr("words + 1 AS n_tokens"),
            (F.col("words") - oov_count + int(model.texts > 0)).alias("n_known"),
            (total_word_score + log_probability(model.texts)).alias("base_score"),
        )
    )


def _collect_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the most frequent short words, using the lowest count threshold that selects at most `limit` of them.

    A corpus of N tokens has fewer than sqrt(2 N) distinct word counts, so their histogram is always small.
    """
    short_words = counts.where(F.octet_length("word") <= _MAX_BROADCAST_WORD_LENGTH)
    histogram = (
        short_words.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        histogram["count"].to_numpy().cumsum() > limit
    ]
    return (
        short_words.where(F.col("n") > int(excluded_counts.max(initial=0)))
        .toArrow()
        .combine_chunks()
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the lowercased words in all texts, and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_nonempty = pc.not_equal(words, "")
    return (
        words.filter(is_nonempty).cast(pa.string()),
        pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy(),
    )
