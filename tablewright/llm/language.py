"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-size windows, so that thousands of windows can be batched regardless of text
length. The network classifies every byte, and a document's probabilities are the mean over all of its bytes.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm import gru
from tablewright.llm.batches import lengths_to_offsets, flatten_utf8, with_batch_columns
from tablewright.llm.columns import named
from tablewright.sources.tables import create_small_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER = r"\p{L}"
_WINDOW_BATCH_SIZE = 512
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters. Training uses at most `windows_per_language` windows of `window` bytes."""

    window: int = 64
    windows_per_language: int = 4000
    hidden: int = 12
    embedded: int = 8
    updates: int = 250
    batch: int = 96
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    window: int
    weights: gru.Weights


def train(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Fit the network on a bounded, seeded sample that depends only on the texts and labels.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no languages.
    """
    labelled_df = docs.select(
        named(text_column).alias("text"),
        named(label_column).cast("string").alias("label"),
    )
    sample = _sample_windows(
        labelled_df.where(F.col("label").isNotNull() & F.col("text").rlike(_LETTER)),
        training,
    )
    if not len(sample):
        return LanguageModel([], training.window, {})
    labels = sample["label"].combine_chunks().dictionary_encode()
    data, offsets = flatten_utf8(sample["window"].combine_chunks())
    windows = _extract_windows(data, offsets[:-1], offsets[1:], training.window)
    rng = np.random.default_rng(training.seed)
    weights = gru.initial_weights(
        len(labels.dictionary), training.hidden, training.embedded, rng
    )
    weights = gru.train(
        weights,
        windows,
        labels.indices.to_numpy(),
        training.updates,
        training.batch,
        rng,
    )
    return LanguageModel(labels.dictionary.to_pylist(), training.window, weights)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_pred`, the most likely language of the whole text, and its probability as `score`.

    Ties go to the language that sorts first. A text that is null or has no letters gets `und` with a score of 0, as
    does every text if the model has no languages.
    """
    languages = pa.array([*model.languages, UNDETERMINED])

    def predict(texts: pa.Array) -> list:
        prob_sums = np.zeros((len(texts), len(languages)))
        for text_indices, valid_mask, probabilities in _label_positions(model, texts):
            np.add.at(
                prob_sums[:, :-1],
                text_indices,
                (probabilities * valid_mask[:, None]).sum(axis=0).T,
            )
        prob_sums[
            ~pc.match_substring_regex(texts, _LETTER)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        ] = 0
        totals = prob_sums.sum(axis=1)
        predictions = np.where(
            totals > 0, prob_sums.argmax(axis=1), len(model.languages)
        )
        return [
            languages.take(predictions),
            prob_sums.max(axis=1) / np.where(totals > 0, totals, 1),
        ]

    return with_batch_columns(
        docs, [named(text_column)], predict, "lang_pred string, score double", keep
    )


def segment_by_language(
    docs: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add `lang_spans`: the UTF-8 byte spans with the same predicted language. A null or empty text has no spans."""
    languages = pa.array(model.languages or [UNDETERMINED])

    def find_spans(texts: pa.Array) -> list:
        _, offsets = flatten_utf8(texts)
        label_batches = [
            probs.argmax(axis=1).T[valid_mask.T]
            for _, valid_mask, probs in _label_positions(model, texts)
        ]
        labels = (
            np.concatenate(label_batches, dtype=np.int16)
            if label_batches
            else np.zeros(offsets[-1], np.int16)
        )
        bounds = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1)
        list_offsets = np.searchsorted(bounds, offsets)
        text_starts = np.repeat(offsets[:-1], np.diff(list_offsets))
        fields = {
            "start": bounds[:-1] - text_starts,
            "end": bounds[1:] - text_starts,
            "lang": languages.take(labels[bounds[:-1]]),
        }
        return [
            pa.ListArray.from_arrays(
                list_offsets, pa.record_batch(fields).to_struct_array()
            )
        ]

    output_schema = "lang_spans array<struct<start: long, end: long, lang: string>>"
    return with_batch_columns(
        docs, [named(text_column)], find_spans, output_schema, keep
    )


def _sample_windows(labelled_df: DataFrame, training: TrainingConfig) -> pa.Table:
    """Sample each language's windows from as many documents as the per-language limit allows.

    Duplicate texts have the same hash and count once, so that they cannot dominate a language's sample.
    """
    distinct_texts = F.approx_count_distinct("text")
    counts = (
        labelled_df.groupBy("label")
        .agg(distinct_texts)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    max_windows = training.windows_per_language
    window_size = training.window
    counts_df = create_small_df(
        labelled_df.sparkSession, counts, "label string, documents long"
    )
    windows_df = (
        labelled_df.join(F.broadcast(counts_df), "label")
        .selectExpr(
            "label",
            "documents",
            "binary(text) AS bytes",
            f"xxhash64({training.seed}L, text) AS draw",
        )
        .where(f"pmod(draw, documents) < {max_windows}")
        .withColumn("places", F.expr(f"ceil(length(bytes) / {window_size})"))
        .withColumn(
            "pick",
            F.expr(
                f"explode(sequence(1L, least(places, ceil({max_windows} / documents))))"
            ),
        )
        .selectExpr(
            "label",
            f"substr(bytes, pmod((draw >> 32) + pick, places) * {window_size} + 1, {window_size}) AS window",
        )
        .distinct()
    )
    row_number = F.row_number().over(
        Window.partitionBy("label").orderBy(F.xxhash64("window"), "window")
    )
    sample = (
        windows_df.withColumn("place", row_number)
        .where(F.col("place") <= max_windows)
        .toArrow()
    )
    return sample.sort_by([("label", "ascending"), ("place", "ascending")])


def _label_positions(
    model: LanguageModel, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Run inference on all windows, yielding each batch's text indices, non-padding mask and class probabilities."""
    data, offsets = flatten_utf8(texts)
    window_counts = -(-np.diff(offsets) // model.window)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        offsets[text_indices]
        + (
            np.arange(len(text_indices))
            - lengths_to_offsets(window_counts)[text_indices]
        )
        * model.window
    )
    for batch_start in range(
        0, len(text_indices) if model.languages else 0, _WINDOW_BATCH_SIZE
    ):
        batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
        windows = _extract_windows(
            data, starts[batch], offsets[text_indices[batch] + 1], model.window
        )
        yield text_indices[batch], windows != gru.PAD, gru.position_probabilities(
            model.weights, windows
        )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, window_size: int
) -> np.ndarray:
    positions = starts + np.arange(window_size)[:, None]
    return np.where(
        positions < ends, _LOWER_CASE[data.take(positions, mode="clip")], gru.PAD
    )
