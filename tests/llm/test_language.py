import zlib
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import gru, language, queries
from tablewright.sources.tables import create_small_df
from tests.llm.corpus import create_texts_df, with_conflicting_columns
from tests.support import rows_of

FAST_TRAINING_CONFIG = language.TrainingConfig(
    window=16, windows_per_language=50, hidden=4, updates=60, batch=16
)
# Training data for two synthetic languages.
LABELLED_TEXTS = [("ab ba " * n, "aa") for n in range(1, 30)] + [
    ("xy zyx " * n, "xx") for n in range(1, 30)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "qq"), ("123", "qq"), ("xy", None)]
    return language.train(
        create_small_df(
            spark, LABELLED_TEXTS + invalid_rows, "text string, lang string"
        ),
        training=FAST_TRAINING_CONFIG,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(np.float64)
        for name, value in gru.initial_weights(3, 3, 2, rng).items()
    }
    windows = rng.integers(0, 4, (6, 5))
    labels = rng.integers(0, 3, 5)
    windows[4:, 0] = gru.PAD
    _, gradients = gru.loss_and_gradients(weights, windows, labels)
    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        loss_plus, loss_minus = (
            gru.loss_and_gradients(weights | {name: value + s}, windows, labels)[0]
            for s in (step, -step)
        )
        assert (gradients[name] * step).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5
        ), name


def test_position_probabilities_use_bidirectional_context():
    weights = gru.initial_weights(2, 3, 2, np.random.default_rng(0))
    middle_probabilities = gru.position_probabilities(
        weights, np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]])
    )[1, 0]
    assert len(set(middle_probabilities)) == 3


def test_prediction_uses_full_text(spark, model):
    texts = ["ab ba " * 2000 + "xy zyx " * 6000, "AB BA", None, "", "12 !"]
    predictions = sorted(
        rows_of(
            language.identify_language(
                create_texts_df(spark, texts), model, keep=["doc_id"]
            )
        )
    )
    assert model.languages == ["aa", "xx"]
    assert [row[1] for row in predictions] == ["xx", "aa", "und", "und", "und"]
    assert [row[2] for row in predictions] == pytest.approx(
        [7 / 9, 1, 0, 0, 0], abs=0.05
    )


def test_segments_text_into_language_spans(spark, model):
    texts = ["ab ba ab ba ab b" * 3 + "xy zyx xy zyx", None, "", "ba"]
    segments = dict(
        rows_of(
            language.segment_by_language(
                create_texts_df(spark, texts).coalesce(1), model, keep=["doc_id"]
            )
        )
    )
    spans = {
        doc_id: [tuple(span.values()) for span in segments[doc_id]]
        for doc_id in segments
    }
    assert spans == {
        0: [(0, 48, "aa"), (48, 61, "xx")],
        1: [],
        2: [],
        3: [(0, 2, "aa")],
    }


def test_returns_prediction_for_every_edge_case_row(odd_docs, odd_rows, model):
    rows = rows_of(
        language.identify_language(
            with_conflicting_columns(odd_docs, "SCORE"), model
        ).select("text", "lang_pred", "score")
    )
    assert len(rows) == len(odd_rows)
    for text, predicted, score in rows:
        has_letter = any(map(str.isalpha, text or ""))
        assert (predicted != "und") == has_letter and (
            0.5 <= score <= 1 if has_letter else score == 0
        )


def test_training_depends_only_on_texts_and_labels(spark, model, as_if_large):
    docs_df = with_conflicting_columns(
        create_small_df(spark, LABELLED_TEXTS[::-1], "text string, lang string"),
        "label",
        "window",
    )
    retrained_model = language.train(
        docs_df.repartition(5), training=FAST_TRAINING_CONFIG
    )
    assert all(
        np.array_equal(value, retrained_model.weights[name])
        for name, value in model.weights.items()
    )


def test_predicts_undetermined_without_training_data(spark, no_docs):
    untrained_model = language.train(no_docs)
    assert rows_of(language.identify_language(no_docs, untrained_model)) == []
    assert rows_of(
        language.identify_language(
            create_texts_df(spark, ["abc"]), untrained_model, keep=[]
        )
    ) == [("und", 0.0)]


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="more than"):
        language.train(
            spark.range(600).select(F.lit("a").alias("text"), F.col("id").alias("lang"))
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir, sample_docs):
    predictions = {
        doc_id: rest
        for doc_id, *rest in rows_of(queries.language_predictions(spark, sample_dir))
    }
    assert all(
        predictions[doc.doc_id][0] == (zlib.crc32(str(doc.doc_id).encode()) % 4 == 2)
        for doc in sample_docs
    )
    held_out = [
        doc
        for doc in sample_docs
        if predictions[doc.doc_id][0] and doc.lang and doc.text
    ]
    assert fmean(predictions[doc.doc_id][1] == doc.lang for doc in held_out) >= 0.98


def test_duplicate_texts_do_not_affect_training(spark):
    unique_df = spark.range(12).selectExpr(
        "if(id < 6, 'aa', 'oo') AS lang", "repeat(concat(lang, id, ' '), 40) AS text"
    )
    duplicates_df = spark.range(50_000).selectExpr(
        "'aa' AS lang", "repeat('aa0 ', 40) AS text"
    )
    config = language.TrainingConfig(windows_per_language=10, updates=2)
    baseline_model, model_with_duplicates = (
        language.train(df, training=config)
        for df in (unique_df, unique_df.union(duplicates_df))
    )
    assert model_with_duplicates.languages == ["aa", "oo"]
    assert all(
        np.array_equal(model_with_duplicates.weights[name], value)
        for name, value in baseline_model.weights.items()
    )
