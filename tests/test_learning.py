import math
from collections import Counter
from itertools import pairwise
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tablewright.functions.draws import Seed
from tablewright.operators.learning.joint import JointModel
from tablewright.operators.learning.names import generate_synthetic_names
from tablewright.operators.learning.run_duration import (
    fit_duration_model,
    predict_duration,
)
from tablewright.queries import load_reference_sql, learning
from tablewright.queries.inputs import ENROLLMENT_MEASURES
from tablewright.sources.tables import read_table, create_small_df
from tests.support import assert_rows_equal, rows_of, run_sql, table


def to_numeric_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().astype(float).replace([np.inf, -np.inf], np.nan)


def assert_similar_distribution(real: pd.DataFrame, synthetic: pd.DataFrame):
    assert len(synthetic) == len(real)
    for name in real:
        a = np.sort(real[name].dropna())
        b = np.sort(synthetic[name].dropna())
        assert (
            abs(len(a) - len(b)) / len(real) <= 4 / math.sqrt(len(real))
            and a[0] <= b[0]
            and b[-1] <= a[-1]
        )
        points = np.concatenate([a, b])
        cdf_diffs = a.searchsorted(points, "right") / len(a) - b.searchsorted(
            points, "right"
        ) / len(b)
        assert abs(cdf_diffs).max() <= 0.02 + 4 / math.sqrt(len(a))
    pair_counts = real.notna().astype(int).T @ real.notna().astype(int)
    assert (
        (real.corr("spearman") - synthetic.corr("spearman")).abs().fillna(0)
        <= 0.08 + 4 / np.sqrt(pair_counts)
    ).all(axis=None)
    assert len(synthetic.dropna().merge(real.dropna().drop_duplicates())) <= 0.05 * len(
        synthetic.dropna()
    )


def test_column_content_is_predicted_for_held_out_profiles(spark, data_dir):
    rows = rows_of(learning.learn_column_content(spark, data_dir))
    assert_rows_equal(
        (row[:2] for row in rows),
        (
            row[:2]
            for row in run_sql(data_dir, load_reference_sql("dictionary_merge"))[1]
        ),
    )
    train, test = (
        [row[3:] for row in rows if row[2] == split] for split in ("train", "test")
    )
    assert {row[4] for row in rows} <= ({label for label, _ in train} or {None})
    if len(train) >= 100 and len(test) >= 50:
        assert fmean(label == predicted for label, predicted in test) >= 0.8


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    rows = rows_of(learning.learn_run_duration(spark, data_dir))
    timed = [
        o
        for o in table(data_dir, "run_outcomes")
        if o.status == "ok" and 0 < (o.duration_s or 0) < math.inf
    ]
    expected = {
        (o.outcome_id, o.duration_s)
        for o in timed
        if o.rows_requested is not None and o.rows_requested >= 0
    }
    assert_rows_equal(((row[0], row[2]) for row in rows), expected)
    assert all(0 < row[3] < math.inf for row in rows)
    train, test = (
        [row[2:] for row in rows if row[1] == split] for split in ("train", "test")
    )
    if min(len(train), len(test)) >= 500:
        baseline = median(duration for duration, _ in train)
        assert (
            fmean(abs(math.log(p / d)) for d, p in test)
            <= fmean(abs(math.log(baseline / d)) for d, _ in test) / 2
        )


def test_saved_duration_model_handles_null_and_unseen_values(spark, tmp_path):
    train_df = spark.range(1, 400).selectExpr(
        "id * id AS rows_requested",
        "'csv' AS file_format",
        "1 + id * id / 1e3 AS duration_s",
    )
    fit_duration_model(train_df).save(str(tmp_path / "model"))
    test_df = create_small_df(
        spark,
        [(100_000, "csv"), (None, None), (5, "new")],
        "rows_requested long, file_format string",
    )
    large_run_s, *others = (
        row[2]
        for row in rows_of(
            predict_duration(PipelineModel.load(str(tmp_path / "model")), test_df)
        )
    )
    assert large_run_s == pytest.approx(101, rel=0.1) and all(
        0.5 < seconds < 2 for seconds in others
    )


def test_synthetic_rows_preserve_marginals_and_correlations(spark, data_dir):
    real = to_numeric_pandas(
        read_table(spark, data_dir, "enrollments").select(*ENROLLMENT_MEASURES)
    )
    assert_similar_distribution(
        real,
        to_numeric_pandas(
            learning.learn_joint_distribution(spark, data_dir).drop("row_no")
        ),
    )


def test_correlations_are_robust_to_ties_and_partitioning(spark, request):
    source_df = spark.range(20_000).selectExpr(
        "int(id > 10000) AS a", "int(id > 12000) AS b", "-sqrt(id) - hash(id) % 9 AS c"
    )
    model = JointModel.fit(source_df, source_df.columns)
    assert_similar_distribution(
        to_numeric_pandas(source_df),
        to_numeric_pandas(model.sample(spark, 20_000, Seed()).drop("row_no")),
    )
    request.getfixturevalue("as_if_large")
    assert JointModel.fit(source_df.repartition(3), source_df.columns) == model


def test_synthetic_names_are_novel_and_match_real_character_statistics(
    spark, sample_dir
):
    people = table(sample_dir, "people")
    real_names = {person.family_name for person in people} - {None, ""}
    row_numbers, names = zip(
        *sorted(rows_of(learning.learn_name_pool(spark, sample_dir)))
    )
    assert (
        row_numbers == tuple(range(len(people)))
        and all(names)
        and not real_names & set(names)
    )

    def get_bigrams(words):
        return {pair for word in words for pair in pairwise([None, *word, None])}

    assert get_bigrams(names) <= get_bigrams(real_names) and max(
        map(len, names)
    ) <= max(map(len, real_names))
    assert fmean(map(len, names)) == pytest.approx(fmean(map(len, real_names)), rel=0.3)
    synthetic_counts = Counter("".join(names))
    real_counts = Counter("".join(real_names))
    assert all(
        abs(
            synthetic_counts[char] / synthetic_counts.total()
            - count / real_counts.total()
        )
        <= 0.04
        for char, count in real_counts.items()
    )
    assert Counter(names).most_common(1)[0][1] <= 0.05 * len(names)


@pytest.mark.parametrize("broadcast_moves", [1000, 0], ids=["in tasks", "by joins"])
def test_synthetic_names_are_deterministic_and_exclude_real_names(
    spark, request, monkeypatch, broadcast_moves
):
    monkeypatch.setattr(
        "tablewright.operators.learning.names.BROADCAST_MOVES", broadcast_moves
    )

    def generate_names(*names):
        return rows_of(
            generate_synthetic_names(
                create_small_df(spark, [(name,) for name in names], "n string"),
                "n",
                20,
                Seed(),
            )
        )

    baseline_rows = generate_names("ab😀", "xb ", "", None)
    assert {name for _, name in baseline_rows} == {"ab ", "xb😀"}
    assert {name for _, name in generate_names("only") + generate_names()} == {None}
    request.getfixturevalue("as_if_large")
    assert_rows_equal(generate_names("xb ", "ab😀"), baseline_rows)


@pytest.mark.parametrize("context", [1, 2])
def test_broadcast_and_join_strategies_generate_same_names_for_same_seed(
    spark, monkeypatch, context
):
    real_names = [
        (a + b + c,)
        for a, b, c in zip(
            "BbÉM" * 9, ["an", "on", "ar", "😀n", "n"] * 7, ["a", "e", "ｚ"] * 12
        )
    ]
    people_df = create_small_df(spark, real_names, "n string")
    broadcast_rows = rows_of(
        generate_synthetic_names(people_df, "n", 100, Seed(), context)
    )
    monkeypatch.setattr("tablewright.operators.learning.names.BROADCAST_MOVES", 0)
    assert_rows_equal(
        generate_synthetic_names(people_df, "n", 100, Seed(), context), broadcast_rows
    )
    assert len({name for _, name in broadcast_rows}) > 10


def test_detector_distinguishes_synthetic_from_real_rows(spark, data_dir):
    scored_df = learning.learn_synthetic_detector(spark, data_dir)
    source_df = read_table(spark, data_dir, "enrollments").select(*ENROLLMENT_MEASURES)
    assert_rows_equal(
        scored_df.where("origin = 'real'").select(*ENROLLMENT_MEASURES),
        rows_of(source_df),
    )
    rows = scored_df.toArrow().to_pandas()
    assert rows.groupby("origin")["fold"].mean().between(0.4, 0.6).all()
    assert rows["fake_probability"].between(0, 1).all()
    ranks = rows["fake_probability"].rank()[rows["origin"] == "fake"]
    assert len(ranks) == source_df.count()
    if len(ranks) >= 1000:
        assert (ranks.mean() - (len(ranks) + 1) / 2) / len(ranks) >= 0.85
