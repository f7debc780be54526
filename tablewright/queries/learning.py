"""Jobs that fit, save and apply models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.draws import DEFAULT_SEED
from tablewright.operators.dictionaries.profilings import current_entries
from tablewright.operators.learning.column_content import (
    fit_content_model,
    predict_content,
)
from tablewright.operators.learning.detector import score_synthetic_table
from tablewright.operators.learning.joint import JointModel
from tablewright.operators.learning.names import generate_synthetic_names
from tablewright.operators.learning.run_duration import (
    fit_duration_model,
    predict_duration,
    get_timed_builds,
)
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.queries.inputs import ENROLLMENT_MEASURES
from tablewright.queries.twins import synthesize_table
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table, write_table

# Models are trained on rows before this timestamp. The remaining rows are held out for evaluation.
TRAINING_CUTOFF = "TIMESTAMP_NTZ '2025-05-01 00:00:00'"


def learn_column_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a content classifier on data stewards' labels, save it, and predict a label for every dictionary column."""
    split_expr = f"""CASE WHEN content_label IS NULL THEN 'unlabelled' WHEN profiled_at < {TRAINING_CUTOFF} THEN 'train'
        ELSE 'test' END"""
    entries_df, has_training_rows = _split(
        current_entries(read_table(spark, data_dir, "dictionary_entries")), split_expr
    )
    if has_training_rows:
        model = fit_content_model(entries_df.where("split = 'train'"))
        model.save(new_work_path(spark, "content-model"))
        predictions_df = predict_content(model, entries_df)
    else:
        predictions_df = entries_df.withColumn(
            "predicted_label", F.lit(None).cast("string")
        )
    return predictions_df.select(
        "table_name", "column_name", "split", "content_label", "predicted_label"
    )


def learn_run_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of dataset build duration, save it, and predict the duration of every past build."""
    builds_df = get_timed_builds(read_table(spark, data_dir, "run_outcomes"))
    builds_df, has_training_rows = _split(
        builds_df, f"if(finished_at < {TRAINING_CUTOFF}, 'train', 'test')"
    )
    if has_training_rows:
        model = fit_duration_model(builds_df.where("split = 'train'"))
        model.save(new_work_path(spark, "duration-model"))
        predictions_df = predict_duration(model, builds_df)
    else:
        predictions_df = builds_df.withColumn("predicted_s", F.lit(None).cast("double"))
    return predictions_df.select("outcome_id", "split", "duration_s", "predicted_s")


def learn_joint_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the joint distribution of the enrollment measures, and sample a same-sized table from the saved model."""
    path = f"{new_work_path(spark, 'joint-model')}/model.json"
    JointModel.fit(
        read_table(spark, data_dir, "enrollments"), ENROLLMENT_MEASURES
    ).save(spark, path)
    model = JointModel.load(spark, path)
    return model.sample(spark, model.source_rows, DEFAULT_SEED)


def learn_name_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic family name per person, modeled on real spellings, and save the names as a value pool."""
    people_df = read_table(spark, data_dir, "people")
    names_df = generate_synthetic_names(
        people_df, "family_name", people_df.count(), DEFAULT_SEED
    )
    entries_df = names_df.selectExpr(
        "'invented' AS pool_name",
        "'family_name' AS column_name",
        "invented_name AS entry",
    )
    pool_df = (
        entries_df.dropna()
        .groupBy(entries_df.columns)
        .agg(F.count("*").cast("int").alias("weight"))
    )
    write_table(pool_df, new_work_path(spark, "name-pool"))
    return names_df


def learn_synthetic_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-sample synthetic data detection score for each real and synthetic enrollment row."""
    enrollments_df = read_table(spark, data_dir, "enrollments")
    synthetic_df = synthesize_table(spark, data_dir)
    return score_synthetic_table(
        enrollments_df, synthetic_df, ENROLLMENT_MEASURES, DEFAULT_SEED
    )


def _split(df: DataFrame, split_expr: str) -> tuple[DataFrame, bool]:
    materialized_df, metrics = materialize_with_metrics(
        df.withColumn("split", F.expr(split_expr)),
        training=F.expr("count_if(split = 'train')"),
    )
    return materialized_df, metrics["training"] > 0
