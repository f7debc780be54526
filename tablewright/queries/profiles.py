"""Jobs that profile the roster tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.profiling import dictionary, sketches
from tablewright.operators.profiling.keys import infer_foreign_keys
from tablewright.operators.profiling.ranks import Ranks
from tablewright.queries.inputs import ENROLLMENT_MEASURES, read_roster_tables
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table, write_table


def profile_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store a data dictionary for the roster tables."""
    dictionary_df = write_table(
        dictionary.profile_tables(read_roster_tables(spark, data_dir)),
        new_work_path(spark, "dictionary"),
    )
    return dictionary_df.drop("categories")


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count value frequencies in low-cardinality columns, for use as choice column weights."""
    return dictionary.count_categories(read_roster_tables(spark, data_dir))


def profile_text_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the common formats of text columns, for use in pattern columns."""
    return dictionary.find_text_patterns(read_roster_tables(spark, data_dir))


def profile_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign key relationships so that specs can model them as lookups."""
    return infer_foreign_keys(read_roster_tables(spark, data_dir))


def profile_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between the enrollment measures, which specs with independent columns do not preserve."""
    return Ranks.of(
        read_table(spark, data_dir, "enrollments"), ENROLLMENT_MEASURES
    ).correlations()


def profile_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each enrollments column, per month and overall."""
    month = F.expr("substring_index(string(date(recorded_at)), '-', 2)")
    return sketches.estimate_distinct_counts(
        read_table(spark, data_dir, "enrollments"), month
    )


def profile_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each enrollment measure."""
    return sketches.estimate_percentiles(
        read_table(spark, data_dir, "enrollments"), ENROLLMENT_MEASURES
    )


def profile_frequent_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (values with a frequency of at least 1%) in the key and text columns of `enrollments`."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "enrollments"))
