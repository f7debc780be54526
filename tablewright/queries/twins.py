"""Jobs that generate synthetic roster data and evaluate its quality."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.generation.database import TableLayout
from tablewright.operators.profiling.fidelity import (
    compute_ks_distances,
    measure_disclosure_risk,
)
from tablewright.operators.profiling.keys import profile_relationships
from tablewright.plans.runs import new_run_id
from tablewright.plans.twins import twin_database, twin_table
from tablewright.queries.inputs import read_roster_tables
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table

ROSTER_LAYOUT = (
    TableLayout(
        "orgs",
        key="org_id",
        kind="org_kind",
        parent="parent_id",
        shifted=["opened_on"],
        pooled={"town": "places.town"},
        derived={
            "org_name": "nvl2(org_name, concat_ws(' ', town, lower(org_kind)), NULL)"
        },
    ),
    TableLayout(
        "people",
        key="person_id",
        kind="person_role",
        references={"org_id": "orgs"},
        shifted=["birth_date", "updated_at"],
        blurred=["balance"],
        masked=["phone", "badge_code", "fax"],
        pooled={
            "given_name": "persons.given_name",
            "family_name": "persons.family_name",
            "town": "places.town",
        },
        derived={
            "email": "nvl2(email, lower(replace(concat_ws('.', given_name, family_name, person_id), ' '))"
            " || '@example.org', NULL)",
            "remarks": r"regexp_replace(remarks, r'[\p{L}\p{N}]', 'x')",
            "home": """nvl2(home, struct(
                nvl2(home.town, town, NULL),
                nvl2(home.postcode, string(10000 + pmod(hash(town), 90000)), NULL)), NULL)""",
        },
    ),
    TableLayout(
        "enrollments",
        key="enrollment_id",
        kind="enroll_state",
        owner=("person_id", "people"),
        references={"org_id": "orgs"},
        shifted=["start_date", "end_date", "recorded_at"],
        blurred=["attendance", "study_hours", "score", "fee"],
    ),
)

# Combinations of enrollments columns that could re-identify a real person.
QUASI_IDENTIFIERS = (
    ("person_id",),
    ("person_id", "start_date"),
    ("org_id", "start_date", "credits"),
    ("start_date", "end_date", "fee"),
    ("credits", "attendance", "study_hours", "score", "fee"),
)


def synthesize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the enrollments, derive a spec, and save a synthetic table with the same columns and row count."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return twin_table(
        enrollments, "enrollments", new_work_path(spark, "output"), new_run_id()
    )


def synthesize_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a synthetic roster that preserves keys, hierarchy, skew and cross-column constraints.

    Return the union of the three synthetic tables, with `table_name` identifying each row's table.
    """
    synthetic_tables = _synthesize_roster(spark, data_dir, scale=1)
    labeled_tables = (
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in synthetic_tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_tables
    )


def synthetic_database_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a half-scale synthetic roster, and compare its orphan keys and foreign key skew with the real roster's."""
    primary_keys = {layout.name: layout.key for layout in ROSTER_LAYOUT}
    foreign_keys = [
        (layout.name, column, parent_table, primary_keys[parent_table])
        for layout in ROSTER_LAYOUT
        for column, parent_table in filter(None, [layout.owner, *layout.links.items()])
    ]
    tables_by_origin = {
        "real": read_roster_tables(spark, data_dir),
        "fake": _synthesize_roster(spark, data_dir, scale=0.5),
    }
    real_profile, synthetic_profile = (
        profile_relationships(tables, foreign_keys).select(
            F.lit(origin).alias("origin"), "*"
        )
        for origin, tables in tables_by_origin.items()
    )
    return real_profile.union(synthetic_profile)


def synthetic_fidelity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-column Kolmogorov-Smirnov distance between the real and synthetic enrollments."""
    return compute_ks_distances(
        read_table(spark, data_dir, "enrollments"), synthesize_table(spark, data_dir)
    )


def synthetic_disclosure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count synthetic enrollments that match real rows on quasi-identifiers, as a disclosure check before sharing."""
    enrollments = read_table(spark, data_dir, "enrollments")
    return measure_disclosure_risk(
        enrollments, synthesize_table(spark, data_dir), QUASI_IDENTIFIERS
    )


def _synthesize_roster(
    spark: SparkSession, data_dir: str, scale: float
) -> dict[str, DataFrame]:
    pools = read_table(spark, data_dir, "value_pools")
    output_dir = new_work_path(spark, "output")
    return twin_database(
        read_roster_tables(spark, data_dir),
        ROSTER_LAYOUT,
        pools,
        output_dir,
        new_run_id(),
        scale,
    )
