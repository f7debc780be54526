"""Generate synthetic keys and relationships modeled on real data: unique codes, fan-outs and hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import Seed
from tablewright.operators import graphs
from tablewright.operators.generation.sampling import (
    WeightedLists,
    create_numbered_rows,
)
from tablewright.operators.lineage import materialize_with_metrics
from tablewright.operators.ordering import number_rows, with_preceding_aggregates
from tablewright.operators.spans import expand_rows

_PERMUTATION_ROUNDS = 8
_ROW_BYTES = 40


def generate_unique_codes(
    table: DataFrame, key: str, prefix: str, seed: Seed
) -> DataFrame:
    """Map each distinct key to a unique pseudorandom `code`.

    A code is the prefix followed by a zero-padded number with one more digit than the distinct key count. The number
    is a keyed permutation of the key's rank, so codes cannot collide. The permutation is a Feistel network over the
    two halves of the digits (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """
    ranked_df, num_keys = number_rows(table.select(key).distinct(), [key], "_rank")
    num_digits = len(str(num_keys)) + 1
    left_size = 10 ** (num_digits // 2)
    right_size = 10 ** (num_digits - num_digits // 2)
    halves_df = ranked_df.selectExpr(
        "*", f"_rank div {right_size} AS _left", f"_rank % {right_size} AS _right"
    )
    for round_index in range(_PERMUTATION_ROUNDS):
        shift = seed.draws("codes", key, F.col("_right")).below(
            left_size, "f", round_index
        )
        halves_df = halves_df.withColumns(
            {"_left": F.col("_right"), "_right": (F.col("_left") + shift) % left_size}
        )
        left_size, right_size = right_size, left_size
    permuted_rank = F.col("_left") * right_size + F.col("_right")
    return halves_df.select(
        key,
        F.concat(F.lit(prefix), F.lpad(permuted_rank, num_digits, "0")).alias("code"),
    )


def compute_fan_outs(
    parents_df: DataFrame, children_df: DataFrame, parent_key: str, child_key: str
) -> DataFrame:
    """Count distinct children per parent as `fan_out`. Childless parents get 0, and orphan rows are ignored."""
    counts_df = children_df.groupBy(parent_key).agg(
        F.count_distinct(child_key).alias("fan_out")
    )
    return (
        parents_df.select(parent_key)
        .join(counts_df, parent_key, "left")
        .fillna({"fan_out": 0})
    )


def generate_child_rows(
    fan_outs_df: DataFrame, seed: Seed, num_parents: int | None = None
) -> DataFrame:
    """Generate child rows, sampling each synthetic parent's fan-out from the observed distribution.

    `num_parents` defaults to the real parent count. `child_id` starts at 1, ordered by `parent_no` and `child_no`.
    """
    observed_df = fan_outs_df.selectExpr(
        "'fan_out' AS list_name", "fan_out AS value", "1 AS weight"
    )
    histogram = WeightedLists.of(observed_df, ["fan_out"])
    sample_size = histogram.totals["fan_out"] if num_parents is None else num_parents
    parents_df = create_numbered_rows(
        fan_outs_df.sparkSession, sample_size, "parent_no", first=1
    )
    sampled_df = histogram.draw(
        parents_df,
        "fan_out",
        "siblings",
        seed.draws("children", "fan_out", F.col("parent_no")),
    )
    offsets_df = with_preceding_aggregates(
        sampled_df.where("siblings > 0"),
        [],
        ["parent_no"],
        sums={"earlier": F.col("siblings")},
    )
    child_ranges_df, metrics = materialize_with_metrics(
        offsets_df, children=F.sum("siblings")
    )
    return expand_rows(
        child_ranges_df,
        ["parent_no"],
        "siblings",
        "place",
        (metrics["children"] or 0) * _ROW_BYTES,
    ).selectExpr(
        "earlier + place + 1 AS child_id",
        "parent_no",
        "place + 1 AS child_no",
        "siblings AS sibling_count",
    )


def compute_depths(table: DataFrame, key: str, parent_key: str) -> DataFrame:
    """Compute the `depth` of each key in a self-referencing table, excluding keys with no path to a root."""
    levels_df = graphs.compute_topological_levels(
        table.select(F.col(key).alias("child"), F.col(parent_key).alias("parent"))
    )
    return levels_df.where("level IS NOT NULL").toDF(key, "depth")


def generate_forest(depths_df: DataFrame, seed: Seed) -> DataFrame:
    """Generate a forest with the input's node count per depth, sampling each parent from the previous level."""
    widths_df = depths_df.groupBy("depth").agg(F.count("*").alias("width"))
    offsets_df = with_preceding_aggregates(
        widths_df,
        [],
        ["depth"],
        sums={"earlier": F.col("width")},
        greatest={"above": F.struct("depth", "width")},
    )
    levels_df, metrics = materialize_with_metrics(offsets_df, nodes=F.sum("width"))
    nodes_df = expand_rows(
        levels_df, ["depth"], "width", "place", (metrics["nodes"] or 0) * _ROW_BYTES
    )
    node_id = F.expr("earlier + place + 1")
    parent_id = F.col("earlier") - seed.draws("forest", "parent", node_id).below(
        F.col("above.width")
    )
    return nodes_df.select(
        node_id.alias("node_id"), "depth", parent_id.alias("parent_node_id")
    )
