"""Plan key generation to satisfy the primary key, unique and foreign key constraints of described tables.

Columns linked by foreign keys form a key group whose *root* references no other column. Each group shares a domain of
`capacity` values compatible with all its column types, and the n-th value is computed from n. Unique or referenced
columns enumerate the domain, and other foreign keys sample from it. This avoids lookups between tables, so
self-referencing tables and circular table dependencies need no special handling.

All joins are sort-merge. Both sides grow with the documents, and Spark estimates their size from the compressed text,
so a broadcast join would collect many times the broadcast threshold into driver memory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal
from tablewright.operators import graphs
from tablewright.operators.dictionaries.meanings import SEMANTIC_TYPES
from tablewright.operators.lineage import materialize, materialize_with_metrics

TABLE_KEY = ["doc_path", "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]

_TYPE_SIZE_SQL = (
    r"try_cast(regexp_extract(data_type, r'\(\s*+(\d{1,9})\s*+[,)]', 1) AS int)"
)
_TYPE_SCALE_SQL = r"coalesce(try_cast(regexp_extract(data_type, r',\s*+(\d{1,2})\s*+\)', 1) AS int), 0)"

# Limits of a declared type: maximum string length (`length`), decimal scale (`places`) and maximum unscaled value (`most`).
_TYPE_LIMITS = {
    "length": f"if(family = 'text', {_TYPE_SIZE_SQL}, NULL)",
    "places": f"if(data_type RLIKE r'\\A(dec|num)' AND {_TYPE_SIZE_SQL} > 0, least({_TYPE_SCALE_SQL}, 18), NULL)",
    "most": f"""CASE WHEN data_type RLIKE r'\\A(dec|num)' THEN try_cast(pow(10, least({_TYPE_SIZE_SQL}, 15)) AS bigint) - 1
        WHEN family != 'whole' THEN NULL
        WHEN startswith(data_type, 'tiny') THEN 127 WHEN startswith(data_type, 'small') THEN 32767
        WHEN data_type NOT RLIKE 'big|long|8|64' THEN 2147483647 END""",
}

# A string column can store values of any other type, provided it allows at least this many characters.
_WIDTHS = "map('uuid', 36, 'moment', 19, 'day', 10, 'flag', 5)"

_MAX_CARDINALITY_SQL = """CASE WHEN key.values IS NOT NULL THEN size(key.values)
    WHEN key.kind = 'flag' THEN 2
    WHEN key.kind = 'day' THEN 2900000
    WHEN key.kind = 'text' THEN try_cast(pow(36, key.length) AS bigint) - 1
    WHEN key.kind = 'whole' THEN least(key.most, try_cast(pow(10, key.length) AS bigint) - 1)
    ELSE key.most END"""


def plan_keys(columns: DataFrame, num_rows: int) -> DataFrame:
    """Add type limits and a key generation plan for `num_rows` rows to columns with inferred semantic types.

    `key` describes the value domain of the column's key group. A column with a `stride` repeats value 1 for that many
    rows, then value 2 and so on through `last_row`, and is null afterwards. A foreign key (`is_reference`) without a
    stride samples from the domain. `refusal` explains why a table's constraints are unsatisfiable, or reports that an
    ancestor's are. References to targets outside the document are ignored.
    """
    with_limits = materialize(
        columns.withColumns({name: F.expr(sql) for name, sql in _TYPE_LIMITS.items()})
    )
    foreign_keys = materialize(_resolve_foreign_keys(with_limits))
    grouped = _with_key_groups(with_limits, foreign_keys).withColumn(
        "capacity", F.expr(f"least({_MAX_CARDINALITY_SQL}, {num_rows}L)")
    )
    planned, metrics = materialize_with_metrics(
        _with_strides(materialize(grouped), num_rows), faults=F.count("fault")
    )
    if not metrics["faults"]:
        return planned.withColumnRenamed("fault", "refusal")

    invalid_tables = (
        planned.dropna(subset="fault")
        .groupBy(TABLE_KEY)
        .agg(F.min("fault").alias("fault"))
    )
    table_edges = foreign_keys.select(
        *(
            F.col(endpoint).dropFields("column_name").alias(endpoint)
            for endpoint in foreign_keys.columns
        )
    )
    affected_tables = graphs.find_reachable_nodes(
        table_edges, invalid_tables.select(F.struct(TABLE_KEY).alias("node"))
    ).select("node.*")
    rejection_reason = F.coalesce(
        "fault", F.lit("it refers to a table whose rules cannot hold")
    ).alias("refusal")
    rejected_tables = affected_tables.join(
        invalid_tables.hint("merge"), TABLE_KEY, "left"
    ).select(*TABLE_KEY, rejection_reason)
    return planned.drop("fault").join(rejected_tables.hint("merge"), TABLE_KEY, "left")


def _resolve_foreign_keys(columns: DataFrame) -> DataFrame:
    """Resolve foreign keys to `child`/`parent` column pairs. The target defaults to the table's first unique column."""
    is_unique = F.expr("array_contains(unique_sets, array(column_name))")
    table_key = F.min_by("column_name", F.when(is_unique, F.col("position"))).over(
        Window.partitionBy(TABLE_KEY)
    )
    targets = columns.withColumn("table_key", table_key).select(
        F.struct(COLUMN_KEY).alias("parent"),
        F.expr(
            "explode(if(column_name = table_key, array(column_name, NULL), array(column_name))) AS called"
        ),
    )
    reference_sql = "struct(parent.table_name, called AS column_name) AS refers_to"
    parents = targets.selectExpr("parent", "parent.doc_path", reference_sql).hint(
        "merge"
    )
    children = columns.select(
        F.struct(COLUMN_KEY).alias("child"), "doc_path", "refers_to"
    )
    return (
        children.join(parents, ["doc_path", "refers_to"])
        .where("child != parent")
        .select("child", "parent")
    )


def _with_key_groups(columns: DataFrame, foreign_keys: DataFrame) -> DataFrame:
    parents = foreign_keys.selectExpr("parent AS node").distinct().hint("merge")
    children = foreign_keys.selectExpr("child AS node").hint("merge")
    node_roots = graphs.find_descendants(
        foreign_keys, parents.join(children, "node", "left_anti").toDF("origin")
    )
    default_families = nested_literal(
        {t.name: t.families.split()[0] for t in SEMANTIC_TYPES}, "map<string, string>"
    )
    with_roots = (
        columns.withColumns(
            {
                "node": F.struct(COLUMN_KEY),
                "own_kind": default_families[F.col("meaning")],
            }
        )
        .join(parents.withColumn("is_referenced", F.lit(True)), "node", "left")
        .join(children.withColumn("is_reference", F.lit(True)), "node", "left")
        .join(node_roots.drop("distance").hint("merge"), "node", "left")
        .fillna(False, ["is_referenced", "is_reference"])
        .withColumn("root", F.coalesce("origin", "node"))
    )
    group_window = Window.partitionBy("root")
    is_root = F.col("node") == F.col("root")
    strict_family = F.when(~F.col("family").isin("any", "text"), F.col("family"))
    candidate_kinds = (
        F.max(strict_family),
        F.max(F.when(F.col("family") == "text", "text")),
        F.max_by("own_kind", is_root),
    )
    group_metadata = F.struct(
        F.coalesce(*(kind.over(group_window) for kind in candidate_kinds)).alias(
            "kind"
        ),
        F.min(strict_family).over(group_window).alias("other_kind"),
        F.max_by("meaning", is_root).over(group_window).alias("meaning"),
        *(F.min(limit).over(group_window).alias(limit) for limit in _TYPE_LIMITS),
        F.sort_array(F.collect_set("listed_values").over(group_window)).alias("lists"),
    )
    allowed_values_sql = """filter(get(group.lists, 0),
        value -> (length(value) > group.length) IS NOT TRUE AND forall(group.lists, l -> array_contains(l, value)))"""
    key_sql = f"""struct(group.kind, group.meaning, group.length, group.places, group.most, {allowed_values_sql} AS values,
        left(sha2(to_json(struct(root.table_name, root.column_name)), 256), 8) AS salt)"""
    mismatch_sql = f"""CASE WHEN is_reference AND origin IS NULL THEN 'its references lead in a circle'
        WHEN is_reference AND (group.kind != group.other_kind OR {_WIDTHS}[group.kind] > group.length)
        THEN 'its type does not agree with that of the column it refers to' END"""
    return with_roots.withColumn("group", group_metadata).selectExpr(
        *columns.columns,
        "is_referenced",
        "is_reference",
        f"{key_sql} AS key",
        f"{mismatch_sql} AS mismatch",
    )


def _with_strides(columns: DataFrame, num_rows: int) -> DataFrame:
    """Assign strides so each unique set forms a mixed-radix counter, using columns as needed by descending capacity."""
    unique_columns = columns.select(
        *COLUMN_KEY,
        "capacity",
        "is_required",
        F.explode("unique_sets").alias("unique_set"),
    )
    set_window = Window.partitionBy(*TABLE_KEY, "unique_set")
    preceding_window = set_window.orderBy(
        F.desc("capacity"), "column_name"
    ).rowsBetween(Window.unboundedPreceding, -1)
    candidate_strides = unique_columns.select(
        *COLUMN_KEY,
        F.coalesce(F.product("capacity").over(preceding_window), F.lit(1)).alias(
            "stride"
        ),
        F.product("capacity").over(set_window).alias("combinations"),
        F.bool_and("is_required").over(set_window).alias("all_required"),
    )
    strides = (
        candidate_strides.where(f"stride BETWEEN 1 AND {num_rows - 1}L")
        .groupBy(COLUMN_KEY)
        .agg(
            F.expr("bigint(min(stride)) AS stride"),
            F.expr(f"bigint(least(min(combinations), {num_rows}L)) AS last_row"),
            F.expr(f"bool_or(all_required AND combinations < {num_rows}L) AS runs_out"),
            F.expr("min(stride) < max(stride) AS is_torn"),
        )
    )
    error_sql = f"""concat('column ', column_name, ': ', CASE WHEN mismatch IS NOT NULL THEN mismatch
        WHEN {num_rows}L > 0 AND capacity < 1 THEN 'no value keeps all its rules'
        WHEN runs_out THEN 'it has too few values to be unique in {num_rows} rows'
        WHEN is_torn THEN 'it has few values and is in unique sets that overlap' END)"""
    return columns.join(strides.hint("merge"), COLUMN_KEY, "left").selectExpr(
        *(name for name in columns.columns if name != "mismatch"),
        "coalesce(stride, if(is_referenced, 1L, NULL)) AS stride",
        f"if(is_required OR last_row = {num_rows}L, NULL, last_row) AS last_row",
        f"{error_sql} AS fault",
    )
