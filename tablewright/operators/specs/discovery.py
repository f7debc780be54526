"""Resolve file and folder arguments to the matching specs in a table of files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.paths import folder_prefix, is_spec_file
from tablewright.operators.lineage import materialize


def scan_specs(arguments: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of `files` that match each distinct `spec_arg`, or one row with a `problem` if none do.

    An argument that equals a `spec_path` matches that file, regardless of its name. A folder matches the
    non-hidden `.json` files directly inside it.
    """
    resolved = materialize(resolve_arguments(arguments, files))
    # An outer join couldn't split a skewed folder across tasks, so use an inner join and union the error rows.
    matched = resolved.join(
        files.withColumn("address", F.explode(_argument_match_keys())), "address"
    )
    with_errors = matched.unionByName(
        resolved.where("problem IS NOT NULL"), allowMissingColumns=True
    )
    return with_errors.select("spec_arg", *files.columns, "problem")


def resolve_arguments(arguments: DataFrame, files: DataFrame) -> DataFrame:
    """Count the specs matching each distinct `spec_arg`. If none match, `problem` is `no_specs` or `missing_path`."""
    direct_spec_counts = files.groupBy(folder_prefix("spec_path").alias("own")).agg(
        F.count_if(is_spec_file("spec_path")).alias("specs")
    )
    ancestor_prefixes = "transform(regexp_extract_all(own, '/', 0), (slash, i) -> substring_index(own, '/', i + 1) || slash)"
    folders = (
        direct_spec_counts.withColumn("prefix", F.explode(F.expr(ancestor_prefixes)))
        .groupBy("prefix")
        .agg(F.expr("sum(if(prefix = own, specs, 0)) AS listed"))
    )
    distinct_args = arguments.select("spec_arg").dropna().distinct()
    matched = (
        distinct_args.join(
            files.selectExpr("spec_path AS spec_arg", "true AS is_file"),
            "spec_arg",
            "left",
        )
        .withColumn("prefix", F.expr("concat(trim(TRAILING '/' FROM spec_arg), '/')"))
        .join(folders, "prefix", "left")
    )
    return matched.selectExpr(
        "spec_arg",
        "if(is_file, concat('file ', spec_arg), concat('folder ', prefix)) AS address",
        "if(is_file, 1, coalesce(listed, 0)) AS spec_count",
        "CASE WHEN is_file OR listed > 0 THEN NULL WHEN listed = 0 THEN 'no_specs' ELSE 'missing_path' END AS problem",
    )


def _argument_match_keys() -> Column:
    """Return the join keys that match a file to an argument: its path and, for spec files, its folder."""
    folder_key = F.when(
        is_spec_file("spec_path"),
        F.concat(F.lit("folder "), folder_prefix("spec_path")),
    )
    return F.array_compact(F.array(F.concat(F.lit("file "), "spec_path"), folder_key))
