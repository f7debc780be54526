"""Evaluate the SQL of `expr` columns for many specs with a small number of query plans.

A formula is a SQL expression with the names and types of its inputs. Spark has to analyse each one, so the distinct
formulas are collected to the driver; specs and rows are not. Specs that use the same formula share a plan branch.

If there are too many formulas for one plan, they are first parameterized: literals are lifted into data, so expressions
that differ only in literals become one formula. If there are still too many, the specs are split across several plans.
"""

import math
import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tablewright.functions.columns import nested_literal, let_sql
from tablewright.functions.text import (
    FLOATS,
    INTEGERS,
    NESTED,
    TIMESTAMPS,
    from_text,
    quoted,
    to_text,
    type_sql,
)
from tablewright.operators.lineage import materialize
from tablewright.session import new_work_path
from tablewright.sources.files import without_wildcards
from tablewright.sources.tables import create_small_df, write_table

FORMULAS_PER_PLAN = 200

_THREADS = 8
_ANALYSIS_SCHEMA = "struct<stored_type: string, refusal: string>"

# An expression with `arguments` references the listed columns by this prefix and a 1-based index.
ARGUMENT_PREFIX = "_arg"

_QUOTED_OR_COMMENT = re.compile(
    r"""`(?:[^`]|``)*`|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/""",
    re.DOTALL,
)

# SQL is tokenized into quoted identifiers, strings, comments, runs of word characters and dots, and single characters.
# Short numbers and strings without escapes can be parameterized. Each is replaced by a placeholder: its type between
# two delimiter characters that have no meaning in SQL.
_TOKEN = r"""(?s)`[^`]*+`|(?:'(?:[^'\\]|\\.)*+')++|"(?:[^"\\]|\\.)*+"|--[^\n]*+|/\*.*?\*/|[\p{L}\p{N}_.]++|."""
_INTEGER_LITERAL = r"\A[0-9]{1,9}\z"
_DECIMAL_LITERAL = r"\A(?:0|[1-9][0-9]{0,8})\.[0-9]{1,9}\z"
_STRING_LITERAL = r"\A'[^'\\]*+'\z"
_PLACEHOLDER_DELIMITER = "\ue000"
_LITERAL_PLACEHOLDER = re.compile(
    f"{_PLACEHOLDER_DELIMITER}(.*?){_PLACEHOLDER_DELIMITER}"
)

# Matches SQL that only concatenates columns and literals, or changes their case.
_CONCAT_OPERAND = (
    r"\s*+(?:(?:concat|concat_ws|lower|upper)\(\s*+)*+(?:'[^'\\]*+'|\w++)[\s)]*+"
)
_CONCAT_ONLY = re.compile(
    rf"{_CONCAT_OPERAND}(?:(?:,|\|\|){_CONCAT_OPERAND})*+", re.IGNORECASE
)

# The preceding columns whose names occur in a rule's SQL. False positives, such as a word in a string, are harmless.
_REFERENCED_COLUMNS = let_sql(
    "words",
    r"regexp_extract_all(lower(rule.sql), r'[\p{L}\p{N}_]+', 0)",
    """filter(slice(_names, 1, rule.ordinal - 1),
        other -> array_contains(words, other.bare) OR contains(lower(rule.sql), other.in_backticks))""",
)

_NAMES = """transform(rules, rule -> struct(
    struct(rule.column_name AS name, rule.ordinal AS ordinal) AS input,
    lower(rule.column_name) AS bare,
    concat('`', replace(lower(rule.column_name), '`', '``'), '`') AS in_backticks))"""

_INPUTS = f"""CASE
    WHEN rule.sql IS NULL THEN NULL
    WHEN rule.arguments IS NULL THEN sort_array({_REFERENCED_COLUMNS}.input)
    ELSE filter(
        transform(rule.arguments, (argument, i) -> struct(
            concat('{ARGUMENT_PREFIX}', i + 1) AS name, int(array_position(rules.column_name, argument)) AS ordinal)),
        input -> input.ordinal BETWEEN 1 AND rule.ordinal - 1) END"""

# An expression's signature is a hash of everything that determines its type. Other columns use their data type.
_SIGNATURES = """aggregate(
    filter(rules, rule -> rule.sql IS NOT NULL),
    cast(map() AS map<int, string>),
    (digests, rule) -> map_concat(digests, map(rule.ordinal, sha2(to_json(struct(
        rule.template AS template,
        array_size(rule.literals) AS literals,
        rule.inputs.name AS names,
        transform(rule.inputs.ordinal, no -> coalesce(digests[no], rules[no - 1].data_type)) AS signatures)), 256))),
    digests -> transform(rules, rule -> if(rule.sql IS NULL, rule.data_type, digests[rule.ordinal])))"""

_DISTINCT_SIGNATURES = (
    "array_distinct(filter(rules, rule -> rule.sql IS NOT NULL).signature)"
)


@dataclass(frozen=True)
class Formula:
    """An analysed expression. `program` is a SQL lambda from a row's input cells and literals to the wrapped result.

    If `is_total` is true, the expression is known not to raise an error for any values of its input types.
    """

    value_type: DataType
    program: str
    is_total: bool

    @property
    def stored_type(self) -> str:
        return (
            "string"
            if isinstance(self.value_type, (*NESTED, BinaryType))
            else self.value_type.simpleString()
        )


@dataclass(frozen=True)
class Formulas:
    """The valid formulas of a set of specs and the error messages of the invalid ones, keyed by signature."""

    usable: dict[str, Formula]
    refused: dict[str, str]

    @classmethod
    def of(cls, specs: DataFrame) -> tuple[DataFrame, "Formulas"]:
        """Analyse the formulas of materialized specs from `resolve_expression_inputs`.

        The returned specs may have their literals parameterized.
        """
        formulas = cls({}, {})
        expressions = (
            _get_distinct_expressions(specs).limit(FORMULAS_PER_PLAN + 1).collect()
        )
        if len(expressions) > FORMULAS_PER_PLAN:
            parameterized = materialize(
                _with_signatures(specs.withColumn("_exact", F.col("rules")), lift=True)
            )
            formulas._add_all(
                specs.sparkSession, _get_distinct_expressions(parameterized).collect()
            )
            # Some arguments must be literals, as in `round(x, 2)`. Affected specs fall back to their original SQL.
            rules = "if(exists(map_values(_verdicts), verdict -> verdict.refusal IS NOT NULL), _exact, rules)"
            specs = materialize(
                formulas.with_verdicts(parameterized)
                .withColumn("rules", F.expr(rules))
                .select(specs.columns)
            )
            expressions = _get_distinct_expressions(specs).collect()
        formulas._add_all(specs.sparkSession, expressions)
        return specs, formulas._only([expr.signature for expr in expressions])

    def with_verdicts(self, specs: DataFrame) -> DataFrame:
        """Add `_verdicts`, which maps the signature of each of a spec's formulas to its `stored_type` or `refusal`."""
        analyses = {
            key: {"stored_type": formula.stored_type}
            for key, formula in self.usable.items()
        }
        analyses |= {key: {"refusal": reason} for key, reason in self.refused.items()}
        if len(analyses) <= FORMULAS_PER_PLAN:
            lookup = nested_literal(analyses, f"map<string, {_ANALYSIS_SCHEMA}>")
            entries = F.transform(
                F.expr(_DISTINCT_SIGNATURES), lambda key: F.struct(key, lookup[key])
            )
            return specs.withColumn("_verdicts", F.map_from_entries(entries))
        lookup_df = create_small_df(
            specs.sparkSession,
            analyses.items(),
            f"signature string, verdict {_ANALYSIS_SCHEMA}",
        )
        joined = specs.selectExpr(
            "spec_id", f"explode({_DISTINCT_SIGNATURES}) AS signature"
        ).join(lookup_df, "signature")
        analysis_map = F.map_from_entries(
            F.collect_set(F.struct("signature", "verdict"))
        ).alias("_verdicts")
        return specs.join(
            joined.groupBy("spec_id").agg(analysis_map), "spec_id", "left"
        )

    def in_bounded_plans(
        self, specs: DataFrame, transform: Callable[[DataFrame, "Formulas"], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to specs and their formulas, in buckets staged to Parquet if one plan would be too large.

        Specs are bucketed by a hash of their formula set, averaging half of `FORMULAS_PER_PLAN` formulas per bucket.
        """
        if len(self.usable) <= FORMULAS_PER_PLAN:
            return transform(specs, self)
        spark = specs.sparkSession
        work_dir = new_work_path(specs.sparkSession, "plans")
        spec_signatures = F.sort_array(F.expr(_DISTINCT_SIGNATURES))
        formula_count = (
            specs.select(spec_signatures.alias("own"))
            .distinct()
            .agg(F.sum(F.size("own")))
            .first()[0]
            or 1
        )
        bucket_id = F.pmod(
            F.xxhash64(spec_signatures),
            F.lit(math.ceil(2 * formula_count / FORMULAS_PER_PLAN)),
        )
        partitioned = write_table(
            specs.withColumn("plan", bucket_id).hint("rebalance", "plan"),
            f"{work_dir}/specs",
            "plan",
        )
        buckets = (
            partitioned.select("plan", F.explode_outer(spec_signatures).alias("key"))
            .groupBy("plan")
            .agg(F.collect_set("key"))
        )

        def process_bucket(bucket: Row) -> None:
            plan_id, signatures = bucket
            result = transform(
                partitioned.where(F.col("plan") == plan_id).drop("plan"),
                self._only(signatures),
            )
            result.write.parquet(f"{work_dir}/results/{plan_id}")

        empty_df = transform(partitioned.drop("plan").limit(0), self._only([]))
        empty_df.limit(0).write.parquet(f"{work_dir}/results/none")
        with ThreadPoolExecutor(_THREADS) as pool:
            list(
                pool.map(
                    inheritable_thread_target(spark)(process_bucket), buckets.collect()
                )
            )
        reader = spark.read.schema(empty_df.schema).option("recursiveFileLookup", True)
        return reader.parquet(without_wildcards(f"{work_dir}/results"))

    def _only(self, signatures: Sequence[str]) -> "Formulas":
        usable = {
            key: self.usable[key] for key in sorted(signatures) if key in self.usable
        }
        return Formulas(
            usable,
            {key: self.refused[key] for key in signatures if key in self.refused},
        )

    def _add_all(self, spark: SparkSession, uses: list[Row]) -> None:
        """Analyse new formulas concurrently, batched in dependency order so that input types are resolved first."""
        pending = {
            e.signature: e
            for e in uses
            if e.signature not in self.usable and e.signature not in self.refused
        }
        with ThreadPoolExecutor(_THREADS) as pool:
            while ready := [
                expr
                for expr in pending.values()
                if not any(source in pending for source in expr.sources)
            ]:
                list(
                    pool.map(
                        inheritable_thread_target(spark)(
                            lambda use: self._add(spark, use)
                        ),
                        ready,
                    )
                )
                for expr in ready:
                    del pending[expr.signature]

    def _add(self, spark: SparkSession, use: Row) -> None:
        if any(source in self.refused for source in use.sources):
            self.refused[use.signature] = (
                "it uses an expression that cannot be evaluated"
            )
            return
        try:
            types = [
                self.usable[s].value_type if s in self.usable else DataType.fromDDL(s)
                for s in use.sources
            ]
            self.usable[use.signature] = _analyse_expression(
                spark, use.template, use.is_lifted, use.names, types
            )
        except (PySparkException, Py4JJavaError, ValueError) as error:
            self.refused[use.signature] = str(error).strip().splitlines()[0]

    def may_fail(self, rule: Column) -> Column:
        """Check whether an expression in a spec's `rules` could raise an error, in its SQL or when parsing an input."""

        def is_safe_to_cast(input_ref: Column) -> Column:
            source = F.get("rules", input_ref["ordinal"] - 1)
            is_string = source["signature"] == "string"
            return is_string | source["generator"].isin(
                "sequence", "sequence_member", "int", "expr"
            )

        safe_keys = nested_literal(
            [key for key, formula in self.usable.items() if formula.is_total],
            "array<string>",
        )
        return ~(
            F.array_contains(safe_keys, rule["signature"])
            & F.forall(rule["inputs"], is_safe_to_cast)
        ).eqNullSafe(True)

    def results(self, rule: str, get_cells_sql: Callable[[str], str]) -> str:
        """Build SQL that evaluates one rule over a block. `get_cells_sql` maps a column ordinal to SQL for its cells.

        Each result is null if the evaluation failed; otherwise `unwrap_result` extracts its value.
        """
        rule_cells = get_cells_sql(f"{rule}.ordinal")
        sources = f"""concat(transform({rule}.inputs, input -> {get_cells_sql("input.ordinal")}),
            transform({rule}.literals, literal -> array_repeat(literal, size({rule_cells}))))"""
        input_rows = f"transform({rule_cells}, (unused, i) -> transform(sources, cells -> cells[i]))"
        branches = " ".join(
            f"WHEN '{key}' THEN transform(input_rows, {f.program})"
            for key, f in self.usable.items()
        )
        # The first branch never matches. It keeps the CASE expression valid when there are no formulas.
        case_sql = f"CASE {rule}.signature WHEN '' THEN array('') {branches} END"
        return let_sql("sources", sources, let_sql("input_rows", input_rows, case_sql))


def unwrap_result(result: str) -> str:
    """Build SQL that strips the marker used to distinguish a null result from a failed evaluation."""
    return f"if({result} = 'null', NULL, substr({result}, 2))"


def resolve_expression_inputs(specs: DataFrame) -> DataFrame:
    """Add `inputs` and `signature` to each rule. The inputs are the preceding columns that its SQL references."""
    inputs = F.expr(
        let_sql(
            "_names",
            f"if(has_sql, {_NAMES}, NULL)",
            f"transform(rules, rule -> {_INPUTS})",
        )
    )
    resolved = specs.withColumn(
        "rules",
        F.zip_with("rules", inputs, lambda rule, refs: rule.withField("inputs", refs)),
    )
    return _with_signatures(resolved, lift=False)


def _with_signatures(specs: DataFrame, lift: bool) -> DataFrame:
    """Add the SQL `template`, any extracted `literals` and the `signature` to each rule."""

    def add_template(rule: Column) -> Column:
        if not lift:
            return rule.withField("template", rule["sql"]).withField(
                "literals", F.array().cast("array<string>")
            )
        tokens = _tokenize_sql(rule["sql"])
        delimiter = F.lit(_PLACEHOLDER_DELIMITER)
        parts = F.transform(
            tokens,
            lambda t: F.coalesce(F.concat(delimiter, t["type"], delimiter), t["text"]),
        )
        literals = F.transform(
            F.filter(tokens, lambda t: t["type"].isNotNull()),
            lambda t: F.btrim(t.text, F.lit("'")),
        )
        return rule.withField("template", F.array_join(parts, "")).withField(
            "literals", literals
        )

    rules = F.zip_with(
        "rules",
        F.expr(_SIGNATURES),
        lambda rule, signature: rule.withField("signature", signature),
    )
    return specs.withColumn("rules", F.transform("rules", add_template)).withColumn(
        "rules", rules
    )


def _tokenize_sql(sql: Column) -> Column:
    """Split SQL into tokens, each with its `text` and, for a literal that can be parameterized, its Spark `type`.

    Integer literals stay inline if the SQL has a decimal literal, since their digits may affect the result's precision.
    """

    def classify_token(token: Column) -> Column:
        precision = F.length(token) - F.when(token.startswith("0"), 2).otherwise(1)
        scale = F.length(F.substring_index(token, ".", -1))
        literal_type = (
            F.when(token.rlike(_STRING_LITERAL), "string")
            .when(
                token.rlike(_DECIMAL_LITERAL),
                F.format_string("decimal(%d, %d)", precision, scale),
            )
            .when(token.rlike(_INTEGER_LITERAL), "int")
        )
        return F.struct(token.alias("text"), literal_type.alias("type"))

    tokens = F.when(
        sql.contains(_PLACEHOLDER_DELIMITER),
        F.array(F.struct(sql.alias("text"), F.lit(None).cast("string").alias("type"))),
    )
    tokens = tokens.otherwise(
        F.transform(F.regexp_extract_all(sql, F.lit(_TOKEN), 0), classify_token)
    )
    with_inline_ints = F.transform(
        tokens, lambda t: t.withField("type", F.when(t["type"] != "int", t["type"]))
    )
    return F.when(
        F.exists(tokens, lambda t: t["type"].startswith("decimal")), with_inline_ints
    ).otherwise(tokens)


def _get_distinct_expressions(specs: DataFrame) -> DataFrame:
    expressions_sql = """inline(transform(filter(rules, rule -> rule.sql IS NOT NULL), rule -> struct(
        rule.signature AS signature, rule.template AS template, size(rule.literals) > 0 AS is_lifted,
        rule.inputs.name AS names, transform(rule.inputs, input -> rules[input.ordinal - 1].signature) AS sources)))"""
    return (
        specs.where("error_code IS NULL AND has_sql")
        .selectExpr(expressions_sql)
        .distinct()
    )


def _analyse_expression(
    spark: SparkSession,
    sql: str,
    is_lifted: bool,
    names: Sequence[str],
    types: Sequence[DataType],
) -> Formula:
    cells_var = "_" * max(map(len, names), default=1) + "cells"
    if cells_var in sql:
        raise ValueError(f"an expression cannot use the name {cells_var}")
    concat_match = _CONCAT_ONLY.fullmatch(
        _LITERAL_PLACEHOLDER.sub("''", sql) if is_lifted else sql
    )
    is_total = bool(concat_match) and all(
        data_type in (StringType(), LongType()) for data_type in types
    )
    literal_types = _LITERAL_PLACEHOLDER.findall(sql) if is_lifted else []
    if is_lifted:
        indices = count(len(names))
        sql = _LITERAL_PLACEHOLDER.sub(
            lambda match: f" cast({cells_var}[{next(indices)}] AS {match[1]}) ", sql
        )
    typed_nulls = [
        f"cast(NULL AS {type_sql(data_type)}) AS {quoted(name)}"
        for name, data_type in zip(names, types)
    ]
    input_df = spark.range(0).selectExpr(
        *typed_nulls, f"array('') AS {cells_var}", f"NULL AS {cells_var}_unnamed"
    )
    # Parse the SQL on its own first, so that it cannot escape the parentheses it is wrapped in below.
    result_df = input_df.selectExpr(sql)
    if len(result_df.columns) != 1 or f"{cells_var}_unnamed" in result_df.columns[0]:
        raise ValueError("an expression must name its inputs, and cannot use *")
    if (
        "int" in literal_types
        and "decimal" in result_df._jdf.queryExecution().analyzed().toString()
    ):
        raise ValueError(
            "among decimals, a whole literal has another precision than a value of its type"
        )
    result_type = result_df.schema[0].dataType

    # The inputs become lambda variables. Spark cannot resolve one whose name has a dot, so those are aliased.
    aliases = {
        quoted(name).lower(): f"{cells_var}_{i}"
        for i, name in enumerate(names)
        if "." in name
    }
    body = _QUOTED_OR_COMMENT.sub(
        lambda token: aliases.get(token[0].lower(), token[0]), sql
    )
    eval_sql = let_sql(
        "result",
        f"(\n{body}\n)",
        f"coalesce(concat('=', {to_text('result', result_type)}), 'null')",
    )
    for position, (name, data_type) in enumerate(zip(map(quoted, names), types)):
        eval_sql = let_sql(
            aliases.get(name.lower(), name),
            from_text(f"{cells_var}[{position}]", data_type),
            eval_sql,
        )
    # try_to_binary returns null for any error in its argument, so a failing row fails its own spec and not the job.
    program = f"{cells_var} -> cast(try_to_binary({eval_sql}, 'utf-8') AS string)"

    # Analysing the expression in a filter rejects aggregates, windows and generators, which are not scalar functions.
    spark.range(0).where(f"transform(array(array('')), {program}) IS NULL")
    return Formula(_value_type(result_type), program, is_total)


def _value_type(result_type: DataType) -> DataType:
    """Return the data type that a result has in downstream expressions."""
    if isinstance(result_type, INTEGERS):
        return LongType()
    if isinstance(result_type, FLOATS):
        return DoubleType()
    if isinstance(result_type, TIMESTAMPS):
        return TimestampNTZType()
    preserved_types = (DecimalType, DateType, BooleanType, BinaryType, *NESTED)
    return result_type if isinstance(result_type, preserved_types) else StringType()
