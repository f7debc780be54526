import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tablewright.operators.profiling.dictionary import profile_tables
from tablewright.plans.batch import BatchOptions
from tablewright.plans.manifest import Manifest
from tablewright.plans.twins import generate_from_dictionary
from tablewright.queries import dictionaries, load_reference_sql
from tests.models.specs import INVALID, parse_strict_json, get_string
from tests.support import (
    assert_count_near_expected,
    assert_rows_equal,
    round_decimal,
    rows_of,
    run_sql,
    table,
)


def parse_dictionary_columns(document) -> dict:
    def get_typed_field(obj, key, expected_type):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if isinstance(value, expected_type) else None

    if get_typed_field(document, "tables", list) is not None:
        column_entries = [
            (
                get_string(t, "name"),
                get_string(c, "name"),
                c,
                get_typed_field(c, "required", bool) is True,
            )
            for t in document["tables"]
            for c in get_typed_field(t, "columns", list) or []
        ]
    else:
        column_entries = [
            (name, key, c, key in (get_typed_field(t, "required", list) or []))
            for name, t in (
                get_typed_field(document, "definitions", dict) or {}
            ).items()
            for key, c in (get_typed_field(t, "properties", dict) or {}).items()
        ]
    return {
        (name, key): (
            get_string(c, "type") and c["type"].strip(" ").lower(),
            required,
            get_string(c, "description"),
        )
        for name, key, c, required in column_entries
        if name is not None and key is not None
    }


def test_both_json_layouts_are_imported(spark, data_dir):
    expected = []
    for row in table(data_dir, "dictionary_docs"):
        document = parse_strict_json(row.body)
        columns = [
            (row.doc_path, *key, *attrs, None)
            for key, attrs in parse_dictionary_columns(document).items()
        ]
        expected += columns or [
            (
                row.doc_path,
                *[None] * 5,
                "not_json" if document is INVALID else "no_columns",
            )
        ]
    assert_rows_equal(dictionaries.dictionary_docs_import(spark, data_dir), expected)


def test_rows_follow_the_rules_derived_from_the_dictionary(spark, data_dir):
    rules_sql = f"""FROM ({load_reference_sql("dictionary_to_specs")})
        JOIN (SELECT table_name, column_name, ordinal, categories FROM ({load_reference_sql("current_entries")}))
        USING (table_name, column_name) ORDER BY ordinal, column_name"""
    field_names, rules = run_sql(data_dir, rules_sql)
    rules_by_table = defaultdict(list)
    for rule in (dict(zip(field_names, row)) for row in rules):
        rules_by_table[rule["table_name"]].append(rule)
    usable = {
        name: rules
        for name, rules in rules_by_table.items()
        if all(r["spec_type"] != "unknown_type" for r in rules)
    }
    rows = rows_of(dictionaries.generate_from_dictionary(spark, data_dir))
    keys = [
        (name, n, len(rules))
        for name, rules in usable.items()
        for n in range(max(r["num_rows"] for r in rules))
    ]
    assert_rows_equal((row[:3] for row in rows), keys)

    null_counts, expected_nulls = Counter(), Counter()
    for name, row_no, _, cells in rows:
        for rule, cell in zip(usable[name], cells):
            spec_type, low, high, places = (
                rule[key] for key in ("spec_type", "low", "high", "places")
            )
            null_counts[name, rule["column_name"]] += cell is None
            expected_nulls[name, rule["column_name"]] += (
                1 if spec_type == "expr" else rule["null_pct"] / 100
            )
            if cell is None:
                continue
            if spec_type in ("int", "decimal"):
                assert f"{round_decimal(cell, places or 0):f}" == cell
                assert (
                    round_decimal(low, places or 0)
                    <= Decimal(cell)
                    <= round_decimal(high, places or 0)
                )
            elif spec_type in ("date", "timestamp"):
                assert len(cell) == len(low) and low <= cell <= high
            elif spec_type == "choice":
                assert any(
                    c and c["value"] == cell and c["n"] for c in rule["categories"]
                )
            elif spec_type == "sequence":
                assert cell == str(int(low) + row_no)
            else:
                assert re.fullmatch(rule["pattern_format"].replace("?", "[A-Z]"), cell)
    for key, expected in expected_nulls.items():
        assert_count_near_expected(null_counts[key], expected, key)


@pytest.mark.parametrize("scale", [0.5, 2000])
def test_tables_are_saved_with_their_declared_types(spark, tmp_path, scale):
    source_df = spark.range(100).selectExpr(
        "tinyint(id % 50) AS small",
        "float(id / 8) AS part",
        "cast(id / 4 AS decimal(12, 2)) AS price",
        "id % 2 = 0 AS even",
        "date_from_unix_date(int(id)) AS day",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-03-29') AS at",
        "binary(NULL) AS none",
    )
    dictionary = profile_tables(
        {
            "good": source_df,
            "nested/table": spark.range(3).selectExpr("array(id) AS ids"),
        }
    )
    generate_from_dictionary(dictionary, "r", BatchOptions(str(tmp_path)), scale)
    manifest = Manifest(spark, str(tmp_path))
    outcomes_df = manifest.read().select("spec_path", "rows_written", "error_detail")
    assert_rows_equal(
        outcomes_df,
        [("good", int(100 * scale), None), ("nested/table", None, "unknown_type: ids")],
    )
    assert spark.read.parquet(f"{tmp_path}/r/good.parquet").dtypes == source_df.dtypes
    assert [
        json.loads(path.read_text())["name"]
        for path in (tmp_path / "r" / "specs").glob("*.json")
    ] == ["good"]
