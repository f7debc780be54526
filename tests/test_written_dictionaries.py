import csv
import io
import re
import time
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from tablewright import cli
from tablewright.operators.dictionaries.free_form import read_any_layout
from tablewright.operators.dictionaries.meanings import infer_semantic_types
from tablewright.operators.generation.blueprints import Blueprints
from tablewright.plans.batch import BatchOptions
from tablewright.plans.databases import Design, build_database
from tablewright.queries import dictionaries
from tablewright.sources.tables import read_table, create_small_df
from tests.models.lifelike import REALISTIC_TYPE_PATTERNS
from tests.support import assert_rows_equal, get_initial_plan, rows_of, table

# Synthetic data dictionaries that describe the same table in different formats.
LAYOUTS = {
    "list.md": """# Notes
## orders\r
- id (bigint): The key\r
- **email** (varchar(80)): \r
- `total` (decimal(9,2))""",
    "table.md": """### orders
| Column | Type | Notes |
|---|---|---|
| id | int | |
| email | text | |
| total | number | x |""",
    "rows.csv": """table,column,type,description
orders,id,int,
orders,email,text,To write to
orders,total,"decimal(9,2)",""",
    "ddl.sql": """CREATE TABLE orders (
  id INT NOT NULL, email VARCHAR(80),
  total DECIMAL(9, 2),
  PRIMARY KEY (id)
);""",
    "keys.yaml": "orders:\n  id: int\n  email: text\n  total: double # in euros\n",
    "prose.txt": "We sell things. The orders table has an id (int), an email and a total. Nothing else matters.",
    "cut.json": """{"tables": [{"name": "orders", "columns": [{"name": "id", "type": "int"},
        {"type": "text", "name": "email"}, {"name": "total", "type": "number", "descr""",
    "orders.json": """{"properties": {"id": {"type": "integer"}, "email": {"type": "string"},
        "total": {"type": "number"}}}""",
}

EXPECTED_SEMANTIC_TYPES = {
    "FirstName (text)": "given_name",
    "company_name (text)": "company",
    "mail_address (text)": "email",
    "phone number (text)": "phone",
    "date of birth (date)": "birth_date",
    "town_id (bigint)": "serial_number",
    "fld1 (text): The town it is in": "town",
    "fld2 (timestamp): The town": "moment",
    "status (bool)": "flag",
    "fld3 (blob)": "code",
    "e-mail (text)": "email",
    "price/unit (number)": "money",
    "country of birth (text)": "country",
    **{
        f"{name} (text)": name
        for name in "product_name school_name full_name ip_address job_title url gender".split()
    },
}

# The same table and constraints, in each format that supports constraints.
DOCS_WITH_CONSTRAINTS = {
    "rules.sql": """/* CREATE TABLE old (x INT); */ -- a note; with a semicolon
CREATE TABLE IF NOT EXISTS "price list" (
  -- This comment describes nothing.
  `id` INT,  -- The key, (really
  "unique" VARCHAR(9) CHECK ("unique" IN ('it''s', 'on, off')),
  shop INT NOT NULL,
  PRIMARY KEY (id), CONSTRAINT fk FOREIGN KEY (shop) REFERENCES shops ("shop no")
);
CREATE INDEX ix ON "price list" (shop);""",
    "rules.md": """\ufeff# Title\r
## price list\r
| Notes | RULES | Field | Mandatory | Data type |\r
| :--- | --- | --- | --- | --- |\r
| The key, (really | unique | `id` | Y | INT |\r
| | one of it's / on, off | unique | no | varchar(9) |\r
| | refers to shops(shop no) | shop | true | int |\r
## Changes\r
| Version | Author |\r
| 1 | Someone |""",
    "rules.csv": """Entity;Name;Type;Required;Constraints;Notes
price list;id;int;yes;unique;"The key, (really"
price list;unique;varchar(9);;one of it's / on, off;
price list;shop;int;Y;"refers to shops(shop no)";""",
    "rules.txt": """Ask the help desk first. Our price list table tracks three fields: an id (int), "unique"
(varchar(9)) and a shop (int). The id is required and unique. Regarding the id: The key, (really. The "unique" must be
one of it's or "on, off". The shop cannot be empty. The shop links to the shop
no of the shops table.""",
}

SENTENCES = {
    "The customers table consists of an id, a name and an email.": (
        "customers",
        "id|name|email",
    ),
    "You will find a title and a due date in the loans table. It also keeps a fine.": (
        "loans",
        "title|due date|fine",
    ),
    "We have a table named stock levels, with a shelf, a count (int), and a sku.": (
        "stock levels",
        "shelf|count|sku",
    ),
    "Table records includes the following attributes: `a, b`; c.": (
        "records",
        "a, b|c",
    ),
    "The fields of the stores table are city and zip. Old rows are archived.": (
        "stores",
        "city|zip",
    ),
    "Each flight has a gate and a record id. Later we added a delay too.": (
        "flight",
        "gate|record id|delay",
    ),
}

PADDING = " " * 100_000
EDGE_CASE_DOCS = {
    "unread.md": "## t\n- id (int): fine\n- Please do not edit this list by hand.\n\n| Name | Type |\n| | int |",
    "unread.txt": "The t table has an id. The colour is unique.",
    "padded.md": f"## t\n- a{PADDING}b!\n-{PADDING}c{PADDING}(int):{PADDING}x\n| Name |\n|{PADDING}d \\| e{PADDING}|",
    "padded.sql": f"create{PADDING}table t ({PADDING}a{PADDING}int{PADDING})",
    "padded.txt": f"The t table has{PADDING}an id{PADDING}and a b.\n{PADDING}x{PADDING}:{PADDING}!",
    "null.txt": None,
}

SHOP_DDL = """
CREATE TABLE lines (
  shop UUID NOT NULL REFERENCES shops (id), size TEXT NOT NULL CHECK (size IN ('S', 'M')), buyer TEXT REFERENCES people,
  share DECIMAL(2, 2), town VARCHAR(4), remark VARCHAR(20), other INT REFERENCES elsewhere (id), UNIQUE (shop, size));
CREATE TABLE shops (
  id UUID PRIMARY KEY, head UUID REFERENCES shops (id), owner TEXT UNIQUE REFERENCES people (email), day DATE UNIQUE,
  code CHAR(2) NOT NULL UNIQUE, tier TEXT UNIQUE CHECK (tier IN ('it''s', 'b')), seen TIMESTAMP UNIQUE,
  fee DECIMAL(3, 2) UNIQUE, seats TINYINT);
CREATE TABLE people (email VARCHAR(40) PRIMARY KEY, shop UUID NOT NULL REFERENCES shops (id));
CREATE TABLE grid (x CHAR(1) NOT NULL, y BOOLEAN NOT NULL, PRIMARY KEY (x, y));
CREATE TABLE roles (role TEXT PRIMARY KEY CHECK (role IN ('a', 'b')));
CREATE TABLE grants (id INT PRIMARY KEY, role TEXT REFERENCES roles (role));
CREATE TABLE uses (grant_id INT REFERENCES grants (id));
"""


@pytest.fixture(scope="module")
def described(spark):
    """Return the parsed rows of each document above, keyed by path and sorted by position."""
    bodies = (
        LAYOUTS
        | DOCS_WITH_CONSTRAINTS
        | EDGE_CASE_DOCS
        | {line: f"- {line}" for line in EXPECTED_SEMANTIC_TYPES}
        | {text: text for text in SENTENCES}
    )
    rows = infer_semantic_types(
        read_any_layout(
            create_small_df(spark, bodies.items(), "doc_path string, body string")
        )
    ).collect()
    rows.sort(key=lambda row: row.position)
    return {path: [row for row in rows if row.doc_path == path] for path in bodies}


def group_cells_by_column(cells_df):
    cells_by_column = defaultdict(list)
    for doc_path, table_name, column_name, _, cell in sorted(
        rows_of(cells_df), key=lambda row: row[:4]
    ):
        cells_by_column[doc_path, table_name, column_name].append(cell)
    return dict(cells_by_column)


@pytest.mark.parametrize("path", LAYOUTS)
def test_all_formats_yield_same_columns_and_semantic_types(described, path):
    expected = [
        ("orders", "id", "serial_number"),
        ("orders", "email", "email"),
        ("orders", "total", "money"),
    ]
    assert [
        (row.table_name, row.column_name, row.meaning) for row in described[path]
    ] == expected


def test_infers_semantic_types_from_names_descriptions_and_data_types(described):
    assert {
        line: described[line][0].meaning for line in EXPECTED_SEMANTIC_TYPES
    } == EXPECTED_SEMANTIC_TYPES


@pytest.mark.parametrize("path", DOCS_WITH_CONSTRAINTS)
def test_all_formats_yield_same_constraints(described, path):
    fields = (
        "column_name",
        "data_type",
        "is_required",
        "unique_sets",
        "refers_to",
        "listed_values",
        "description",
    )
    assert {row.table_name for row in described[path]} == {"price list"}
    assert [tuple(row[field] for field in fields) for row in described[path]] == [
        ("id", "int", True, [["id"]], None, None, "The key, (really"),
        ("unique", "varchar(9)", False, [], None, ["it's", "on, off"], None),
        ("shop", "int", True, [], ("shops", "shop no"), None, None),
    ]


@pytest.mark.parametrize("text", SENTENCES)
def test_parses_table_and_column_names_from_varied_prose(described, text):
    table_name, columns = SENTENCES[text]
    assert [(row.table_name, row.column_name) for row in described[text]] == [
        (table_name, c) for c in columns.split("|")
    ]


def test_whitespace_padding_adds_little_parsing_overhead(spark, described):
    def measure_parse_seconds(padding):
        bodies = [
            (path, body and body.replace(PADDING, padding))
            for path, body in EDGE_CASE_DOCS.items()
        ]
        start_time = time.perf_counter()
        read_any_layout(
            create_small_df(spark, bodies, "doc_path string, body string")
        ).collect()
        return time.perf_counter() - start_time

    assert measure_parse_seconds(PADDING) < 2 * measure_parse_seconds(" ") + 3


def test_reports_unparseable_text(described):
    assert {
        path: [row.column_name or row.unread[:25] for row in described[path]]
        for path in EDGE_CASE_DOCS
    } == {
        "unread.md": ["id", "- Please do not edit this", "| | int |"],
        "unread.txt": ["id", "The colour is unique"],
        "padded.md": ["- a".ljust(25), "c", "d | e"],
        "padded.sql": ["a"],
        "padded.txt": ["id", "b"],
        "null.txt": [],
    }


def test_free_form_dictionaries_produce_valid_specs(spark, sample_dir):
    columns_df = dictionaries.free_form_dictionary_to_specs(spark, sample_dir)
    valid_column_counts = Counter(
        path
        for (path,) in rows_of(columns_df.where("problem IS NULL").select("doc_path"))
    )
    for row in table(sample_dir, "dictionary_docs"):
        assert bool(valid_column_counts[row.doc_path]) == bool(
            re.search(r'^- |"type"', row.body or "", re.MULTILINE)
        ), row.doc_path
    specs_df = Design.of(read_table(spark, sample_dir, "dictionary_docs"), 5).specs
    assert (
        Blueprints.from_files(specs_df, extended=True)
        .specs.where("error_code IS NOT NULL")
        .isEmpty()
    )


def test_tables_satisfy_types_and_constraints_or_are_rejected(spark, tmp_path):
    (tmp_path / "docs" / "sub").mkdir(parents=True)
    (tmp_path / "docs" / "sub" / "shop.sql").write_text(SHOP_DDL)
    (tmp_path / "docs" / "note.txt").write_text("Nothing here.")
    database = build_database(
        spark, str(tmp_path / "docs"), 60, BatchOptions(str(tmp_path / "out"))
    )
    failures_df = database.outcomes.where("status != 'ok'").select("error_code")
    assert_rows_equal(failures_df, [("no_columns",)] + [("rules_cannot_hold",)] * 3)
    cells = {
        f"{name}.{column}": values
        for (_, name, column), values in group_cells_by_column(database.cells()).items()
    }
    assert {name.partition(".")[0] for name in cells} == {
        "lines",
        "shops",
        "people",
        "grid",
    }
    assert all(len(values) == 60 and any(values) for values in cells.values())

    for unique_key in (
        "shops.id",
        "shops.owner",
        "shops.day",
        "shops.code",
        "shops.seen",
        "shops.fee",
        "people.email",
        "lines.shop lines.size",
        "grid.x grid.y",
    ):
        distinct_keys = set(zip(*(cells[name] for name in unique_key.split())))
        assert len(distinct_keys) == 60 and all(map(all, distinct_keys)), unique_key
    assert Counter(cells["shops.tier"]) == {"it's": 1, "b": 1, None: 58}
    foreign_keys = dict.fromkeys(
        ["lines.shop", "shops.head", "people.shop"], "shops.id"
    )
    for child, parent in (
        foreign_keys | dict.fromkeys(["lines.buyer", "shops.owner"], "people.email")
    ).items():
        assert set(cells[child]) - {None} <= set(cells[parent]), child
    patterns = {
        "shops.id": REALISTIC_TYPE_PATTERNS["guid"][0],
        "people.email": REALISTIC_TYPE_PATTERNS["email"][0],
        "shops.code": "..",
        "shops.fee": r"\d\.\d\d",
        "lines.share": r"0\.\d\d",
        "lines.town": "[A-Z][a-z]{3}",
        "lines.size": "S|M",
        "lines.remark": "[a-z ]{1,20}",
        "shops.seats": r"\d\d?|100",
        "grid.x": ".",
        "grid.y": "true|false",
    }
    for name, pattern in patterns.items():
        assert all(
            re.fullmatch(pattern, cell) for cell in cells[name] if cell is not None
        ), name


def test_cli_generate_reproduces_rows_from_dictionary_specs(spark, tmp_path):
    (tmp_path / "shop.txt").write_text(
        "The customers table consists of an id, a name and an email."
    )
    common_args = ["--output", str(tmp_path / "out"), "--log-level", "off"]
    assert (
        cli.main(["dictionary", str(tmp_path / "missing.txt"), *common_args], spark)
        == 2
    )
    assert not (tmp_path / "out").exists()
    assert (
        cli.main(
            [
                "dictionary",
                str(tmp_path / "shop.txt"),
                "--rows",
                "7",
                "--run-id",
                "a",
                *common_args,
            ],
            spark,
        )
        == 0
    )
    (spec_path,) = (tmp_path / "out" / "_specs").glob("*/*.json")
    assert (
        cli.main(
            [
                "generate",
                str(spec_path.parent),
                "--run-id",
                "b",
                "--strict",
                *common_args,
            ],
            spark,
        )
        == 0
    )
    first_csv, second_csv = (
        next(tmp_path.glob(f"out/{run_id}/customers.csv/part-*")).read_text()
        for run_id in "ab"
    )
    assert (
        first_csv == second_csv
        and first_csv.startswith("id,name,email\n1,")
        and first_csv.count("\n") == 8
    )


def test_tables_from_sample_csv_dictionaries_satisfy_constraints(spark, sample_dir):
    cells = group_cells_by_column(
        dictionaries.dictionary_file_to_database(spark, sample_dir)
    )
    checked_count = 0
    spec_rows = dictionaries.dictionary_texts_to_specs(spark, sample_dir).collect()
    rejected_tables = {
        row[:2] for row in spec_rows if row.problem == "rules_cannot_hold"
    }
    assert cells.keys() == {
        row[:3]
        for row in spec_rows
        if not row.problem and row[:2] not in rejected_tables
    }
    for doc in table(sample_dir, "dictionary_texts"):
        body = (doc.body or "").lstrip("\ufeff")
        if (
            not (header_match := re.match("(?i)(?:table|entity)([,;])", body))
            or "unique; one of" in body
            or body[-1] != "\n"
        ):
            continue
        for record in csv.DictReader(io.StringIO(body), delimiter=header_match[1]):

            def get_field(*headers):
                return next(
                    (
                        value.strip()
                        for key, value in record.items()
                        if key.lower().strip() in headers
                    ),
                    "",
                )

            values = cells[
                doc.doc_path,
                get_field("table", "entity"),
                get_field("column", "field", "name"),
            ]
            non_null_values, constraints = [
                value for value in values if value is not None
            ], get_field("rules", "constraints")
            assert len(values) == 50 and non_null_values
            assert non_null_values == values or get_field(
                "required", "mandatory"
            ).lower() not in ("yes", "y", "true")
            assert "unique" not in constraints or len(set(non_null_values)) == len(
                non_null_values
            )
            if foreign_key_match := re.search(r"refers to (.*)\((.*)\)", constraints):
                assert set(non_null_values) <= set(
                    cells.get(
                        (doc.doc_path, *foreign_key_match.groups()), non_null_values
                    )
                )
            if enum_match := re.search("one of ([^;]*)", constraints):
                assert set(non_null_values) <= set(enum_match[1].split(" / "))
            if length_match := re.search(
                r"char\((\d+)", get_field("type", "data type")
            ):
                assert max(map(len, non_null_values)) <= int(length_match[1])
            if decimal_match := re.search(
                r"(\d+), ?(\d+)", get_field("type", "data type")
            ):
                assert all(
                    Decimal(v).scaleb(int(decimal_match[2])) % 1 == 0
                    for v in non_null_values
                )
                assert max(map(Decimal, non_null_values)) < 10 ** (
                    int(decimal_match[1]) - int(decimal_match[2])
                )
            checked_count += 1
    assert checked_count


def test_initial_plans_do_not_broadcast_documents_or_saved_cells(spark, tmp_path):
    (tmp_path / "list.md").write_text(LAYOUTS["list.md"])
    database = build_database(
        spark, str(tmp_path / "list.md"), 5, BatchOptions(str(tmp_path / "out"))
    )
    assert "Broadcast" not in get_initial_plan(database.design.problems)
    assert "Broadcast" not in get_initial_plan(database.cells())
    expected = [
        ("list.md", "orders", name, row_no)
        for name in ("id", "email", "total")
        for row_no in range(5)
    ]
    assert_rows_equal(database.cells().drop("cell"), expected)


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the executed plan of each checkpoint and Parquet write, including join strategies chosen at runtime."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_and_capture_plan(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    def write_and_capture_plan(writer, path, **options):
        original_parquet(writer, path, **options)
        checkpoint_and_capture_plan(writer._df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_capture_plan)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    return plans


def test_design_from_documents_dataframe_does_not_broadcast(spark, plans_run):
    docs_df = create_small_df(
        spark,
        [("shop.sql", SHOP_DDL), ("note.txt", "Nothing here.")],
        "doc_path string, body string",
    )
    problems_df = (
        Design.of(docs_df, 60).problems.checkpoint().select("doc_path", "problem")
    )
    assert_rows_equal(
        problems_df,
        [("note.txt", "no_columns")] + [("shop.sql", "rules_cannot_hold")] * 3,
    )
    assert plans_run and not any("BroadcastExchange" in plan for plan in plans_run)


def test_building_and_reading_database_does_not_broadcast(spark, tmp_path, plans_run):
    (tmp_path / "list.md").write_text(LAYOUTS["list.md"])
    database = build_database(
        spark, str(tmp_path / "list.md"), 5, BatchOptions(str(tmp_path / "out"))
    )
    assert database.cells().checkpoint().count() == 15
    assert plans_run and not any("BroadcastExchange" in plan for plan in plans_run)
