"""Small edge-case tables. All of the data, including the deliberately corrupted text, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import column, spec

START = datetime(2025, 3, 30, 1, 30)
NAN, INF = float("nan"), float("inf")
EDGE_CASE_TEXTS = [
    "",
    " pad ",
    "a,b",
    'say "hi"',
    "l1\nl2",
    "l1\r\nl2",
    "cr\r",
    "\\N",
    "NULL",
    "back\\",
    "Zoë",
    "😀",
    "\uffff",
    "#1?",
    None,
]

ID_COLUMN = column("id", "sequence")
ALL_TYPE_COLUMNS = (
    column("id", "sequence", start=10, step=-3),
    column("n", "int", min=-2, max=3, null_pct=25),
    column("price", "decimal", min=-0.125, max=0.125),
    column("wide", "decimal", min=-99999999999, max=99999999999.5, scale=6),
    column("due date", "date", min="1969-12-30", max="1970-01-02"),
    column(
        "a.b",
        "timestamp",
        min="2025-03-30 01:59:58",
        max="2025-03-30 02:00:03",
        null_pct=50,
    ),
    column(
        "tier",
        "choice",
        values=["never", "a,b", "", "l1\nl2", 'q"', "a,b"],
        weights=[0, 1, 2, 3, 1, 1],
    ),
    column("flag", "choice", values=[True, False]),
    column("code", "pattern", format="?😀\\#-#"),
    column("token", "uuid"),
    column("note", "words", vocabulary=["é", "b", "b"], min=1, max=3),
    column("town", "lookup", pool="places", column="town", null_pct=10),
    column("blank", "pattern", format="", null_pct=100),
)

_EDGE_CASE_DOCUMENTS = [
    None,
    "",
    " ",
    "null",
    "3",
    '"text"',
    "[]",
    "{}",
    " {}\r\n",
    "{} x",
    "{}]",
    "{},1",
    "{}{}",
    "\ufeff{}",
    "{'name': 'x'}",
    '{"name": "a",}',
    '{"x": NaN}',
    '{"x": 01}',
    '{"x": "a\tb"}',
    '{"name": 1, "name": "last"}',
    '{"name": null}',
    '{"name": "a\\n"}',
    '{"name": "_a"}',
    '{"name": "²٣ é"}',
    '{"name": 5}',
    '{"Name": "../x"}',
    '{"name": "a/b"}',
    '{"num_rows": 2.0}',
    '{"num_rows": 1e2}',
    '{"num_rows": -0}',
    '{"num_rows": true}',
    '{"num_rows": "1"}',
    '{"num_rows": 9223372036854775807}',
    '{"num_rows": 9223372036854775808}',
    '{"file_format": ["csv"]}',
    '{"line_ending": "UNIX"}',
    '{"columns": {}}',
    '{"columns": "[]"}',
    '{"columns": null}',
    '{"columns": [{"name": "a", "type": "int", "min": 9, "min": 1, "max": 2.0}, {"name": "b", "type": "decimal",'
    ' "min": 1e-2, "max": 2.5E1}]}',
]

_EDGE_CASE_COLUMNS = [
    None,
    3,
    "text",
    [],
    {},
    {"name": 1, "type": "uuid"},
    column("", "uuid"),
    column("É", "uuid"),
    column("é", "uuid"),
    {"name": "t"},
    {"name": "u", "type": 1},
    column("v", "UUID"),
]
_EDGE_CASE_PARAMETERS = {
    "uuid": [{"null_pct": value} for value in (None, -1, 101, 5.0, "5", True, 10**20)]
    + [{"min": "ignored"}],
    "sequence": [
        {"start": None},
        {"start": 1.0},
        {"step": 0},
        {"step": -(10**11)},
        {"start": 10**11 - 1},
        {"step": 2**63},
    ],
    "int": [
        {"min": 1},
        {"min": 2, "max": 1},
        {"min": 1, "max": 1},
        {"min": 0, "max": 10**11},
        {"min": False, "max": 1},
    ],
    "decimal": [
        *(
            {"min": 0, "max": 1, "scale": scale}
            for scale in (None, -1, 0, 6, 7, 2.0, 10**10)
        ),
        {"min": 0.004, "max": 0.001},
        {"min": "0", "max": 1},
        {"min": 0, "max": 1e11},
        {"min": -1e300, "max": 1},
    ],
    "date": [
        {"min": min_date, "max": "2024-03-01"}
        for min_date in (
            "2024-02-29",
            "2023-02-29",
            "2024-3-1",
            "2024-01-01 00:00:00",
            "2024-01-01\n",
            "0001-01-01",
            5,
        )
    ],
    "timestamp": [
        {"min": "2024-01-01 00:00:00", "max": f"2024-01-01{suffix}"}
        for suffix in (
            "",
            " 00:00:00",
            "T01:00:00",
            " 24:00:00",
            " 01:00:60",
            " 01:00:00.5",
        )
    ],
    "choice": [
        *(
            {"values": values}
            for values in ([], [1], ["a", True], ["a", None], "a", [False])
        ),
        *(
            {"values": ["a", "b"], "weights": w}
            for w in (None, [1], [0, 0], [-1, 2], [1, 1.0], [0, 1], [1, 10**11], 3)
        ),
    ],
    "pattern": [{}, {"format": 1}],
    "words": [
        *(
            {"vocabulary": words, "min": 1, "max": 1}
            for words in ([], [""], ["a b"], [1], ["a"])
        ),
        {"vocabulary": ["a"], "min": 0, "max": 1},
        {"vocabulary": ["a"], "min": 2, "max": 1},
    ],
    "lookup": [
        {"pool": "places"},
        {"pool": "Places", "column": "town"},
        {"pool": "retired", "column": "label"},
    ],
    "expr": [{}, {"sql": 1}, {"sql": ""}],
}


def _lookup_column(parent: str, parent_column: str = "id", **more) -> dict:
    return column(f"to_{parent}", "lookup", pool=parent, column=parent_column, **more)


def _make_spec_bodies() -> dict[str, str | None]:
    bodies = {f"odd/{i}.json": body for i, body in enumerate(_EDGE_CASE_DOCUMENTS)}
    param_columns = [
        column(f"{t}{i}", t, **params)
        for t, cases in _EDGE_CASE_PARAMETERS.items()
        for i, params in enumerate(cases)
    ]
    bodies["odd/columns.json"] = spec("columns", 1, *_EDGE_CASE_COLUMNS, *param_columns)
    for file_format, line_ending in (
        ("csv", "unix"),
        ("csv", "windows"),
        ("json", "windows"),
        ("parquet", "unix"),
    ):
        name = f"{file_format} {line_ending}"
        bodies[f"all/{name}.json"] = spec(
            name,
            400,
            *ALL_TYPE_COLUMNS,
            file_format=file_format,
            line_ending=line_ending,
        )
        bodies[f"all/none/{name}.json"] = spec(
            name, 0, *ALL_TYPE_COLUMNS, file_format=file_format, line_ending=line_ending
        )
    for path in (
        "top.json",
        "/rooted.json",
        "all/_u.json",
        "all/.h.json",
        "all/B.JSON",
        "all/[x] 1%.json",
        "all//d.json",
    ):
        bodies[path] = spec(
            "twin" if path.startswith("all/") else "single", 3, ID_COLUMN
        )
    bodies["only/deep/er/notes.txt"] = "not a spec"
    dependencies = {
        **{f"c{i}": [f"c{i - 1}"] for i in range(1, 12)},
        **{
            "c0": [],
            "wide": ["c0", "c11", "c5"],
            "own": ["own"],
            "below_own": ["own", "c1"],
            "lost": ["nowhere"],
        },
        **{
            "below_lost": ["lost"],
            "x1": ["x2"],
            "x2": ["x3"],
            "x3": ["x1", "c0"],
            "between": ["x1"],
        },
        **{"y1": ["y2", "between"], "y2": ["y1"]},
    }
    bodies |= {
        f"graph/{name}.json": spec(name, 5, ID_COLUMN, *map(_lookup_column, parents))
        for name, parents in dependencies.items()
    }
    bodies["graph/z copy.json"] = spec("c0", 7, ID_COLUMN, column("extra", "uuid"))
    bodies["graph/to copy.json"] = spec(
        "to copy", 9, _lookup_column("c0", "extra", null_pct=20)
    )
    return bodies


def _make_spec_edits(
    paths: list[str], rng: random.Random
) -> tuple[list[tuple], dict[str, str]]:
    """Return the edit rows and the original bodies of the additional spec files they modify."""
    base_columns = [
        column("a", "int", min=1, max=100),
        column("b", "uuid"),
        column("c", "decimal", min=0.00001, max=1),
    ]
    variants = [
        spec("e", 2, *base_columns),
        spec("e", 3, *reversed(base_columns), file_format="json"),
        spec(
            "e",
            4,
            7,
            {"name": "a"},
            base_columns[1] | {"null_pct": 0},
            column("d", "uuid"),
            column("d", "int"),
        ),
        spec("e", 5, ID_COLUMN, column("bad", "expr", sql="1 / (id - 3)")),
        spec(
            "e",
            6,
            ID_COLUMN,
            column("good", "expr", sql="id + 1"),
            file_format="parquet",
        ),
        None,
        "{",
    ]
    edited_paths = [
        *rng.sample(paths, 12),
        "graph/c3.json",
        "graph/x1.json",
        "new/1.json",
        "new/2.json",
        "all/new.json",
    ]
    rows = []
    for edit_id in range(70):
        kind = rng.choice(["put", "put", "put", "delete", "PUT"])
        edited_at = START + timedelta(rng.randint(-1, 2))
        received_at = START + timedelta(rng.randint(0, 9))
        rows.append(
            (
                edit_id,
                rng.choice(edited_paths),
                kind,
                rng.choice(variants),
                edited_at,
                received_at,
            )
        )
    equivalent_body = (
        variants[0]
        .replace("100", "1e2")
        .replace("1e-05", "0.000010")
        .replace('"b"', '"\\u0062"')
    )
    rows += [
        (100 + i, f"edited/{i}.json", "put", body, START, START)
        for i, body in enumerate([equivalent_body, *variants])
    ]
    return rows + rows[:9], {
        f"edited/{i}.json": variants[0] for i in range(len(variants) + 1)
    }


def _make_run_log(rng: random.Random) -> list[tuple]:
    url = "http://h/a.b?count=1&x/m.{f}?count={n}&line_ending=unix"
    messages = [
        "Run ID: r",
        "Run ID: ",
        "Schema Count: {n}",
        "Schema Count: " + "9" * 19,
        "Concurrency: 5",
        "",
        "Schema Count: ٣",
        "Completed: 1 successful, 0 failed",
        "Progress: 1/2 datasets downloaded",
        "Concurrency: 5\n",
        *[
            "[{d}] Calling POST " + url,
            "[{d}] POST " + url + " - HTTP 200 (O) - (K) - {n}.50s",
            "[{d}] Saved to p: q\r",
        ]
        * 3,
        "Failed to process schema a b:c: d: e",
        "Failed to process schema : a: b",
        "Failed to process schema a: ",
        "[] Saved to p",
        "[a]] Saved to p",
        "[{d}] Calling POST a b.csv?count=1&line_ending=unix",
    ]
    rows = []
    for line_id in rng.sample(range(-50, 10**12, 10**9), 700):
        timestamp = (START + timedelta(minutes=rng.randrange(0, 200, 5))).isoformat()
        prefix = rng.choice(
            [f"[{timestamp}Z] [INFO] "] * 15
            + ["[2025-02-30T00:00:00Z] [INFO] ", f"[{timestamp}Z] [info] ", ""]
        )
        message = rng.choice(messages).format(
            d=rng.choice("aA[é"), f=rng.choice(["csv", "J"]), n=rng.randint(0, 9)
        )
        rows.append(
            (line_id, rng.choice(["hot"] * 6 + ["r1", "R1", "r2"]), prefix + message)
        )
    return rows + rows[:40]


def _make_run_outcomes(paths: list[str], rng: random.Random) -> list[dict]:
    choice = rng.choice
    spec_paths = [*rng.sample(paths, 15), *["top.json"] * 8, "unknown.json"]
    durations = [
        None,
        NAN,
        INF,
        -1.0,
        0.0,
        0.0009,
        0.001,
        0.0015,
        1.0005,
        1.0,
        2.0,
        2.0,
        3.5,
        1e9,
        2e9,
    ]
    rows = [
        {
            "outcome_id": outcome_id,
            "run_id": choice(["hot", "hot", "r1", "R1"]),
            "attempt_id": choice("abcB"),
            "spec_path": choice(spec_paths),
            "dataset_name": choice(["d", None]),
            "file_format": choice(["csv", "CSV", None]),
            "rows_requested": choice([None, -1, 0, 1000]),
            "rows_written": choice([None, 0, 7, 10**12]),
            "output_path": choice(["p", "P", "q", None]),
            "status": choice(["ok", "ok", "failed", "OK"]),
            "error_code": choice([None, "e1", "e2", "E"]),
            "duration_s": choice(durations),
            "finished_at": START
            + timedelta(
                choice([-7, 0, 0, 1, 40]),
                choice([*range(7), 3600, 7200]),
                choice([0, 0, 499]),
            ),
        }
        for outcome_id in rng.sample(range(-5, 1000), 500)
    ]
    return rows + rows[:30]


def _make_dataset_files(rng: random.Random) -> list[tuple]:
    base_record = {
        "id": "10",
        "n": "-02.00",
        "price": "0.130",
        "wide": "5",
        "due date": "1970-01-01",
        "a.b": "2025-03-30 02:00:00",
        "tier": "a,b",
        "flag": "true",
        "code": "Q😀\\1-2",
        "token": "00000000-0000-4000-b000-000000000000",
        "note": "é b",
        "town": " pad ",
        "blank": "",
        "stray": "x",
    }
    edge_case_values = [
        None,
        None,
        "",
        "7",
        "1e0",
        "+1",
        ".5",
        "0.125",
        "never",
        "True",
        "b  b",
        "q😀\\1-2",
        "1970-1-1",
        'q"',
        "9" * 50,
    ]

    def maybe_corrupt(value: str | None) -> str | None:
        return value if rng.random() < 0.6 else rng.choice(edge_case_values)

    def to_csv_field(value: str | None) -> str:
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    bodies = []
    for _ in range(4):
        records = [
            {name: maybe_corrupt(value) for name, value in base_record.items()}
            for _ in range(12)
        ]
        lines = [
            ",".join(base_record),
            *(",".join(map(to_csv_field, record.values())) for record in records),
        ]
        bodies += [
            ("csv", rng.choice(["\n", "\r\n"]).join(lines)),
            ("json", "\n".join(map(json.dumps, records))),
        ]
    files = [
        (f"values/{i}.{ext}", "r", "all/csv unix.json", body)
        for i, (ext, body) in enumerate(bodies)
    ]

    fixed_bodies = [
        None,
        "",
        "\n",
        "\ufeff",
        "id\n1\n2\n3",
        "\ufeffid\r\n1\r\n\r\n2\r\n3\r\n",
        "x\n1\n2\n3\n",
        "id,id\n",
        'id,""\n',
    ]
    fixed_bodies += [
        '{"id":1}\n{"id":2,"id":2.50}\r\n\n{"i\\u0064":-0}',
        "{}\n{}\n{}",
        '{"id":[1]}',
        '{"id":1} \n \n',
        '{"a":"{\\n\\""}',
    ]
    fixed_bodies += [
        "a\n" + '"' + 'x""\n' * 20_000 + '"',
        ",".join(f"c{i}" for i in range(3000)) + "\n" + "," * 2999,
    ]
    files += [
        (f"fixed/{i}.{ext}", "r", "top.json", body)
        for i, body in enumerate(fixed_bodies)
        for ext in ("csv", "json", "CSV")
    ]
    fragments = {
        "csv": ["a", "b", ",", ",", '"', '""', '"a\n,"', "\n", "\n", "\r\n", "\r", " "],
        "json": [
            '{"a":1}',
            '{"a":null,"b":"null"}',
            "\n",
            "\n",
            "\r\n",
            "\r",
            " ",
            '{"b":1E+2,',
            '"a":true}',
            "{",
            "}",
            "01",
        ],
    }
    for i in range(400):
        ext = rng.choice(list(fragments))
        body = "".join(rng.choices(fragments[ext], k=rng.randint(1, 7)))
        files.append(
            (f"fuzz/{i}.{ext}", "r", rng.choice([None, "top.json", "odd/0.json"]), body)
        )

    foreign_key_cases = [
        ("r1", "c0", "id\n1\n1\n2\n"),
        ("r1", "c0", "id,x\n3,\n,\n"),
        ("r1", "c1", "id,to_c0\n1,1\n2,9\n3,9\n4,\n5,01"),
    ]
    foreign_key_cases += [
        ("r2", "c1", "to_c0\n1\n"),
        ("r2", "c0", '"'),
        ("r1", "c2", "id,to_c1\n1,\n"),
        ("r1", "own", "id,to_own\n1,1\n2,3"),
    ]
    files += [
        (f"keys/{i}.csv", run_id, f"graph/{name}.json", body)
        for i, (run_id, name, body) in enumerate(foreign_key_cases)
    ]
    return [(*file, START) for file in files]


def _make_dictionary_entries(rng: random.Random) -> list[dict]:
    bounds = {
        "INT": [
            ("1", "9"),
            ("9", "1"),
            ("1.0", "9"),
            ("x", "9"),
            (None, "9"),
            ("-5", "-5"),
        ],
        "bigint": [
            ("-9223372036854775808", "9223372036854775807"),
            ("7000000000000000000", "7000000000000000003"),
        ],
        "double": [
            ("-0.0050", "0.0149"),
            ("1.5", "2.5"),
            ("0.0000", "1" + "0" * 60 + ".0000"),
        ],
        "decimal(38,18)": [("0." + "0" * 18, "100." + "0" * 18), ("0.00", "1.00")],
        "Decimal(9,0)": [("3", "5")],
        "date": [("1969-12-31", "1970-01-01"), ("2023-02-29", "2024-01-01")],
        "timestamp": [
            ("2025-03-30 02:00:00", "2025-03-30 02:00:05"),
            ("2025-01-01", "2025-01-02"),
        ],
        "string": [("a", "b")],
        "array<string>": [(None, None)],
        "geometry": [(None, None)],
    }
    choice, rows = rng.choice, []
    for entry_id in range(400):
        data_type = choice(list(bounds))
        row_count = choice([None, -2000, 0, 499, 500, 20_000, 300_000])
        value_counts = [
            {"value": choice(EDGE_CASE_TEXTS), "n": choice([None, 0, 1, 5])}
            for _ in range(rng.randint(0, 4))
        ]
        min_value, max_value = choice(bounds[data_type])
        rows.append(
            {
                "entry_id": entry_id,
                "table_name": choice(["hot"] * 20 + [f"t/{i}" for i in range(70)]),
                "column_name": choice(["a", "A", "b.c", "`", "é"]),
                "ordinal": choice([1, 2]),
                "data_type": data_type,
                "description": choice([None, "The amount"]),
                "row_count": row_count,
                "null_count": choice([None, -1, 0, 0, 100, row_count]),
                "distinct_count": choice([None, 3, row_count]),
                "min_value": min_value,
                "max_value": max_value,
                "max_length": choice([None, 0, 3, 99]),
                "categories": (
                    choice([None, value_counts, [*value_counts, None]])
                    if data_type == "string"
                    else None
                ),
                "content_label": choice([None, "money", "code"]),
                "profiled_at": START + timedelta(days=choice([0, 20, 40])),
                "received_at": START + timedelta(days=choice(range(9))),
            }
        )
    return rows + rows[:20]


def _make_dictionary_docs() -> list[tuple]:
    columns = [
        {"name": "a", "type": " INT ", "required": True, "description": "d"},
        {"name": "A", "required": "true"},
        {"name": "", "type": ["x"], "description": 1},
        {"type": "int"},
        {"name": 1},
        None,
        "a",
        {"name": "a"},
    ]
    tables = [
        {"name": "t", "columns": columns},
        {"name": "t", "columns": columns[:1]},
        {"columns": columns},
        {"name": "u"},
        1,
    ]
    properties = {"a": {"type": "Text"}, "1": 5, "b.c": None}
    definitions = {
        "t": {"properties": properties, "required": ["a", 1]},
        "u": {"properties": properties, "required": "a"},
    }
    documents = [
        {"tables": tables, "definitions": definitions},
        {"tables": [], "definitions": definitions},
        {"tables": {}, "definitions": definitions | {"v": [], "w": {"properties": []}}},
        {"definitions": []},
    ]
    duplicate_keys_body = '{"definitions": {"t": {"properties": {"a": {}}}, "t": {"properties": {"b": {"type": 1, "type": "x"}}}}}'
    bodies = [
        *map(json.dumps, documents),
        duplicate_keys_body,
        *_EDGE_CASE_DOCUMENTS[:16],
    ]
    return [(f"docs/{i}", body, START) for i, body in enumerate(bodies)]


def _make_orgs(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    parents = {i: i - 1 for i in range(1, 20)} | {
        i: choice([0, 0, 3]) for i in range(20, 60)
    }
    parents |= {
        0: None,
        -1: None,
        60: 60,
        61: 62,
        62: 63,
        63: 61,
        64: 63,
        65: 999,
        66: 65,
    }
    return [
        (
            i,
            parent_id,
            choice(EDGE_CASE_TEXTS),
            choice(["unit", "Unit", None]),
            date(1900 + i, 1, 1),
        )
        for i, parent_id in parents.items()
    ]


def _make_people(person_ids: list[int], rng: random.Random) -> list[dict]:
    choice = rng.choice
    timestamps = [
        None,
        START + timedelta(hours=1, microseconds=120),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    return [
        {
            "person_id": person_id,
            "org_id": choice([None, 0, 0, 5, 64, 999]),
            "person_role": choice(["student", None]),
            "given_name": choice(EDGE_CASE_TEXTS),
            "family_name": choice(EDGE_CASE_TEXTS),
            "email": choice(EDGE_CASE_TEXTS),
            "phone": choice(["12-AB", "34-CD", None]),
            "badge_code": f"B{person_id}",
            "birth_date": choice([None, date(1900, 1, 1), date(2020, 2, 29)]),
            "is_active": choice([None, True, False]),
            "balance": choice(
                [None, Decimal("-0.05"), Decimal("0.00"), Decimal("9999999999.99")]
            ),
            "remarks": choice([*EDGE_CASE_TEXTS, "x" * 40_000]),
            "languages": choice([None, [], [None], ["en", "\r"]]),
            "home": choice(
                [None, {"town": None, "postcode": None}, {"town": "", "postcode": "1"}]
            ),
            "updated_at": choice(timestamps),
        }
        for person_id in person_ids
    ]


def _make_enrollments(person_ids: list[int], rng: random.Random) -> list[dict]:
    choice = rng.choice
    rows = [
        {
            "enrollment_id": rng.randint(-3, 400),
            "person_id": choice([None, 7777, *person_ids[:1] * 15, *person_ids[:30]]),
            "org_id": 0,
            "course_code": choice(EDGE_CASE_TEXTS),
            "subject": f"s{i % 21}",
            "enroll_state": f"e{i % 20}",
            "credits": 3,
            "start_date": date(1969, 12, 1) + timedelta(days=i % 50),
            "attendance": choice(
                [None, NAN, INF, -INF, -0.0, 0.0, 0.00005, -0.00004, 0.123456]
            ),
            "study_hours": 0.00495 + i * i / 7,
            "score": choice([NAN, None, float(i % 40)]),
            "fee": Decimal(i % 90 - 5) / 4,
            "recorded_at": START + timedelta(seconds=37 * i, microseconds=i),
        }
        for i in range(300)
    ]
    return rows + rows[:20]


def _make_run_requests(rng: random.Random) -> list[dict]:
    spec_args = [
        None,
        "",
        "/",
        "all",
        "all//",
        "all/",
        "ALL",
        "al",
        "only",
        "only/deep/er",
        "top.json",
        "top.json/",
    ]
    spec_args += ["a*", "all/.h.json", "odd/0.json", "odd", "all/[x] 1%.json"]
    run_ids = [None, None, "", "r 1", "../x", " a"]
    return [
        {
            "request_id": i << 32,
            "spec_arg": rng.choice(spec_args),
            "output_arg": rng.choice([None, "", "out"]),
            "run_id_arg": rng.choice(run_ids),
            "run_id_env": rng.choice(run_ids),
            "concurrency_arg": rng.choice(
                [None, "007", "0", "-1", "1" * 10, " 2", "٣", "2\n"]
            ),
            "requested_at": START + timedelta(hours=i % 2),
        }
        for i in range(200)
    ]


def _make_value_pools(rng: random.Random) -> list[tuple]:
    towns = [
        ("places", "town", text, rng.choice([None, -1, 0, 1, 9]))
        for text in EDGE_CASE_TEXTS * 2
    ]
    names = [("persons", "given_name", "Ann", 2**31 - 1)] * 3 + [
        ("persons", "family_name", "Lee", 0)
    ]
    return [*towns, *names, ("retired", "label", None, 1)]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    bodies = _make_spec_bodies()
    edits, original_bodies = _make_spec_edits(list(bodies), rng)
    person_ids = rng.sample(range(-20, 300), 90)
    return {
        "spec_files": [
            (path, body, START) for path, body in (bodies | original_bodies).items()
        ],
        "spec_edits": edits,
        "value_pools": _make_value_pools(rng),
        "run_requests": _make_run_requests(rng),
        "run_log": _make_run_log(rng),
        "run_outcomes": _make_run_outcomes(list(bodies), rng),
        "dataset_files": _make_dataset_files(rng),
        "dictionary_entries": _make_dictionary_entries(rng),
        "dictionary_docs": _make_dictionary_docs(),
        "orgs": _make_orgs(rng),
        "people": _make_people(person_ids, rng),
        "enrollments": _make_enrollments(person_ids, rng),
        "nation": [(0, "b", 0), (1, "a", 0), (2, "a", 0), (3, "É", 0)],
    }
