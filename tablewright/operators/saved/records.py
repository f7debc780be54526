"""Parse the full text of CSV and JSON Lines files into records and cells.

Each file has its own schema and is either parsed in full or rejected, which Spark's file readers don't
support. All regex repetitions are possessive, so matching takes linear time and constant stack space.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once

_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf'(?>{_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
_CSV_RECORD = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'

_WHITESPACE = r"[ \t\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_SCALAR = rf"(?>{_JSON_STRING}|-?+(?>0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?+\d++)?+|true|false|null)"
_JSON_PAIR = rf"{_JSON_STRING}{_WHITESPACE}:{_WHITESPACE}{_JSON_SCALAR}{_WHITESPACE}"
_JSON_FILE = rf"\A(?:\r?\n|{_WHITESPACE}\{{{_WHITESPACE}(?:{_JSON_PAIR}(?:,{_WHITESPACE}{_JSON_PAIR})*+)?+\}}{_WHITESPACE}(?>\n|\z))*+\z"
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|[-+.\w]++'


def split_records(files: DataFrame) -> DataFrame:
    """Replace `body` with `is_csv`, `header` and `records`, and set `problem` if the file can't be parsed.

    The format is inferred from the extension of `output_path`. A byte-order mark and empty lines are skipped.
    Records end at LF or CRLF outside quotes.
    """
    passthrough = [name for name in files.columns if name != "body"]
    texts = files.selectExpr(
        *passthrough,
        "endswith(output_path, '.csv') AS is_csv",
        r"if(startswith(body, '\uFEFF'), substr(body, 2), body) AS text",
    )
    first_record = f"regexp_substr(text, r'{_CSV_RECORD}')"
    header = f"if(is_csv, transform({_split_csv_fields(first_record)}, field -> {_parse_csv_value('field')}), NULL)"
    valid_csv_pattern = rf"""concat(
        r'\A(?:\r?\n|{_CSV_FIELD}(?:,{_CSV_FIELD}){{', greatest(size(header) - 1, 0), r'}}+(?>\r?\n|\z))*+\z')"""
    parse_error = rf"""CASE
        WHEN text IS NULL THEN 'no_body'
        WHEN endswith(output_path, '.json') THEN if(text RLIKE r'{_JSON_FILE}', NULL, 'not_flat_json')
        WHEN NOT is_csv THEN 'unknown_format'
        WHEN header IS NULL THEN 'no_header'
        WHEN NOT text RLIKE {valid_csv_pattern}
            THEN if(text RLIKE r'\A(?:{_CSV_FIELD}(?>,|\r?\n))*+{_CSV_FIELD}\z', 'ragged_record', 'misplaced_quote')
        WHEN size(array_except(header, array('', NULL))) < size(header) THEN 'bad_header' END"""
    validated = texts.withColumn("header", evaluate_once(F.expr(header))).withColumn(
        "problem", evaluate_once(F.expr(parse_error))
    )
    records = rf"""CASE
        WHEN problem IS NOT NULL THEN NULL
        WHEN is_csv THEN filter(regexp_extract_all(text, r'{_CSV_RECORD}', 0), (record, i) -> i > 0)
        ELSE regexp_extract_all(text, r'\{{[^\n]*+', 0) END"""
    return validated.select(
        *passthrough,
        "is_csv",
        "header",
        "problem",
        evaluate_once(F.expr(records)).alias("records"),
    )


def split_cells(
    records: DataFrame, *passthrough: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per field, with `output_path`, `row_no`, `column_name`, `cell` and the `passthrough` columns.

    If a JSON record has duplicate keys, the last value is used. With `keep_empty`, a file without cells is
    retained as a row with a null `column_name`.
    """
    outer_suffix = "_outer" if keep_empty else ""
    rows = records.selectExpr(
        "* EXCEPT (records)", f"posexplode{outer_suffix}(records) AS (row_no, record)"
    )
    tokenized = rows.withColumn(
        "tokens",
        F.expr(
            f"if(is_csv, {_split_csv_fields('record')}, {_tokenize_json('record')})"
        ),
    )
    with_names = tokenized.withColumn(
        "names",
        F.expr(f"if(is_csv AND row_no >= 0, header, {_extract_json_keys('tokens')})"),
    )
    last_occurrences = "transform(names, (name, i) -> if(array_position(reverse(names), name) = size(names) - i, name, NULL))"
    deduplicated = with_names.withColumn(
        "names",
        F.expr(
            f"if(is_csv OR size(array_distinct(names)) = size(names), names, {last_occurrences})"
        ),
    )
    cells = deduplicated.selectExpr(
        "*", "posexplode_outer(names) AS (position, column_name)"
    ).selectExpr(
        "output_path",
        "bigint(row_no) AS row_no",
        "column_name",
        f"if(is_csv, {_parse_csv_value('tokens[position]')}, {_parse_json_value('tokens[2 * position + 1]')}) AS cell",
        *passthrough,
    )
    return cells if keep_empty else cells.where("column_name IS NOT NULL")


def column_names() -> str:
    """Build the SQL expression for a file's column names: its CSV header, or the distinct keys of its JSON records."""
    keys = _extract_json_keys(_tokenize_json("record"))
    return f"if(is_csv, header, array_distinct(flatten(transform(records, record -> {keys}))))"


def _split_csv_fields(record: str) -> str:
    quote_aware_split = (
        f"""regexp_extract_all(concat({record}, ','), r'({_QUOTED}|[^",]*+),', 1)"""
    )
    return f"""if(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _parse_csv_value(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN startswith({field}, '"') THEN {unquoted} WHEN {field} != '' THEN {field} END"""


def _tokenize_json(record: str) -> str:
    """Build the SQL expression that splits a valid flat JSON object into alternating key and value tokens."""
    return f"regexp_extract_all({record}, r'{_JSON_TOKEN}', 0)"


def _extract_json_keys(tokens: str) -> str:
    return f"transform(filter({tokens}, (token, i) -> i % 2 = 0), key -> {_parse_json_value('key')})"


def _parse_json_value(token: str) -> str:
    return rf"""CASE
        WHEN contains({token}, '\\') THEN from_json(concat('[', {token}, ']'), 'array<string>')[0]
        WHEN startswith({token}, '"') THEN substr({token}, 2, length({token}) - 2)
        WHEN {token} != 'null' THEN {token} END"""
