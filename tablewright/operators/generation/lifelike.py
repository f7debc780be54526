"""Realistic column types, such as addresses and job titles, defined in terms of the base types.

These columns are expanded into base columns before the spec is validated. Composite types become hidden helper
columns and an expression over them. Type names ignore ASCII case, spaces, `-` and `_`, so `Job Title` matches
`job_title`. None requires a pool. Email domains, phone numbers and IP addresses come from ranges reserved for examples
or private use, and card numbers start with 9999, which the international card networks do not use.
"""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import json_values as js
from tablewright.functions.columns import nested_literal, let_sql
from tablewright.functions.text import json_string
from tablewright.operators.generation import word_lists
from tablewright.operators.generation.formulas import ARGUMENT_PREFIX
from tablewright.operators.specs.parsing import COLUMN_TYPES, normalize_specs


def _choice_spec(words: str | list[str]) -> dict:
    return {
        "type": "choice",
        "values": words.split() if isinstance(words, str) else words,
    }


def _int_spec(low: int, high: int) -> dict:
    return {"type": "int", "min": low, "max": high}


def _pattern_spec(pattern: str) -> dict:
    return {"type": "pattern", "format": pattern}


def _composite_spec(sql: str, *parts: dict) -> dict:
    arguments = [f"{ARGUMENT_PREFIX}{index}" for index in range(1, len(parts) + 1)]
    return {"type": "expr", "sql": sql.format(*arguments), "parts": parts}


_GIVEN_NAME = _choice_spec(word_lists.GIVEN_NAMES)
_FAMILY_NAME = _choice_spec(word_lists.FAMILY_NAMES)
_STREET = _choice_spec(word_lists.STREETS)
_TOWN = _choice_spec(word_lists.TOWNS)
_POSTCODE = _pattern_spec("#####")
_DOMAIN = _choice_spec("example.com example.org example.net")
_DEPARTMENT = _choice_spec(
    "Accounts Design Engineering Facilities Legal Logistics Marketing Payroll Research Sales Support"
)

# Append a Luhn check digit to 15 digits. Every other digit, starting with the first, is doubled and reduced to its
# digit sum. The check digit makes the total a multiple of 10.
_WITH_LUHN_DIGIT = """concat({0}, pmod(-aggregate(
    transform(split({0}, ''), (digit, i) -> int(if(i % 2 = 0, translate(digit, '0123456789', '0246813579'), digit))),
    0, (total, digit) -> total + digit), 10))"""

# Realistic type definitions, keyed by canonical name and aliases.
REALISTIC_TYPES: dict[tuple[str, ...], dict] = {
    ("row_number", "serial"): {"type": "sequence"},
    ("guid",): {"type": "uuid"},
    ("integer", "number"): _int_spec(0, 1000),
    ("float", "double"): {"type": "decimal", "min": 0, "max": 1000, "scale": 4},
    ("datetime",): {
        "type": "timestamp",
        "min": "2020-01-01 00:00:00",
        "max": "2025-12-31 23:59:59",
    },
    ("boolean", "bool"): {"type": "choice", "values": [True, False]},
    ("given_name", "first_name"): _GIVEN_NAME,
    ("family_name", "last_name", "surname"): _FAMILY_NAME,
    ("full_name", "person_name"): _composite_spec(
        "concat_ws(' ', {}, {})", _GIVEN_NAME, _FAMILY_NAME
    ),
    ("username", "login"): _composite_spec(
        "lower(concat({}, {}))", _GIVEN_NAME, _int_spec(1, 9999)
    ),
    ("email", "email_address"): _composite_spec(
        "lower(concat({}, '.', {}, {}, '@', {}))",
        _GIVEN_NAME,
        _FAMILY_NAME,
        _int_spec(1, 99),
        _DOMAIN,
    ),
    ("phone", "phone_number"): _composite_spec(
        "concat('(', {}, ') ', {})", _int_spec(200, 999), _pattern_spec("555-01##")
    ),
    ("gender",): {**_choice_spec("Female Male Non-binary"), "weights": [12, 12, 1]},
    ("card_number", "credit_card"): _composite_spec(
        _WITH_LUHN_DIGIT, _pattern_spec("9999###########")
    ),
    ("age",): _int_spec(18, 90),
    ("birth_date", "date_of_birth"): {
        "type": "date",
        "min": "1940-01-01",
        "max": "2010-12-31",
    },
    ("street", "street_name"): _STREET,
    ("town", "city"): _TOWN,
    ("province", "state", "region"): _choice_spec(word_lists.PROVINCES),
    ("country",): _choice_spec(word_lists.COUNTRIES),
    ("postcode", "postal_code", "zip_code"): _POSTCODE,
    ("address", "street_address"): _composite_spec(
        "concat_ws(' ', {}, {})", _int_spec(1, 1999), _STREET
    ),
    ("full_address",): _composite_spec(
        "concat({}, ' ', {}, ', ', {}, ' ', {})",
        _int_spec(1, 1999),
        _STREET,
        _POSTCODE,
        _TOWN,
    ),
    ("latitude",): {"type": "decimal", "min": -90, "max": 90, "scale": 5},
    ("longitude",): {"type": "decimal", "min": -180, "max": 180, "scale": 5},
    ("company", "company_name", "firm_name"): _composite_spec(
        "concat_ws(' ', {}, {}, {})",
        _FAMILY_NAME,
        _choice_spec(
            "Analytics Builders Foods Freight Instruments Media Textiles Trading"
        ),
        _choice_spec("Co. Group Inc. Ltd."),
    ),
    ("department",): _DEPARTMENT,
    ("job_title", "occupation"): _composite_spec(
        "concat_ws(' ', {}, {}, {})",
        {
            **_choice_spec("Junior Senior Lead Principal Deputy Associate"),
            "null_pct": 40,
        },
        _DEPARTMENT,
        _choice_spec(
            "Analyst Assistant Consultant Coordinator Director Manager Officer Planner Specialist"
        ),
    ),
    ("product_name", "product"): _composite_spec(
        "concat_ws(' ', {}, {}, {})",
        _choice_spec(
            "Classic Compact Deluxe Folding Handmade Lightweight Portable Rugged Slim Stackable"
        ),
        _choice_spec(
            "Bamboo Canvas Ceramic Copper Glass Leather Oak Steel Wicker Wool"
        ),
        _choice_spec(
            "Basket Bench Bottle Bowl Chair Clock Lamp Mat Planter Shelf Stool Tray"
        ),
    ),
    ("price", "money", "amount"): {"type": "decimal", "min": 0.5, "max": 999.99},
    ("currency",): _choice_spec("AUD BRL CAD CHF CNY EUR GBP INR JPY MXN SEK USD"),
    ("percentage", "percent"): {"type": "decimal", "min": 0, "max": 100, "scale": 1},
    ("colour", "color"): _choice_spec(
        "black blue brown green grey orange pink purple red teal white yellow"
    ),
    ("hex_colour", "hex_color"): _composite_spec(
        "concat('#', lower(lpad(hex({}), 6, '0')))", _int_spec(0, 0xFFFFFF)
    ),
    ("ip_address", "ipv4"): _composite_spec(
        "concat_ws('.', 10, {}, {}, {})",
        _int_spec(0, 255),
        _int_spec(0, 255),
        _int_spec(1, 254),
    ),
    ("url", "website"): _composite_spec(
        "concat('https://www.', {}, '/', lower({}))", _DOMAIN, _pattern_spec("????????")
    ),
    ("school_name", "school"): _composite_spec(
        "concat_ws(' ', {}, {})",
        _TOWN,
        _choice_spec("Academy College Institute School"),
    ),
    ("pet_name",): _choice_spec(word_lists.PET_NAMES),
    ("sentence", "text"): {
        "type": "words",
        "min": 4,
        "max": 14,
        "vocabulary": word_lists.FILLER_WORDS,
    },
}

# Template placeholder for the column name, as a JSON string without its closing quote.
_NAME_PLACEHOLDER = '"<name>'


def get_base_definition(type_name: str) -> dict:
    """Return the base type and parameters of a non-composite realistic type."""
    return next(
        definition
        for names, definition in REALISTIC_TYPES.items()
        if type_name in names
    )


def filter_specs_with_extended_types(files: DataFrame) -> DataFrame:
    """Return the spec files that have at least one column of a non-base type."""
    is_extended = (
        f"{js.as_string(js.get_field('c', 'type'))} NOT IN {tuple(COLUMN_TYPES)}"
    )
    specs = normalize_specs(files.withColumn("text", F.col("body"))).where(
        f"exists(columns, c -> {is_extended})"
    )
    return specs.withColumnRenamed("text", "body").select(files.columns)


def expand_realistic_types(specs: DataFrame) -> DataFrame:
    """Rewrite the realistic column types in normalized specs into the extended spec language.

    Parameters set on a column, such as `min` or `null_pct`, override the defaults of its type.
    """
    name, type_name = (js.as_string(js.get_field("c", key)) for key in ("name", "type"))
    template = f"_templates[lower(regexp_replace(translate({type_name}, ' _-', ''), '[^!-~]', '?'))]"
    name_prefix = f"left({json_string(name)}, length({json_string(name)}) - 1)"
    prefix, suffix = (
        f"replace(template.{key}, '{_NAME_PLACEHOLDER}', {name_prefix})"
        for key in ("before", "after")
    )
    column_fields = "substr(to_json(c), 2, length(to_json(c)) - 2)"
    expanded = js.as_array(f"parse_json(concat({prefix}, {column_fields}, {suffix}))")
    columns = f"""flatten(transform(columns, c -> coalesce(
        if({type_name} IN {tuple(COLUMN_TYPES)}, NULL, {let_sql("template", template, expanded)}),
        array(c))))"""
    templates = nested_literal(
        _build_json_templates(), "map<string, struct<before: string, after: string>>"
    )
    return (
        specs.withColumn("_templates", templates)
        .withColumn("columns", F.expr(columns))
        .drop("_templates")
    )


def _build_json_templates() -> dict[str, dict[str, str]]:
    """Build each type's JSON prefix and suffix, which wrap a column's fields. Duplicate keys take the last value."""
    templates = {}
    for names, definition in REALISTIC_TYPES.items():
        parts = definition.get("parts", ())
        helpers = [
            {**part, "name": f"<name>/part {index}", "hidden": True}
            for index, part in enumerate(parts, 1)
        ]
        defaults = {key: value for key, value in definition.items() if key != "parts"}
        if helpers:
            defaults["arguments"] = [helper["name"] for helper in helpers]
        template = {
            "before": json.dumps([*helpers, defaults]).removesuffix("}]") + ",",
            "after": f',"type":"{definition["type"]}","lifelike_type":"{names[0]}"}}]',
        }
        templates |= {name.replace("_", ""): template for name in names}
    return templates
