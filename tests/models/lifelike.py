"""Expected formats of realistic synthetic values, and spec validation for the extended spec language."""

import re

from tablewright.operators.generation.lifelike import REALISTIC_TYPES
from tests.models.specs import Column, Spec

_NAME = r"[A-Z][a-z]{1,39}"
_PHRASE = r"[A-Z][\w&,.'()/-]+(?: [\w&,.'()/-]+)*"
_USERNAME = r"(?=[^@]{3,40}(?:@|$))[a-z](?:[._-]?[a-z0-9])+"
_HOST = r"(?:[a-z]+\.)?example\.(?:com|org|net)"
_STREET = rf"{_NAME} (?:Avenue|Close|Crescent|Drive|Lane|Road|Street|Way)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DATE = r"\d{4}-\d\d-\d\d"

# Maps each type to (regex, n), where no single value may have a probability above 1/n.
REALISTIC_TYPE_PATTERNS = {
    "given_name": (_NAME, 50),
    "family_name": (_NAME, 100),
    "full_name": (f"{_NAME} {_NAME}", 5000),
    "pet_name": (_NAME, 20),
    "gender": ("Female|Male|Non-binary", 2),
    "username": (_USERNAME, 10_000),
    "email": (f"{_USERNAME}@{_HOST}", 100_000),
    "phone": (r"\([2-9]\d\d\) 555-01\d\d", 10_000),
    "address": (rf"[1-9]\d{{0,4}} {_STREET}", 100_000),
    "full_address": (rf"[1-9]\d* {_STREET}, \d{{5}} {_NAME}", 100_000),
    "street": (_STREET, 50),
    "town": (_NAME, 50),
    "province": (_PHRASE, 20),
    "postcode": (r"\d{5}", 10_000),
    "country": (_PHRASE, 30),
    "company": (_PHRASE, 500),
    "school_name": (_PHRASE, 200),
    "department": (_NAME, 10),
    "job_title": (_PHRASE, 50),
    "product_name": (_PHRASE, 200),
    "url": (rf"https://{_HOST}(?:/[a-z0-9/._-]*)?", 10_000),
    "ip_address": (rf"10(?:\.{_OCTET}){{3}}", 500),
    "card_number": (r"\d{16}", 100_000),
    "row_number": (r"[1-9]\d*", 100_000),
    "guid": (
        r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}",
        100_000,
    ),
    "integer": (r"\d{1,4}", 1000),
    "float": (r"\d{1,4}\.\d{4}", 100_000),
    "datetime": (rf"{_DATE} \d\d:\d\d:\d\d", 100_000),
    "boolean": ("true|false", 2),
    "age": (r"1[89]|[2-8]\d|90", 50),
    "birth_date": (_DATE, 10_000),
    "latitude": (r"-?\d\d?\.\d{5}", 100_000),
    "longitude": (r"-?1?\d\d?\.\d{5}", 100_000),
    "price": (r"\d{1,3}\.\d\d", 10_000),
    "currency": ("[A-Z]{3}", 10),
    "percentage": (r"\d\d?\.\d|100\.0", 1000),
    "colour": ("[a-z]{3,6}", 10),
    "hex_colour": ("#[0-9a-f]{6}", 100_000),
    "sentence": ("[a-z]+(?: [a-z]+){3,13}", 100_000),
}


def lifelike_type(column: Column) -> str | None:
    def normalize(name: str) -> str:
        return re.sub("[ _-]", "", name).lower()

    requested_type = (
        normalize(column.type or "") if column.problem == "unknown_type" else None
    )
    return next(
        (
            aliases[0]
            for aliases in REALISTIC_TYPES
            if requested_type in map(normalize, aliases)
        ),
        None,
    )


def is_usable_when_extended(spec: Spec) -> bool:
    # Column names are case-sensitive in the extended spec language.
    allowed_problems = (
        {None, "repeated_name"}
        if len({c.name for c in spec.columns}) == len(spec.columns)
        else {None}
    )
    all_supported = all(
        column.problem in allowed_problems or lifelike_type(column)
        for column in spec.columns
    )
    return bool(spec.columns) and all_supported and not spec.has_failing_sql
