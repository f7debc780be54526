"""Infer the semantic types of columns from their names, descriptions and declared types."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import nested_literal, first_match, evaluate_once
from tablewright.operators.generation.lifelike import get_base_definition

# Patterns for declared types, by family. An unrecognized or missing type does not restrict the semantic type.
TYPE_FAMILIES = {
    "flag": r"bool(ean)?|bit|yes/no",
    "moment": r"timestamp.*|date.?time",
    "day": r"date",
    "whole": r"(tiny|small|big)?(int(eger)?\d*|serial)|long",
    "fraction": r"decimal|numeric|number|float|double( precision)?|real|money",
    "uuid": r"uuid",
    "text": r"string|text|n?(var)?char(acter)?( varying)?",
}


@dataclass(frozen=True)
class SemanticType:
    """A category of column values, such as an email address or a price.

    Attributes:
        words: Space-separated keywords, or concatenated word pairs, that indicate this type.
        families: Space-separated compatible type families. The first is the default.
        column: The column type and parameters to use in a spec.
        longest: Maximum length of a value as a string.
        numbered: For text types, a SQL template that generates a unique value from each row number `{n}`.
    """

    name: str
    words: str
    families: str
    column: dict
    longest: int
    numbered: str | None = None


def _build_realistic_semantic_type(
    name: str, keywords: str, max_length: int, unique_value_sql: str | None = None
) -> SemanticType:
    return SemanticType(
        name,
        f"{name.replace('_', '')} {keywords}",
        "text",
        {"type": name},
        max_length,
        unique_value_sql,
    )


_DATE_SPEC = {"type": "date", "min": "2020-01-01", "max": "2025-12-31"}
_COUNT_SPEC = {"type": "int", "min": 0, "max": 100}
_TIER_SPEC = {
    "type": "choice",
    "values": ["basic", "standard", "premium"],
    "weights": [6, 3, 1],
}
_STATUS_SPEC = {
    "type": "choice",
    "values": ["new", "active", "paused", "closed"],
    "weights": [2, 5, 1, 2],
}
_FLAG = get_base_definition("boolean")
_PRICE = get_base_definition("price")

# If a keyword matches several semantic types, the first one takes precedence.
SEMANTIC_TYPES = (
    _build_realistic_semantic_type(
        "email", "mail inbox contact", 34, "concat('user', {n}, '@example.org')"
    ),
    _build_realistic_semantic_type(
        "phone", "phonenumber tel telephone mobile fax dial ring", 14
    ),
    _build_realistic_semantic_type(
        "username", "login handle nickname", 11, "concat('user', {n})"
    ),
    _build_realistic_semantic_type(
        "url",
        "website homepage link uri",
        32,
        "concat('https://www.example.org/', {n})",
    ),
    _build_realistic_semantic_type("ip_address", "ip ipv", 14),
    _build_realistic_semantic_type("card_number", "card creditcard", 16),
    SemanticType(
        "birth_date",
        "birth birthdate birthday dob born",
        "day text",
        get_base_definition("birth_date"),
        10,
    ),
    _build_realistic_semantic_type(
        "company", "firm employer vendor supplier organisation organization", 29
    ),
    _build_realistic_semantic_type("school_name", "school college university", 21),
    _build_realistic_semantic_type(
        "job_title", "job occupation position profession", 33
    ),
    _build_realistic_semantic_type("product_name", "product itemname articlename", 27),
    _build_realistic_semantic_type("pet_name", "pet", 7),
    _build_realistic_semantic_type("country", "nation nationality", 14),
    _build_realistic_semantic_type("town", "city location site place located", 11),
    _build_realistic_semantic_type("province", "region county", 16),
    _build_realistic_semantic_type("postcode", "zip postal", 5),
    _build_realistic_semantic_type("address", "street", 21),
    _build_realistic_semantic_type("gender", "sex", 10),
    _build_realistic_semantic_type("colour", "color", 6),
    _build_realistic_semantic_type("currency", "", 3),
    _build_realistic_semantic_type("given_name", "firstname forename", 7),
    _build_realistic_semantic_type("family_name", "lastname surname", 11),
    _build_realistic_semantic_type(
        "full_name", "name person contactname owner holder author called", 19
    ),
    SemanticType(
        "serial_number",
        "id uid key ref no number serial identifies unique",
        "whole",
        {"type": "sequence"},
        19,
    ),
    SemanticType(
        "identifier",
        "id uid uuid guid key token identifies unique",
        "uuid text",
        {"type": "uuid"},
        36,
    ),
    SemanticType(
        "flag",
        "is has flag active enabled deleted open opted verified whether",
        "flag text",
        _FLAG,
        5,
    ),
    SemanticType(
        "money",
        "price amount total balance cost fee paid salary",
        "fraction text",
        _PRICE,
        6,
    ),
    SemanticType("age", "age", "whole fraction", get_base_definition("age"), 2),
    SemanticType(
        "year", "year", "whole fraction", {"type": "int", "min": 1990, "max": 2025}, 4
    ),
    SemanticType(
        "quantity",
        "count qty quantity size seats",
        "whole fraction text",
        _COUNT_SPEC,
        3,
    ),
    SemanticType(
        "latitude", "lat latitude", "fraction", get_base_definition("latitude"), 9
    ),
    SemanticType(
        "longitude",
        "lon lng longitude",
        "fraction",
        get_base_definition("longitude"),
        10,
    ),
    SemanticType(
        "percentage",
        "percent percentage pct rate score",
        "fraction",
        get_base_definition("percentage"),
        5,
    ),
    SemanticType(
        "share",
        "ratio share fraction",
        "fraction",
        {"type": "decimal", "min": 0, "max": 1, "scale": 3},
        5,
    ),
    SemanticType("day", "date day due start end", "day text", _DATE_SPEC, 10),
    SemanticType(
        "moment",
        "at time created updated seen happened",
        "moment text",
        get_base_definition("datetime"),
        19,
    ),
    SemanticType("status", "status state stage", "text", _STATUS_SPEC, 6),
    SemanticType(
        "level", "tier level kind category class type plan", "text", _TIER_SPEC, 8
    ),
    SemanticType(
        "free_text",
        "note notes remark summary title comment description",
        "text",
        get_base_definition("text"),
        125,
    ),
    SemanticType(
        "code",
        "code serial ref sku no number",
        "text",
        {"type": "pattern", "format": "??-#####"},
        8,
    ),
    SemanticType("whole_number", "", "whole", get_base_definition("integer"), 4),
    SemanticType(
        "measure", "weight height length", "fraction", get_base_definition("float"), 9
    ),
)

# Fallback semantic type for each type family, used when no keyword matches.
DEFAULT_SEMANTIC_TYPES = {
    "flag": "flag",
    "moment": "moment",
    "day": "day",
    "whole": "whole_number",
    "fraction": "measure",
    "uuid": "identifier",
    "text": "code",
    "any": "code",
}

# These suffixes are less informative than the preceding word, as in "company name" or "mail address".
_GENERIC_SUFFIXES = "array('name', 'number', 'date', 'address', 'code')"

# Candidate keywords in priority order: the word before "of" in the column name, the name's last two words
# concatenated, the name's words in reverse order with generic suffixes last, and then the description's words.
_CANDIDATE_KEYWORDS = f"""concat(
    filter(name_words, (word, i) -> get(name_words, i + 1) = 'of' AND NOT array_contains({_GENERIC_SUFFIXES}, word)),
    array(concat_ws('', try_element_at(name_words, -2), try_element_at(name_words, -1))),
    array_except(reverse(name_words), {_GENERIC_SUFFIXES}),
    array_intersect(reverse(name_words), {_GENERIC_SUFFIXES}),
    array_except(text_words, array('is', 'has', 'at', 'no')))"""


def infer_semantic_types(columns: DataFrame) -> DataFrame:
    """Add each column's type `family` and semantic type (`meaning`), using the highest-priority compatible keyword."""
    base_type = F.trim(F.substring_index("data_type", "(", 1))
    family = first_match(
        (base_type.rlike(rf"\A(?:{pattern})\z"), name)
        for name, pattern in TYPE_FAMILIES.items()
    )
    tokenized = tokenize_column_metadata(columns).withColumn(
        "family", evaluate_once(family.otherwise("any"))
    )
    keyword_lookup = nested_literal(
        _build_keyword_index(), "map<string, map<string, string>>"
    )[F.col("family")]
    matched_type = F.aggregate(
        F.expr(_CANDIDATE_KEYWORDS),
        F.lit(None).cast("string"),
        lambda acc, keyword: F.coalesce(acc, keyword_lookup[keyword]),
    )
    default_type = nested_literal(DEFAULT_SEMANTIC_TYPES, "map<string, string>")[
        F.col("family")
    ]
    return tokenized.select(
        *columns.columns,
        "family",
        evaluate_once(F.coalesce(matched_type, default_type)).alias("meaning"),
    )


def tokenize_column_metadata(columns: DataFrame) -> DataFrame:
    """Tokenize `column_name` and `description` into `name_words` and `text_words`, also splitting camelCase words."""

    def tokenize(name: str) -> Column:
        spaced = F.regexp_replace(
            F.coalesce(name, F.lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " "
        )
        return F.regexp_extract_all(F.lower(spaced), F.lit(r"\p{L}+"), 0)

    return columns.withColumns(
        {"name_words": tokenize("column_name"), "text_words": tokenize("description")}
    )


def _build_keyword_index() -> dict[str, dict[str, str]]:
    """Build a nested mapping from type family to keyword to semantic type name."""
    keyword_index = {family: {} for family in DEFAULT_SEMANTIC_TYPES}
    for semantic_type in reversed(SEMANTIC_TYPES):
        for family in (*semantic_type.families.split(), "any"):
            keyword_index[family] |= dict.fromkeys(
                semantic_type.words.split(), semantic_type.name
            )
    return keyword_index
