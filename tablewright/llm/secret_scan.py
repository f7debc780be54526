"""Secret detection and redaction.

Three regex patterns detect secrets by format: `assign`, `access` and `hex`. In addition, the scanner parses
assignments, runs constant propagation, and scores each value by the sensitivity of the variable it is assigned to.
This detects a `literal` assigned directly to a sensitive variable, and a `constant` that reaches one indirectly.

Invalid UTF-8 bytes are treated as U+FFFD.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.assignments import Term, parse_assignments
from tablewright.llm.batches import with_batch_columns
from tablewright.llm.columns import named

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "literal", "constant")
MIN_SCORE = 0.5

# Maps each kind to its regex and the minimum length of the `value` group, which is the part to redact.
_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
# Only texts that match this can have findings. Prefiltering in Arrow is much faster than scanning in Python.
_PREFILTER_PATTERN = r"""[:=>]|\(["']|AKIA|[0-9a-f]{24}"""

# How strongly the last one or two words of a variable name indicate a credential.
_SENSITIVE_SUFFIX_SCORES = {
    **dict.fromkeys(
        "password passwd pwd passphrase passcode secret token credential credentials".split(),
        1.0,
    ),
    **dict.fromkeys(
        "apikey accesskey secretkey privatekey signingkey encryptionkey masterkey authkey".split(),
        1.0,
    ),
    **dict.fromkeys("pass pw auth authorization bearer".split(), 0.7),
    **dict.fromkeys("key salt signature cookie sessionid".split(), 0.5),
}
_HIGH_SENSITIVITY_THRESHOLD = 0.7
# Words that can follow a sensitive suffix without changing its meaning.
_QUALIFIERS = frozenset(
    "value string str text plain raw hex base prod production dev test old new default".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PLACEHOLDER = re.compile(
    r"(?i)none|null|nil|true|false|undefined|required|optional|string|example|redacted|change_?me|your[ _-].*"
    r"|(.)\1*|<.*>|\[.*\]|%.*"
)
_CHARACTER_CLASSES = [
    re.compile(pattern) for pattern in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s.,-]")
]
_LONG_OR_MIXED_CASE = re.compile(r"\w{16}|[a-z].*[A-Z]|[A-Z]{2}.*[a-z]")
_LINE_END = re.compile(r"[ \t]*+(?:[\r\n#]|\Z)")
_SETTING_END = re.compile(r"""[\s;&"'`]|\Z""")
# Values are truncated to this length for scoring, so repeated concatenation cannot grow them without bound.
_MAX_SCORED_LENGTH = 200


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    score: float


class _Constant(NamedTuple):
    """An assignment with its constant-folded value, its literals, and the indices of the assignments it references."""

    name: str
    value: str
    literals: list[Term]
    reads: list[int]


def scan_documents(
    docs: DataFrame,
    text: str = "text",
    min_score: float = MIN_SCORE,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `secrets` column with all findings in the text, sorted by start offset and then in `KINDS` order.

    Offsets are in code points and `end` is exclusive. An `assign` finding starts at its keyword, and the secret itself
    at `value_start`. Findings of different kinds may overlap. Null or empty texts have no findings.
    """
    output_schema = "secrets array<struct<kind: string, start: long, end: long, value_start: long, score: double>>"
    utf8_text = F.make_valid_utf8(named(text))
    return with_batch_columns(
        docs,
        [utf8_text],
        lambda texts: [_find_secrets_in_batch(texts, min_score)],
        output_schema,
        keep,
    )


def redact_documents(
    docs: DataFrame,
    text: str = "text",
    min_score: float = MIN_SCORE,
    mask: str = "[SECRET]",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the `redacted` text and `n_masks`. Overlapping or adjacent secrets share a mask. Null texts stay null."""

    def redact_batch(texts: pa.Array) -> list:
        return list(
            zip(
                *map(
                    _mask_findings,
                    texts.to_pylist(),
                    _find_secrets_in_batch(texts, min_score),
                    repeat(mask),
                )
            )
        )

    return with_batch_columns(
        docs,
        [F.make_valid_utf8(named(text))],
        redact_batch,
        "redacted string, n_masks long",
        keep,
    )


def find_secrets(text: str, min_score: float = MIN_SCORE) -> list[Finding]:
    """Scan a single text for secrets. Literals whose exact span a regex already matched are not reported again."""
    findings = [
        Finding(kind, *match.span(), match.start("value"), 1.0)
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match["value"]) >= min_length
    ]
    matched_spans = {(finding.value_start, finding.end) for finding in findings}
    findings += (
        finding
        for finding in _find_assigned_secrets(text, min_score)
        if (finding.start, finding.end) not in matched_spans
    )
    return sorted(
        findings, key=lambda finding: (finding.start, KINDS.index(finding.kind))
    )


def _find_secrets_in_batch(texts: pa.Array, min_score: float) -> list[list[Finding]]:
    prefilter_matches = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        find_secrets(text.as_py(), min_score) if matched else []
        for text, matched in zip(texts, prefilter_matches)
    ]


def _find_assigned_secrets(text: str, min_score: float) -> Iterator[Finding]:
    """Yield each literal that flows into sensitive assignments once, with the highest score among them."""
    constants = _propagate_constants(text)
    scores = [
        (name_score := _name_score(constant.name))
        and name_score * _value_score(constant, text)
        for constant in constants
    ]
    visited = set()
    for target in sorted(range(len(constants)), key=lambda index: -scores[index]):
        stack = [target] if scores[target] >= min_score else []
        while stack:
            if (index := stack.pop()) not in visited:
                visited.add(index)
                stack += constants[index].reads
                kind = "literal" if scores[index] >= min_score else "constant"
                for literal in constants[index].literals:
                    yield Finding(
                        kind, literal.start, literal.end, literal.start, scores[target]
                    )


def _propagate_constants(text: str) -> list[_Constant]:
    """Constant-fold each assignment. Names resolve to their latest assignment, and forward references to the first."""
    assignments = list(parse_assignments(text))
    bindings = {
        assignment.name: index
        for index, assignment in reversed(list(enumerate(assignments)))
    }
    values = [
        "".join(term.text for term in terms if term.kind != "reference")[
            :_MAX_SCORED_LENGTH
        ]
        for _, terms in assignments
    ]
    constants = []
    for index, (name, terms) in enumerate(assignments):
        parts, literals, dependencies = [], [], []
        for term in terms:
            source_index = bindings.get(term.text) if term.kind != "string" else None
            if source_index is not None and source_index != index:
                parts.append(values[source_index])
                dependencies.append(source_index)
            elif source_index is None and term.kind != "reference":
                parts.append(term.text)
                literals.append(term)
        values[index], bindings[name] = "".join(parts)[:_MAX_SCORED_LENGTH], index
        constants.append(_Constant(name, values[index], literals, dependencies))
    return constants


def _name_score(name: str) -> float:
    """Score a name by its suffix: `db_password` is sensitive, but `password_file` and `public_key` are not."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    while words and words[-1] in _QUALIFIERS:
        words.pop()
    if not words or "public" in words:
        return 0.0
    if words[-1].endswith(("password", "passwd", "secret", "token")):
        return 1.0
    return _SENSITIVE_SUFFIX_SCORES.get(
        "".join(words[-2:])
    ) or _SENSITIVE_SUFFIX_SCORES.get(words[-1], 0.0)


def _value_score(constant: _Constant, text: str) -> float:
    """Score a possible credential from 0 to 1 by length and character variety, penalizing placeholders and prose."""
    value = constant.value
    if len(value) < 4 or _PLACEHOLDER.fullmatch(value):
        return 0.0
    is_unquoted = not constant.reads and all(
        literal.kind == "bare" for literal in constant.literals
    )
    if (
        is_unquoted
        and not any(character.isdigit() for character in value)
        and not _is_config_value(constant, text)
    ):
        # Likely prose, or a variable defined elsewhere.
        return 0.3
    num_char_classes = sum(
        bool(pattern.search(value)) for pattern in _CHARACTER_CLASSES
    )
    return (
        min(
            10,
            4
            + num_char_classes
            + (" " not in value) * (1 + (len(value) >= 8) + 2 * (len(value) >= 16)),
        )
        / 10
    )


def _is_config_value(constant: _Constant, text: str) -> bool:
    """Return whether an unquoted word is a literal value, as in a config file or on a command line.

    Any word in `NAME=word` qualifies. Otherwise it must be long or mixed-case, be assigned to a highly sensitive name,
    and end its line or a `name=word` pair. A dotted path to another sensitive name is treated as a variable reference.
    """
    name, value, literals, _ = constant
    is_key_value_pair = text.endswith(
        f"{name}=", 0, literals[0].start
    ) and _SETTING_END.match(text, literals[-1].end)
    if is_key_value_pair and name.isupper():
        return True
    if _name_score(name) < _HIGH_SENSITIVITY_THRESHOLD or (
        "." in value and _name_score(value)
    ):
        return False
    return bool(
        (is_key_value_pair or _LINE_END.match(text, literals[-1].end))
        and _LONG_OR_MIXED_CASE.search(value)
    )


def _mask_findings(
    text: str | None, findings: list[Finding], mask: str
) -> tuple[str | None, int]:
    if not findings:
        return text, 0
    unmasked_parts, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start > position or not unmasked_parts:
            unmasked_parts.append(text[position:start])
        position = max(position, end)
    return mask.join([*unmasked_parts, text[position:]]), len(unmasked_parts)
