"""A lexer for source code and configuration assignments embedded anywhere in a text.

Supports `name = value` and its variants (`:`, `:=`, `=>`), quoted and subscripted keys, type annotations, XML elements,
YAML block scalars, `name`/`value` pairs, setter calls, and passwords in URLs. A value is a concatenation of string
literals, bare words and references to other names. Matching is anchored on operators, so prose needs only a single
pass and an unbalanced quote cannot break parsing of the remaining text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_MAX_TARGET_LENGTH = 120

_NAME = r"[^\W\d][\w.-]*+"
_OPERATOR = re.compile(r"""://|:=|=>|[=:]+|>|\((?=["'])""")
_TARGET = re.compile(rf"""(?<![\w.])({_NAME})["']?\]?[ \t]*+\Z""")
_ANNOTATION = re.compile(
    r"[ \t]*+&?[A-Za-z][\w.\[\]<>?]{0,40}+(?: \| \w++)?[ \t]++=(?![=>])"
)
_OPENING_TAG = re.compile(rf"<({_NAME})\Z")
_ELEMENT_TEXT = re.compile(r"\s*+([^<>\s]++)\s*+</")
_URL_PASSWORD = re.compile(r"[^\s:/@]*+:([^\s/@]++)@")
_SETTER = re.compile(r"(?<!\w)(?:set|with)[A-Z_]\w*+\Z")
# Functions that take a key followed by its value or default.
_KEYED_CALL = re.compile(
    r"(?i)(?<!\w)(?:[gs]et(?:env|property|default)?|put|define|option|config)\Z"
)
_NAME_ARGUMENT = re.compile(rf"""["']({_NAME})["'][ \t]*+,\s*+""")
_YAML_BLOCK_SCALAR = re.compile(
    r" ++[|>][+-]? *+\r?\n(?P<indent> ++)(?P<lines>[^\r\n]++(?:[\r\n]++(?P=indent)[^\r\n]*+)*+)"
)
_TERM = re.compile(
    r"""[ \t(]*+(?:
        [bBfFrRuU]{0,2}(?P<quote>(?P<triple>"{3}|'{3})|["'`])
        (?P<string>(?:\\(?s:.)|(?!(?P=quote))(?(triple)[^\\]|[^\\\n]))*+)(?P=quote)
      | (?P<bare>(?:\$\{[\w.-]++\}|[^\s"'`,;&<>(){}\[\]=:])++(?:={1,2}(?![^\s,;]))?)(?P<call>[(\[])?
    )""",
    re.VERBOSE,
)
_CONCAT_OPERATOR = re.compile(r"""[ \t]*+(?:\+|\.\.?|\|\|)\s*+|[ \t]++(?=["'])""")
_INTERPOLATION = re.compile(r"\$?\{\{? ?([\w.-]++) ?\}\}?|(?<!\w)\$([^\W\d]\w*+)")
_IDENTIFIER = re.compile(r"[^\W\d][\w.]*")


class Term(NamedTuple):
    """A single token of an assigned value.

    A `string` is a literal and a `reference` names another assignment. A `bare` word is ambiguous: it is a reference
    if that name is assigned in the same text, and a literal otherwise.
    """

    kind: str
    text: str
    start: int
    end: int


class Assignment(NamedTuple):
    name: str
    terms: list[Term]


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in `text` in order. Offsets are in code points.

    When a `value` entry follows a `name` or `key` entry, also yield an assignment for that key-value pair.
    """
    pending_key = None
    for assignment in _parse_explicit_assignments(text):
        yield assignment
        name, terms = assignment
        if pending_key and name.lower() == "value":
            yield Assignment(
                pending_key.text,
                [Term("reference", name, pending_key.start, pending_key.end)],
            )
        pending_key = (
            terms[0] if name.lower() in ("name", "key") and len(terms) == 1 else None
        )


def _parse_explicit_assignments(text: str) -> Iterator[Assignment]:
    resume_pos = block_end = 0
    for operator in _OPERATOR.finditer(text):
        start, end = operator.span()
        lookbehind_span = max(0, start - _MAX_TARGET_LENGTH), start
        if start < resume_pos:
            continue
        if operator[0] == "://":
            if password := _URL_PASSWORD.match(text, end):
                yield Assignment(
                    "password", _split_interpolated_literal(text, *password.span(1))
                )
        elif operator[0] == ">":
            if (content := _ELEMENT_TEXT.match(text, end)) and (
                tag := _OPENING_TAG.search(text, *lookbehind_span)
            ):
                yield Assignment(
                    tag[1], _split_interpolated_literal(text, *content.span(1))
                )
        elif operator[0] == "(":
            if (argument := _NAME_ARGUMENT.match(text, end)) and _KEYED_CALL.search(
                text, *lookbehind_span
            ):
                yield Assignment(argument[1], _value(text, argument.end()))
            elif setter := _SETTER.search(text, *lookbehind_span):
                yield Assignment(setter[0], _value(text, end))
        elif operator[0] in ("=", ":", ":=", "=>") and (
            target := _TARGET.search(text, *lookbehind_span)
        ):
            # Lines inside a YAML block are also lexed, but cannot open nested blocks, which keeps the scan linear.
            if (
                operator[0] == ":"
                and start >= block_end
                and (block := _YAML_BLOCK_SCALAR.match(text, end))
            ):
                block_end = block.end()
                yield Assignment(
                    target[1], _split_interpolated_literal(text, *block.span("lines"))
                )
                continue
            if operator[0] == ":" and (annotation := _ANNOTATION.match(text, end)):
                resume_pos = end = annotation.end()
            yield Assignment(target[1], _value(text, end))


def _value(text: str, position: int) -> list[Term]:
    """Parse concatenated terms from `position`. Stop at a function call or subscript, since it is not constant."""
    terms = []
    while (term := _TERM.match(text, position)) and not term["call"]:
        if term["quote"]:
            terms += _split_interpolated_literal(text, *term.span("string"))
        elif _IDENTIFIER.fullmatch(term["bare"]):
            terms.append(Term("bare", term["bare"], *term.span("bare")))
        else:
            terms += _split_interpolated_literal(text, *term.span("bare"))
        if not (concat_op := _CONCAT_OPERATOR.match(text, term.end())):
            break
        position = concat_op.end()
    return terms


def _split_interpolated_literal(text: str, start: int, end: int) -> list[Term]:
    """Split an interpolated literal into string and reference terms."""
    terms = []
    for match in _INTERPOLATION.finditer(text, start, end):
        terms.append(Term("string", text[start : match.start()], start, match.start()))
        terms.append(Term("reference", match[1] or match[2], *match.span()))
        start = match.end()
    terms.append(Term("string", text[start:end], start, end))
    return [term for term in terms if term.text]
