"""Reference parsers for CSV and JSON Lines file contents. CSV is parsed character by character."""

import re

from tests.models.specs import parse_strict_json


def read_file(path: str, content: str | None) -> tuple[set | None, list[dict]] | None:
    """Return a file's (columns, records), or None if it cannot be parsed. Columns are None for JSON with no records."""
    if content is None or not path.endswith((".csv", ".json")):
        return None
    content = content.removeprefix("\ufeff")
    if path.endswith(".json"):
        records = [
            parse_strict_json(line, parse_int=str, parse_float=str)
            for line in re.split(r"\r?\n", content)
            if line
        ]
        if any(
            not isinstance(r, dict)
            or any(isinstance(v, (list, dict)) for v in r.values())
            for r in records
        ):
            return None
        records = [
            {k: str(v).lower() if isinstance(v, bool) else v for k, v in r.items()}
            for r in records
        ]
        return (
            {key for record in records for key in record} if records else None
        ), records
    header, *rows = _parse_csv_rows(content) or [None]
    if (
        not header
        or not all(header)
        or len(set(header)) < len(header)
        or any(len(row) != len(header) for row in rows)
    ):
        return None
    return set(header), [dict(zip(header, row)) for row in rows]


def _parse_csv_rows(content: str) -> list[list] | None:
    rows = []
    row = []
    field_chars = []
    state = "start"
    for token in [*re.findall(r"\r\n|.", content, re.DOTALL), None]:
        if state == "quoted":
            if token is None:
                return None
            if token == '"':
                state = "closed"
            else:
                field_chars.append(token)
        elif token == '"':
            if state == "bare":
                return None
            field_chars += ['"'] * (state == "closed")
            state = "quoted"
        elif token in (",", "\n", "\r\n", None):
            row.append(None if state == "start" else "".join(field_chars))
            field_chars, state = [], "start"
            if token != ",":
                rows += [row] * (row != [None])
                row = []
        elif state == "closed":
            return None
        else:
            field_chars.append(token)
            state = "bare"
    return rows
