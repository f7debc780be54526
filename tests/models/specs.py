"""Reference model for spec parsing, validation, allowed column values, dependencies and edits."""

import json
import re
import unicodedata
from dataclasses import dataclass, field
from datetime import datetime
from decimal import Decimal
from functools import cache

from tests.support import round_decimal, table, text_form

INVALID = object()
TYPES = (
    "sequence",
    "int",
    "decimal",
    "date",
    "timestamp",
    "choice",
    "pattern",
    "uuid",
    "words",
    "lookup",
    "expr",
)
DEFAULTS = {
    "name": "dataset",
    "num_rows": 1,
    "file_format": "csv",
    "line_ending": "unix",
    "columns": [],
}


def parse_strict_json(text: str | None, **hooks):
    def reject_constant(token: str):
        raise ValueError(token)

    try:
        return json.loads(
            text, parse_constant=reject_constant, **(hooks or {"parse_float": Decimal})
        )
    except (ValueError, TypeError):
        return INVALID


def get_string(value, key: str) -> str | None:
    field_value = value.get(key) if isinstance(value, dict) else None
    return field_value if isinstance(field_value, str) else None


def is_valid_name(name) -> bool:
    if not isinstance(name, str) or not name:
        return False
    return all(
        unicodedata.category(c)[0] in "LN" or (i > 0 and c in " _.-")
        for i, c in enumerate(name)
    )


def is_spec_file(path: str) -> bool:
    return path.endswith(".json") and not path.rpartition("/")[2].startswith(".")


def parse_datetime(text, column_type: str) -> datetime | None:
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2}" + (
        r" [0-9]{2}:[0-9]{2}:[0-9]{2}" if column_type == "timestamp" else ""
    )
    try:
        return (
            datetime(*map(int, re.findall(r"\d+", text)))
            if re.fullmatch(pattern, text)
            else None
        )
    except (ValueError, TypeError):
        return None


@dataclass
class Column:
    element: object
    entries: set = field(default_factory=set)
    problem: str | None = None

    def __post_init__(self):
        self.name, self.type = get_string(self.element, "name"), get_string(
            self.element, "type"
        )

    def get(self, key: str, default=None):
        value = self.element.get(key)
        return default if value is None else value

    def has_valid_parameters(self) -> bool:
        def are_valid_ints(*values) -> bool:
            return all(type(value) is int and abs(value) < 10**11 for value in values)

        def is_nonempty_list_of(values, item_type: type) -> bool:
            return (
                isinstance(values, list)
                and bool(values)
                and all(type(value) is item_type for value in values)
            )

        low = self.get("min")
        high = self.get("max")
        null_pct = self.get("null_pct", 0)
        if not (are_valid_ints(null_pct) and 0 <= null_pct <= 100):
            return False
        match self.type:
            case "sequence":
                return are_valid_ints(self.get("start", 1), self.get("step", 1))
            case "int":
                return are_valid_ints(low, high) and low <= high
            case "decimal":
                valid_bounds = all(
                    type(bound) in (int, Decimal) and abs(bound) < 10**11
                    for bound in (low, high)
                )
                return (
                    valid_bounds
                    and low <= high
                    and are_valid_ints(self.get("scale", 2))
                    and 0 <= self.get("scale", 2) <= 6
                )
            case "date" | "timestamp":
                return (
                    bool(
                        parse_datetime(low, self.type)
                        and parse_datetime(high, self.type)
                    )
                    and low <= high
                )
            case "choice":
                values = self.get("values")
                if not (
                    is_nonempty_list_of(values, str)
                    or is_nonempty_list_of(values, bool)
                ):
                    return False
                weights = self.get("weights", [1] * len(values))
                well_formed = (
                    is_nonempty_list_of(weights, int)
                    and are_valid_ints(*weights)
                    and len(weights) == len(values)
                )
                return well_formed and min(weights) >= 0 and sum(weights) > 0
            case "words":
                words = self.get("vocabulary")
                valid_vocabulary = is_nonempty_list_of(words, str) and all(
                    word and " " not in word for word in words
                )
                return (
                    valid_vocabulary and are_valid_ints(low, high) and 1 <= low <= high
                )
        required_keys = {
            "pattern": ["format"],
            "lookup": ["pool", "column"],
            "expr": ["sql"],
            "uuid": [],
        }[self.type]
        return all(isinstance(self.get(key), str) for key in required_keys)

    @property
    def places(self) -> int:
        return self.get("scale", 2) if self.type == "decimal" else 0

    @property
    def bounds(self) -> tuple:
        if self.type in ("date", "timestamp"):
            return parse_datetime(self.get("min"), self.type), parse_datetime(
                self.get("max"), self.type
            )
        return round_decimal(self.get("min"), self.places), round_decimal(
            self.get("max"), self.places
        )

    @property
    def weights(self) -> dict[str, int]:
        totals = {}
        for value, weight in zip(
            self.get("values"), self.get("weights", [1] * len(self.get("values")))
        ):
            totals[text_form(value)] = totals.get(text_form(value), 0) + weight
        return {value: weight for value, weight in totals.items() if weight}

    def allows(self, cell: str, row_no: int) -> bool:
        if self.type in ("sequence", "int", "decimal"):
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cell):
                return False
            if self.type == "sequence":
                return (
                    Decimal(cell) == self.get("start", 1) + self.get("step", 1) * row_no
                )
            return (
                round_decimal(cell, self.places) == Decimal(cell)
                and self.bounds[0] <= Decimal(cell) <= self.bounds[1]
            )
        match self.type:
            case "date" | "timestamp":
                return bool(parse_datetime(cell, self.type)) and self.get(
                    "min"
                ) <= cell <= self.get("max")
            case "choice":
                return cell in self.weights
            case "pattern":
                pattern = "".join(
                    {"#": "[0-9]", "?": "[A-Z]"}.get(c, re.escape(c))
                    for c in self.get("format")
                )
                return bool(re.fullmatch(pattern, cell))
            case "uuid":
                return bool(
                    re.fullmatch(
                        "x{8}-x{4}-4x{3}-[89ab]x{3}-x{12}".replace("x", "[0-9a-f]"),
                        cell,
                    )
                )
            case "words":
                words = cell.split(" ")
                return self.get("min") <= len(words) <= self.get("max") and set(
                    words
                ) <= set(self.get("vocabulary"))
        return cell in self.entries


@dataclass
class Spec:
    error: str | None
    name: str | None = None
    num_rows: int | None = None
    file_format: str | None = None
    line_ending: str | None = None
    columns: list[Column] = field(default_factory=list)

    @property
    def is_sound(self) -> bool:
        return bool(self.columns) and not any(column.problem for column in self.columns)

    @property
    def has_failing_sql(self) -> bool:
        """Return whether an expression references a column not defined before it, or is the known divide-by-zero case.

        SQL keywords in the test tables are uppercase, so any unquoted lowercase word except a function is a column.
        """
        for position, column in enumerate(self.columns):
            sql = (
                (get_string(column.element, "sql") or "")
                if column.type == "expr"
                else ""
            )
            referenced = set(
                re.findall(r"\b[a-z_]\w*\b(?!\()", re.sub("'[^']*'", "", sql))
            )
            if sql == "1 / (id - 3)" or not referenced <= {
                (c.name or "").lower() for c in self.columns[:position]
            }:
                return True
        return False

    @property
    def is_usable(self) -> bool:
        return self.is_sound and not self.has_failing_sql


def parse_spec(body: str | None, pools: dict[tuple, set]) -> Spec:
    document = parse_strict_json(body)
    if not isinstance(document, dict):
        return Spec("invalid_json" if document is INVALID else "not_object")
    name, num_rows, file_format, line_ending, elements = (
        default if document.get(key) is None else document[key]
        for key, default in DEFAULTS.items()
    )
    checks = {
        "invalid_name": is_valid_name(name),
        "invalid_num_rows": type(num_rows) is int and 0 <= num_rows < 2**63,
        "unsupported_format": file_format in ("csv", "json", "parquet"),
        "invalid_line_ending": line_ending in ("unix", "windows"),
        "invalid_columns": isinstance(elements, list),
    }
    for error, passed in checks.items():
        if not passed:
            return Spec(error)
    columns = [Column(element) for element in elements]
    seen_names = set()
    for column in columns:
        if not column.name:
            column.problem = "bad_column"
        elif column.name.lower() in seen_names:
            column.problem = "repeated_name"
        elif column.type not in TYPES:
            column.problem = "unknown_type"
        elif not column.has_valid_parameters():
            column.problem = "bad_parameter"
        elif column.type == "lookup":
            column.entries = pools.get(
                (column.get("pool"), column.get("column")), set()
            )
            column.problem = None if column.entries else "empty_pool"
        seen_names.add((column.name or "").lower())
    return Spec(None, name, num_rows, file_format, line_ending, columns)


@cache
def pools_in(data_dir: str) -> dict[tuple, set]:
    pools = {}
    for row in table(data_dir, "value_pools"):
        if row.entry is not None:
            pools.setdefault((row.pool_name, row.column_name), set()).add(row.entry)
    return pools


@cache
def specs_in(data_dir: str) -> dict[str, Spec]:
    return {
        row.spec_path: parse_spec(row.body, pools_in(data_dir))
        for row in table(data_dir, "spec_files")
    }


def load_edited_specs(data_dir: str) -> dict[str, Spec]:
    """Return the updated spec for each path whose latest applicable edit is a put."""
    modified_times = {
        row.spec_path: row.modified_at for row in table(data_dir, "spec_files")
    }
    latest_edits = {
        edit.spec_path: edit
        for edit in sorted(
            table(data_dir, "spec_edits"),
            key=lambda edit: (edit.edited_at, edit.edit_id),
        )
        if edit.edit_kind in ("put", "delete")
        and edit.edited_at >= modified_times.get(edit.spec_path, datetime.min)
    }
    return {
        path: parse_spec(edit.body, pools_in(data_dir))
        for path, edit in latest_edits.items()
        if edit.edit_kind == "put"
    }


def folder(path: str) -> str:
    return path.rpartition("/")[0]


@cache
def parents_in(data_dir: str) -> dict[str, dict[str, str | None]]:
    """For each valid spec, map the columns that need a parent to that parent's path, or None if unresolved."""
    valid_specs = {
        path: spec for path, spec in specs_in(data_dir).items() if not spec.error
    }
    path_by_column = {}
    for path in sorted(valid_specs):
        for column in valid_specs[path].columns:
            path_by_column.setdefault(
                (folder(path), valid_specs[path].name, column.name), path
            )
    return {
        path: {
            column.name: path_by_column.get(
                (folder(path), column.get("pool"), column.get("column"))
            )
            for column in spec.columns
            if column.problem == "empty_pool"
        }
        for path, spec in valid_specs.items()
    }


def ancestor_distances(parents: dict[str, dict], path: str) -> dict[str, int]:
    """Return the shortest distance to each ancestor, over paths of at least one edge."""
    distances, frontier, distance = {}, {path}, 0
    while frontier:
        distance += 1
        frontier = {
            parent for node in frontier for parent in parents[node].values() if parent
        } - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def build_level(parents: dict[str, dict], path: str) -> int | None:
    lineage = {path, *ancestor_distances(parents, path)}
    if any(
        node in ancestor_distances(parents, node) or None in parents[node].values()
        for node in lineage
    ):
        return None
    return max(
        (1 + build_level(parents, parent) for parent in parents[path].values()),
        default=0,
    )


def batch_errors(specs: dict[str, Spec]) -> dict[str, str | None]:
    """Return the expected error code for each spec file, or None on success, treating each folder as a batch."""
    batch_specs = {path: spec for path, spec in specs.items() if is_spec_file(path)}
    targets = [
        (folder(path), spec.name, spec.file_format)
        for path, spec in batch_specs.items()
    ]

    def get_error_code(spec: Spec, target: tuple) -> str | None:
        if spec.error:
            return spec.error
        if targets.count(target) > 1:
            return "duplicate_target"
        if not spec.columns:
            return "no_columns"
        if any(column.problem == "unknown_type" for column in spec.columns):
            return "unknown_type"
        return None if spec.is_usable else "generation_failed"

    return {
        path: get_error_code(spec, target)
        for (path, spec), target in zip(batch_specs.items(), targets)
    }


def inbox_states(data_dir: str) -> list[tuple]:
    """Replay edits from an empty state and return each path's last edit ID, built edit ID, row count and state."""
    states = {}
    for edit in sorted(
        table(data_dir, "spec_edits"), key=lambda edit: (edit.edited_at, edit.edit_id)
    ):
        spec = parse_spec(edit.body, pools_in(data_dir))
        built_id, num_rows = states.get(edit.spec_path, [None] * 3)[1:3]
        if edit.edit_kind == "delete":
            states[edit.spec_path] = (edit.edit_id, None, None, "deleted")
        elif edit.edit_kind == "put" and spec.is_usable:
            states[edit.spec_path] = (
                edit.edit_id,
                edit.edit_id,
                spec.num_rows,
                "current",
            )
        elif edit.edit_kind == "put":
            states[edit.spec_path] = (
                edit.edit_id,
                built_id,
                num_rows,
                "failed" if built_id is None else "outdated",
            )
    return [(path, *state) for path, state in states.items()]
