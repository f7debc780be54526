"""Parsing and validation helpers for spec paths, dataset names and run ids."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def folder_prefix(path: Column | str) -> Column:
    """Return the directory prefix of a path, including the trailing slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def parent_folder(path: Column | str) -> Column:
    """Return the parent directory without the trailing slash, or an empty string if the path has no slash."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def is_spec_file(path: Column | str) -> Column:
    """Check whether a directory scan should treat a file as a spec: any non-hidden `.json` file."""
    name = file_name(path)
    return name.endswith(".json") & ~name.startswith(".")


def is_safe_name(name: Column) -> Column:
    """Check whether a dataset name or run id is a safe directory name: not hidden and free of path traversal."""
    return name.rlike(r"\A[\p{L}\p{N}][\p{L}\p{N} _.-]*+\z")


def require_safe_name(name: str, label: str) -> str:
    """Return `name` if it satisfies the `is_safe_name` rule, otherwise raise `ValueError`."""
    if not re.fullmatch(r"[^\W_][\w .-]*", name):
        raise ValueError(f"Not a valid {label}: {name!r}")
    return name


def to_safe_name(text: Column | str) -> Column:
    """Convert any string to a safe name: a readable slug plus a hash suffix to avoid collisions."""
    slug = F.btrim(
        F.right(F.regexp_replace(text, "[^A-Za-z0-9]+", "-"), F.lit(48)), F.lit("-")
    )
    return F.concat_ws(
        "-", F.nullif(slug, F.lit("")), F.left(F.sha2(text, 256), F.lit(24))
    )
