"""Predefined jobs over a folder of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

The README lists the tables. Jobs write their output to new paths in the shared folder; see `session.new_work_path`.
The `.sql` files here are DuckDB reference implementations of many jobs, which the tests compare results against.
They are only part of the source tree and are not installed.
"""

import re
from importlib.resources import files


def load_reference_sql(name: str) -> str:
    """Return the DuckDB statement in `<name>.sql`, expanding each `{{other}}` to the statement in `other.sql`."""
    statement = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_reference_sql(match[1])})", statement
    )
