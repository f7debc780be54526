"""Parse plain-text run logs into typed events, attempts and per-dataset outcomes.

Lines are ordered by `line_id`, never by timestamp, because clocks can move backwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.operators.ordering import with_preceding_aggregates

_NUMBER = r"[0-9]{1,18}"
_DATASET = r"\[[^\]]++\]"
_URL = rf"[^ ]*\.[A-Za-z]+\?count={_NUMBER}&line_ending=[A-Za-z]+"

# Matches the timestamp and level at the start of a log record.
RECORD_PREFIX = r"\A\[(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\] \[([A-Z]++)\] "

# Full message format for each record kind, as (prefix regex, literal text, suffix regex).
MESSAGES = {
    "run_start": ("", "Run ID: ", ".+"),
    "spec_count": ("", "Schema Count: ", _NUMBER),
    "concurrency": ("", "Concurrency: ", _NUMBER),
    "request": (_DATASET, " Calling POST ", _URL),
    "response": (
        _DATASET,
        " POST ",
        rf"{_URL} - HTTP {_NUMBER} \(.+\) - {_NUMBER}\.{_NUMBER}s",
    ),
    "saved": (_DATASET, " Saved to ", ".+"),
    "failure": ("", "Failed to process schema ", r"(?!: )(?>.*?: ).+"),
    "progress": ("", "Progress: ", f"{_NUMBER}/{_NUMBER} datasets downloaded"),
    "run_end": ("", "Completed: ", f"{_NUMBER} successful, {_NUMBER} failed"),
}

_PREFIX_LENGTH_WITHOUT_LEVEL = len("[YYYY-MM-DDTHH:MM:SSZ] [] ")


def parse_lines(log_df: DataFrame) -> DataFrame:
    """Add each line's `kind` and parsed message fields. Keeps duplicate rows and supports streaming DataFrames.

    `kind` is a key of `MESSAGES`, `other` for any other record, or `unparsed` for a line that is not a log record.
    Each regex runs only on messages containing its literal text, and fields are extracted with substring functions.
    """
    prefix_sql = f"""struct(regexp_extract(line_text, r'{RECORD_PREFIX}', 1) AS level,
        try_cast(substr(line_text, 2, 19) AS timestamp_ntz) AS moment)"""
    is_record = "stamp.level != '' AND stamp.moment IS NOT NULL"
    records_df = log_df.withColumn(
        "stamp", evaluate_once(F.expr(prefix_sql))
    ).selectExpr(
        *log_df.columns,
        f"if({is_record}, stamp.moment, NULL) AS logged_at",
        f"if({is_record}, stamp.level, NULL) AS log_level",
        f"if({is_record}, substr(line_text, {_PREFIX_LENGTH_WITHOUT_LEVEL + 1} + length(stamp.level)), NULL) AS message",
    )
    when_clauses = " ".join(
        rf"WHEN contains(message, '{literal}') AND message RLIKE r'(?s)\A{prefix}{literal}{suffix}\z' THEN '{kind}'"
        for kind, (prefix, literal, suffix) in MESSAGES.items()
    )
    kind = evaluate_once(
        F.expr(
            f"CASE WHEN message IS NULL THEN 'unparsed' {when_clauses} ELSE 'other' END"
        )
    )

    def substring_after(delimiter: str) -> str:
        return f"substr(message, instr(message, '{delimiter}') + {len(delimiter)})"

    def last_substring_between(column: str, start: str, end: str) -> str:
        return f"substring_index(substring_index({column}, '{start}', -1), '{end}', 1)"

    url_sql = f"CASE kind WHEN 'request' THEN message WHEN 'response' THEN substring_index({substring_after('] POST ')}, ' ', 1) END"
    return (
        records_df.withColumn("kind", kind)
        .withColumn("url", F.expr(url_sql))
        .selectExpr(
            "* EXCEPT (message, url)",
            "if(url IS NOT NULL OR kind = 'saved', substr(substring_index(message, ']', 1), 2), NULL) AS dataset_name",
            f"{last_substring_between('url', '.', '?')} AS file_format",
            f"bigint({last_substring_between('url', '?count=', '&')}) AS rows_requested",
            f"if(kind = 'response', double({last_substring_between('message', ' ', 's')}), NULL) AS duration_s",
            f"""CASE kind WHEN 'saved' THEN {substring_after("] Saved to ")}
            WHEN 'failure' THEN substring_index({substring_after(" schema ")}, ': ', 1) END AS file_path""",
            f"if(kind = 'failure', {substring_after(': ')}, NULL) AS error_text",
            f"if(kind = 'spec_count', bigint({substring_after(': ')}), NULL) AS spec_count",
        )
    )


def extract_log_events(
    log_df: DataFrame, kinds: tuple[str, ...], fields: tuple[str, ...]
) -> DataFrame:
    """Return `fields` for deduplicated events of the given `kinds`. Filters and projects first to limit shuffle and state."""
    candidates_df = log_df.where(
        " OR ".join(f"contains(line_text, '{MESSAGES[kind][1]}')" for kind in kinds)
    )
    events_df = (
        parse_lines(candidates_df)
        .where(F.col("kind").isin(*kinds))
        .select("line_id", "kind", *fields)
    )
    return (
        events_df.dropDuplicates(["line_id"])
        if log_df.isStreaming
        else events_df.distinct()
    )


def extract_log_attempts(log_df: DataFrame) -> DataFrame:
    """Split each run's log into attempts, from a `run_start` through the first `run_end` or up to the next `run_start`."""
    kinds = ("run_start", "run_end", "spec_count", "saved", "failure")
    events_df = extract_log_events(log_df, kinds, ("run_id", "logged_at", "spec_count"))
    boundary_marker = F.expr(
        "if(kind IN ('run_start', 'run_end'), struct(line_id, kind), NULL)"
    )
    attempt_events_df = _with_attempt_no(events_df, last_marker=boundary_marker).where(
        "kind = 'run_start' OR last_marker.kind = 'run_start'"
    )
    attempts_df = attempt_events_df.groupBy("run_id", "attempt_no").agg(
        F.expr("max(if(kind = 'run_start', logged_at, NULL)) AS started_at"),
        F.expr("max(if(kind = 'run_end', logged_at, NULL)) AS ended_at"),
        F.expr("count_if(kind = 'run_end') = 0 AS stopped"),
        F.expr(
            "min_by(spec_count, if(kind = 'spec_count', line_id, NULL)) AS spec_count"
        ),
        F.expr("count_if(kind = 'saved') AS successful"),
        F.expr("count_if(kind = 'failure') AS failed"),
    )
    return attempts_df.withColumn(
        "unfinished", F.expr("spec_count - successful - failed")
    )


def extract_log_outcomes(log_df: DataFrame) -> DataFrame:
    """Return a manifest row for each `saved` or `failure` event, with fields from its latest preceding response."""
    response_fields = ("file_format", "rows_requested", "duration_s")
    fields = (
        "run_id",
        "logged_at",
        "dataset_name",
        "file_path",
        "error_text",
        *response_fields,
    )
    events_df = _with_attempt_no(
        extract_log_events(
            log_df, ("run_start", "response", "saved", "failure"), fields
        )
    )
    response = F.when(
        F.col("kind") == "response", F.struct("line_id", *response_fields)
    )
    enriched_df = with_preceding_aggregates(
        events_df.where("kind != 'run_start'"),
        ["run_id", "attempt_no", "dataset_name"],
        ["line_id"],
        greatest={"response": response},
    )
    return enriched_df.where("kind != 'response'").selectExpr(
        "line_id",
        "run_id",
        "attempt_no",
        "if(kind = 'saved', 'ok', 'failed') AS status",
        "dataset_name",
        "if(kind = 'saved', file_path, NULL) AS output_path",
        *(f"response.{name}" for name in response_fields),
        "if(kind = 'failure', file_path, NULL) AS spec_path",
        "error_text",
        "logged_at AS finished_at",
    )


def _with_attempt_no(events_df: DataFrame, **greatest: Column) -> DataFrame:
    is_start = F.expr("int(kind = 'run_start')")
    cumulative_df = with_preceding_aggregates(
        events_df,
        ["run_id"],
        ["line_id"],
        sums={"attempt_no": is_start},
        greatest=greatest,
    )
    return cumulative_df.withColumn(
        "attempt_no", (F.col("attempt_no") + is_start).cast("int")
    )
