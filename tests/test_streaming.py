from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tablewright.functions.text import storable_type
from tablewright.plans import building
from tablewright.plans.runs import table_of
from tablewright.queries import load_reference_sql, streams
from tablewright.queries.inputs import load_value_pools
from tablewright.sources import schemas
from tablewright.sources.datasets import count_stored_rows
from tablewright.sources.stored import KeyedTable
from tablewright.sources.tables import read_table, create_small_df
from tablewright.streaming.fake_feed import FakeFeed
from tablewright.streaming.job import read_parquet_stream, replay
from tablewright.streaming.logs import FailureRate, UnsavedDatasets
from tablewright.streaming.profile import LiveProfile
from tablewright.streaming.run_progress import RunProgress
from tablewright.streaming.spec_inbox import SpecInbox
from tests.awkward import ALL_TYPE_COLUMNS, ID_COLUMN
from tests.models.specs import inbox_states
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    columns_of,
    rows_of,
    run_sql,
    spec,
    table,
    text_form,
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams a table to a job in three interleaved batches, restarting after each.

    During the second batch, the job crashes right after its first upsert so that the batch is reprocessed.
    """

    def upsert_then_fail(self, *args, **kwargs):
        original_upsert(self, *args, **kwargs)
        raise OSError("stopped")

    def run_job(table_name, schema, job_factory, inject_failure=True):
        input_dir = str(tmp_path / "inbox")
        job_dir = str(tmp_path / "job")
        for batch_index in (2, 0, 1):
            batch_df = read_table(spark, awkward_dir, table_name).where(
                f"_metadata.row_index % 3 = {batch_index}"
            )
            batch_df.write.mode("append").parquet(input_dir)
            if batch_index == 0 and inject_failure:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="stopped"
                ):
                    patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                    job_factory(spark, job_dir).catch_up(
                        read_parquet_stream(spark, input_dir, schema)
                    )
            job_factory(spark, job_dir).catch_up(
                read_parquet_stream(spark, input_dir, schema)
            )
        return job_factory(spark, job_dir).read()

    original_upsert = KeyedTable.upsert
    return run_job


def read_log_lines(data_dir, *kinds):
    columns, rows = run_sql(data_dir, load_reference_sql("run_log_parse"))
    return [
        line
        for line in (dict(zip(columns, row)) for row in sorted(rows))
        if line["kind"] in kinds
    ]


def test_fake_feed_emits_one_record_per_key(spark, awkward_dir, deliver):
    fake_table = table_of(
        spark, spec("t", 0, *ALL_TYPE_COLUMNS), load_value_pools(spark, awkward_dir)
    )
    feed_df = deliver(
        "enrollments",
        schemas.ENROLLMENTS,
        lambda *args: FakeFeed(*args, fake_table, "enrollment_id"),
        False,
    )
    keys_df = (
        read_table(spark, awkward_dir, "enrollments").select("enrollment_id").distinct()
    )
    assert_rows_equal(
        feed_df, rows_of(fake_table.rows_for(keys_df, keys_df.enrollment_id - 1))
    )


def test_failure_rate_counts_each_line_in_four_sliding_windows(awkward_dir, deliver):
    windows = defaultdict(Counter)
    for line in read_log_lines(awkward_dir, "saved", "failure"):
        latest_window_start = line["logged_at"].replace(
            minute=line["logged_at"].minute // 15 * 15, second=0
        )
        for step in range(4):
            windows[latest_window_start - timedelta(minutes=15 * step)][
                line["kind"]
            ] += 1
    expected = [
        (start, n["saved"], n["failure"], n["failure"] / n.total())
        for start, n in windows.items()
    ]
    assert_rows_equal(deliver("run_log", schemas.RUN_LOG, FailureRate), expected)


def test_unsaved_datasets_are_added_on_request_and_removed_on_save(
    awkward_dir, deliver
):
    pending_requests, saved_keys = defaultdict(list), set()
    for line in read_log_lines(awkward_dir, "request", "saved"):
        key = (line["run_id"], line["dataset_name"])
        pending_requests[key] = (
            [*pending_requests[key], line] if line["kind"] == "request" else []
        )
        saved_keys |= {key} if line["kind"] == "saved" else set()
    expected = [
        (
            *key,
            len(lines),
            lines[-1]["logged_at"],
            lines[-1]["rows_requested"],
            key in saved_keys,
        )
        for key, lines in pending_requests.items()
        if lines
    ]
    assert_rows_equal(deliver("run_log", schemas.RUN_LOG, UnsavedDatasets), expected)


def test_run_progress_uses_latest_outcome_per_spec(awkward_dir, deliver):
    outcomes_by_run = defaultdict(list)
    for outcome in sorted(
        table(awkward_dir, "run_outcomes"), key=lambda o: (o.finished_at, o.outcome_id)
    ):
        outcomes_by_run[outcome.run_id].append(outcome)
    expected = []
    for run_id, outcomes in outcomes_by_run.items():
        latest_status = {o.spec_path: o.status for o in outcomes}
        succeeded = {path for path, status in latest_status.items() if status == "ok"}
        recovered = succeeded & {o.spec_path for o in outcomes if o.status != "ok"}
        attempts = {o.attempt_id for o in outcomes}
        counts = (
            len(latest_status),
            len(succeeded),
            len(latest_status) - len(succeeded),
            len(recovered),
            len(attempts),
        )
        expected.append((run_id, *counts, outcomes[-1].finished_at))
    assert_rows_equal(
        deliver("run_outcomes", schemas.RUN_OUTCOMES, RunProgress), expected
    )


def whole_profile(data_dir):
    row_count = len(table(data_dir, "enrollments"))
    expected = []
    for name, values in columns_of(data_dir, "enrollments").items():
        bounds = (
            text_form(min(values, default=None)),
            text_form(max(values, default=None)),
        )
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        distinct_count = len(set(values)) if len(set(values)) <= 20 else None
        expected.append(
            (
                name,
                row_count,
                row_count - len(values),
                *bounds,
                max_length,
                distinct_count,
            )
        )
    return expected


def test_live_profile_matches_full_table_profile(awkward_dir, deliver):
    job_factory = partial(LiveProfile, schema=schemas.ENROLLMENTS)
    assert_rows_equal(
        deliver("enrollments", schemas.ENROLLMENTS, job_factory),
        whole_profile(awkward_dir),
    )


def test_spec_inbox_retains_dataset_from_latest_valid_put(
    spark, awkward_dir, tmp_path, deliver
):
    pools = load_value_pools(spark, awkward_dir)
    states_df = deliver(
        "spec_edits", schemas.SPEC_EDITS, lambda *args: SpecInbox(*args, pools)
    )
    built_df = states_df.where("output_path IS NOT NULL")
    row_counts_df = states_df.join(count_stored_rows(built_df), "output_path", "left")
    assert_rows_equal(
        row_counts_df.select(
            "spec_path", "latest_edit_id", "built_edit_id", "row_count", "state"
        ),
        inbox_states(awkward_dir),
    )
    assert len(list((tmp_path / "job" / "datasets").glob("[!_]*"))) == built_df.count()


def test_put_with_unsupported_type_is_recorded_without_failing_stream(
    spark, tmp_path, monkeypatch
):
    # Basic specs can always be stored, so simulate a failure by treating the date type as unsupported.
    monkeypatch.setattr(
        building,
        "storable_type",
        lambda name: None if name == "date" else storable_type(name),
    )
    date_spec = spec("s", 2, column("d", "date", min="2020-01-01", max="2020-01-01"))
    puts = [
        ("a", spec("s", 3, ID_COLUMN)),
        ("a", date_spec),
        ("b", date_spec),
        ("c", spec("s", 1, ID_COLUMN)),
    ]
    edits = [
        (edit_id, path, "put", body, datetime(2025, 1, 1), None)
        for edit_id, (path, body) in enumerate(puts)
    ]
    states_df = replay(
        [create_small_df(spark, edits, schemas.SPEC_EDITS)],
        schemas.SPEC_EDITS,
        SpecInbox,
        str(tmp_path),
    )
    error = "no dataset can hold the type date"
    assert_rows_equal(
        states_df.select("spec_path", "built_edit_id", "state", "fault"),
        [
            ("a", 0, "outdated", error),
            ("b", None, "failed", error),
            ("c", 3, "current", None),
        ],
    )


@pytest.mark.parametrize(
    ("job", "model"),
    [
        (streams.stream_fake_feed, None),
        (streams.stream_run_progress, None),
        (streams.stream_log_failure_rate, None),
        (streams.stream_unsaved_datasets, None),
        (streams.stream_profile, whole_profile),
        (streams.stream_spec_inbox, inbox_states),
    ],
)
def test_stream_replay_matches_reference_sql_or_model(spark, sample_dir, job, model):
    if model:
        assert_rows_equal(job(spark, sample_dir), model(sample_dir))
    else:
        assert_matches_sql(
            job(spark, sample_dir), sample_dir, load_reference_sql(job.__name__)
        )
