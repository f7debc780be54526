"""Compare each job that can be fully expressed in SQL against its reference query in DuckDB."""

import pytest

from tablewright.queries import (
    dictionaries,
    load_reference_sql,
    profiles,
    runs,
    sinks,
    specs,
)
from tests.support import assert_matches_sql

JOBS = [
    specs.spec_scan,
    specs.spec_catalog_merge,
    runs.run_manifest,
    runs.run_summary,
    runs.run_log_parse,
    runs.run_log_attempts,
    runs.run_log_to_manifest,
    runs.dataset_registry_upsert,
    runs.stale_datasets,
    runs.failure_streaks,
    runs.run_throughput_report,
    runs.run_peak_concurrency,
    dictionaries.dictionary_merge,
    dictionaries.dictionary_drift,
    dictionaries.dictionary_to_specs,
    profiles.profile_text_patterns,
    profiles.profile_foreign_keys,
    profiles.profile_correlations,
    sinks.write_csv,
    sinks.write_json_lines,
    sinks.write_single_file,
    sinks.write_dataset,
    sinks.write_run_output,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, load_reference_sql(job.__name__))
