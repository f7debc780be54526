"""DDL schemas for streaming sources and persisted tables."""

SPEC_EDITS = """edit_id bigint, spec_path string, edit_kind string, body string,
    edited_at timestamp_ntz, received_at timestamp_ntz"""

RUN_LOG = "line_id bigint, run_id string, line_text string"

RUN_OUTCOMES = """outcome_id bigint, run_id string, attempt_id string, spec_path string, dataset_name string,
    file_format string, rows_requested bigint, rows_written bigint, output_path string, status string,
    error_code string, error_detail string, duration_s double, finished_at timestamp_ntz"""

DICTIONARY_ENTRIES = """entry_id bigint, table_name string, column_name string, ordinal int, data_type string,
    description string, row_count bigint, null_count bigint, distinct_count bigint, min_value string,
    max_value string, max_length int, categories array<struct<value: string, n: bigint>>, content_label string,
    profiled_at timestamp_ntz, received_at timestamp_ntz"""

ENROLLMENTS = """enrollment_id bigint, person_id bigint, org_id bigint, course_code string, subject string,
    enroll_state string, credits int, start_date date, end_date date, attendance double, study_hours double,
    score double, fee decimal(10, 2), recorded_at timestamp_ntz"""
