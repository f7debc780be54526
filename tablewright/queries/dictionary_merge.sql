-- The dictionary after all profilings.
SELECT table_name, column_name, entry_id, ordinal, data_type, row_count, null_count, distinct_count, profiled_at
FROM {{current_entries}}
