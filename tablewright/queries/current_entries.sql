-- The winning entry of each column in its table's latest profiling.
SELECT * FROM dictionary_entries
QUALIFY profiled_at = max(profiled_at) OVER (PARTITION BY table_name)
    AND row_number() OVER (PARTITION BY table_name, profiled_at, column_name ORDER BY entry_id DESC) = 1
