-- Each log line once, with its time, level, message and kind.
WITH stamped AS (
    SELECT DISTINCT *, CASE
        WHEN regexp_matches(line_text, '^\[\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ\] \[[A-Z]+\] ')
        THEN try_cast(substr(line_text, 2, 19) AS TIMESTAMP) END AS logged_at
    FROM run_log
), records AS (
    SELECT line_id, run_id, logged_at,
        CASE WHEN logged_at IS NOT NULL THEN regexp_extract(line_text, '^.{24}([A-Z]+)', 1) END AS log_level,
        substr(line_text, 27 + length(log_level)) AS message
    FROM stamped
)
SELECT *, CASE
    WHEN message IS NULL THEN 'unparsed'
    WHEN regexp_full_match(message, '(?s)Run ID: .+') THEN 'run_start'
    WHEN regexp_full_match(message, 'Schema Count: \d{1,18}') THEN 'spec_count'
    WHEN regexp_full_match(message, 'Concurrency: \d{1,18}') THEN 'concurrency'
    WHEN regexp_full_match(message, '\[[^\]]+\] Calling POST [^ ]*\.[A-Za-z]+\?count=\d{1,18}&line_ending=[A-Za-z]+')
        THEN 'request'
    WHEN regexp_full_match(message, '(?s)\[[^\]]+\] POST [^ ]*\.[A-Za-z]+\?count=\d{1,18}&line_ending=[A-Za-z]+'
        || ' - HTTP \d{1,18} \(.+\) - \d{1,18}\.\d{1,18}s') THEN 'response'
    WHEN regexp_full_match(message, '(?s)\[[^\]]+\] Saved to .+') THEN 'saved'
    WHEN starts_with(message, 'Failed to process schema ') AND strpos(message, ': ') BETWEEN 27 AND length(message) - 2
        THEN 'failure'
    WHEN regexp_full_match(message, 'Progress: \d{1,18}/\d{1,18} datasets downloaded') THEN 'progress'
    WHEN regexp_full_match(message, 'Completed: \d{1,18} successful, \d{1,18} failed') THEN 'run_end'
    ELSE 'other' END AS kind
FROM records
