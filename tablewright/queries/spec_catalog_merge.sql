-- The spec files after all edits.
WITH winners AS (
    SELECT e.* FROM spec_edits e LEFT JOIN spec_files f USING (spec_path)
    WHERE edit_kind IN ('put', 'delete') AND (f.modified_at IS NULL OR edited_at >= f.modified_at)
    QUALIFY row_number() OVER (PARTITION BY e.spec_path ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT spec_path, CASE WHEN edit_id IS NULL THEN f.body ELSE w.body END AS body,
    coalesce(edited_at, f.modified_at) AS modified_at,
    CASE WHEN edit_id IS NULL THEN 'kept' WHEN f.modified_at IS NULL THEN 'inserted' ELSE 'updated' END AS change_kind,
    edit_id
FROM spec_files f FULL JOIN winners w USING (spec_path)
WHERE edit_kind IS DISTINCT FROM 'delete'
