-- One row per distinct change_id of the raw feed, all columns unchanged.
SELECT DISTINCT ON (change_id) * FROM line_changes
