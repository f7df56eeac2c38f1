-- The emptied stock table: no rows.
SELECT CAST(NULL AS VARCHAR) AS product_id, CAST(NULL AS BIGINT) AS on_hand WHERE false
