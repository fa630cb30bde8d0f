-- Columns detected, new, refreshed and deprecated per synced table by a sync.
WITH cols AS (
    SELECT table_name, column_name AS source_column, CAST(ordinal_position AS INTEGER) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners') AND regexp_full_match(column_name, '[a-zA-Z_][a-zA-Z0-9_]*')
),
s1 AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (list_transform(tags, lambda x: coalesce(x, 'null')) AS tags) FROM ledger_entries ORDER BY entry_id LIMIT 1)),
s2 AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (list_transform(tags, lambda x: coalesce(x, 'null')) AS tags) FROM bank_lines ORDER BY line_id LIMIT 1)),
s3 AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * FROM raw_inventory ORDER BY load_seq LIMIT 1)),
s4 AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * FROM raw_partners ORDER BY load_seq LIMIT 1)),
samples AS (
    SELECT 'ledger_entries' AS table_name, name AS source_column, value AS sample_value
    FROM s1 UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_lines' AS table_name, name AS source_column, value AS sample_value
    FROM s2 UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_inventory' AS table_name, name AS source_column, value AS sample_value
    FROM s3 UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_partners' AS table_name, name AS source_column, value AS sample_value
    FROM s4 UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
),
live AS (
    SELECT c.table_name, c.source_column, s.sample_value
    FROM cols c LEFT JOIN samples s ON s.table_name = c.table_name AND s.source_column = c.source_column
),
m AS (
    SELECT r.*, l.table_name AS live_table, l.source_column AS live_column, l.sample_value AS live_sample,
           r.table_name IS NOT NULL AS was_known
    FROM column_registry r FULL OUTER JOIN live l
      ON r.table_name = l.table_name AND r.source_column = l.source_column
)
SELECT t.table_name,
       count(*) FILTER (WHERE live_table IS NOT NULL) AS columns_detected,
       count(*) FILTER (WHERE live_table IS NOT NULL AND NOT coalesce(was_known, FALSE)) AS new_columns,
       count(*) FILTER (WHERE live_table IS NOT NULL AND coalesce(was_known, FALSE)) AS updated_columns,
       count(*) FILTER (WHERE live_table IS NULL AND is_current IS DISTINCT FROM FALSE) AS deprecated_columns
FROM (VALUES ('ledger_entries'), ('bank_lines'), ('raw_inventory'), ('raw_partners')) t(table_name)
LEFT JOIN m ON coalesce(m.table_name, m.live_table) = t.table_name
GROUP BY t.table_name
