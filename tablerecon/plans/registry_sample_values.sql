-- One sample value per column, all from the row with the smallest first-column value.
WITH s1 AS (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * REPLACE (list_transform(tags, lambda x: coalesce(x, 'null')) AS tags) FROM ledger_entries ORDER BY entry_id LIMIT 1)),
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
)
SELECT * FROM samples
