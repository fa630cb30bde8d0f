-- Each live column marked new or known to the registry.
WITH cols AS (
    SELECT table_name, column_name AS source_column, CAST(ordinal_position AS INTEGER) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners') AND regexp_full_match(column_name, '[a-zA-Z_][a-zA-Z0-9_]*')
)
SELECT c.table_name, c.source_column,
       CASE WHEN EXISTS (SELECT 1 FROM column_registry r
                         WHERE r.table_name = c.table_name AND r.source_column = c.source_column)
            THEN 'known' ELSE 'new' END AS status
FROM cols c
