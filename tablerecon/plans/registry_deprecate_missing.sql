-- Registry rows of synced tables whose column is gone, marked not current.
WITH cols AS (
    SELECT table_name, column_name AS source_column, CAST(ordinal_position AS INTEGER) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners') AND regexp_full_match(column_name, '[a-zA-Z_][a-zA-Z0-9_]*')
)
SELECT r.table_name, r.source_column, r.header, r.sample_value, r.last_seen_at,
       CASE WHEN r.table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners')
                 AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.table_name = r.table_name AND c.source_column = r.source_column)
                 AND r.is_current IS DISTINCT FROM FALSE
            THEN FALSE ELSE r.is_current END AS is_current,
       r.note
FROM column_registry r
