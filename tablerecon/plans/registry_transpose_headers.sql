-- Valid columns of the four data tables as rows, with their declared position.
WITH cols AS (
    SELECT table_name, column_name AS source_column, CAST(ordinal_position AS INTEGER) AS ordinal
    FROM information_schema.columns
    WHERE table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners') AND regexp_full_match(column_name, '[a-zA-Z_][a-zA-Z0-9_]*')
)
SELECT table_name, source_column, source_column AS header, ordinal
FROM cols
