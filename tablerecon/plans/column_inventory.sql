-- Declared columns of the seven project tables, valid names only.
SELECT table_name, CAST(ordinal_position AS INTEGER) AS ordinal, column_name
FROM information_schema.columns
WHERE table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners', 'ingest_config', 'column_registry', 'recon_requests') AND regexp_full_match(column_name, '[a-zA-Z_][a-zA-Z0-9_]*')
