-- The seven project tables by name, with their place in name order.
SELECT table_name, CAST(row_number() OVER (ORDER BY table_name) AS INTEGER) AS position
FROM (SELECT DISTINCT table_name FROM information_schema.columns WHERE table_name IN ('ledger_entries', 'bank_lines', 'raw_inventory', 'raw_partners', 'ingest_config', 'column_registry', 'recon_requests'))
WHERE regexp_full_match(table_name, '[a-zA-Z_][a-zA-Z0-9_]*')
