-- Registered column names that are plain SQL identifiers once stripped.
SELECT table_name, source_column,
       coalesce(regexp_full_match(regexp_replace(source_column, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '[a-zA-Z_][a-zA-Z0-9_]*'), FALSE) AS valid
FROM column_registry
