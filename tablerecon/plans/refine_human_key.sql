-- Human key of each stock row from its refined site and code.
WITH k AS (SELECT load_seq, (NULLIF(regexp_replace(upper(site), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '')) || '-' || (NULLIF(regexp_replace(code, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '')) AS human_key FROM raw_inventory)
SELECT load_seq, human_key, human_key IS NULL AS key_error
FROM k
