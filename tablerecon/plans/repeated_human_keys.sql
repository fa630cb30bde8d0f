-- Refined stock keys found on more than one row, with their count and first and last load.
WITH k AS (SELECT load_seq, (NULLIF(regexp_replace(upper(site), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '')) || '-' || (NULLIF(regexp_replace(code, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '')) AS human_key FROM raw_inventory)
SELECT human_key, count(*) AS rows, min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq
FROM k
WHERE human_key IS NOT NULL
GROUP BY human_key
HAVING count(*) > 1
