-- Counterparties of the ledger against the partner load, by name.
WITH a AS (
    SELECT lower(trim(regexp_replace(counterparty, '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))) AS name, count(DISTINCT entry_id) AS entries, max(posted_at) AS last_posted_at
    FROM ledger_entries GROUP BY 1 HAVING name <> ''
),
p AS (
    SELECT lower(trim(regexp_replace(legal_name, '[\s\p{Z}\x0B\x{85}]+', ' ', 'g'))) AS name,
           NULLIF(regexp_replace(upper(partner_code), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') || '-' ||
           NULLIF(regexp_replace(upper(country), '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g'), '') AS human_key
    FROM raw_partners
),
b AS (SELECT name, coalesce(list_sort(list(DISTINCT human_key) FILTER (human_key IS NOT NULL)), []) AS partner_keys FROM p WHERE name <> '' GROUP BY name)
SELECT name, CASE WHEN partner_keys IS NULL THEN 'only_a' WHEN entries IS NULL THEN 'only_b' ELSE 'both' END AS match_status,
       coalesce(entries, 0) AS entries, last_posted_at, coalesce(partner_keys, []) AS partner_keys
FROM a FULL JOIN b USING (name)
