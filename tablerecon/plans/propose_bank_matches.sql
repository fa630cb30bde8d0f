-- The likeliest open ledger entry for each bank line that quotes none.
WITH l AS (
    SELECT line_id, total, value_at::DATE AS valued, lower(regexp_replace(currency, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS money, lower(regexp_replace(payee, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS payee
    FROM bank_lines b WHERE NOT EXISTS (SELECT 1 FROM ledger_entries e WHERE e.entry_id = b.entry_ref)
),
e AS (
    SELECT DISTINCT ON (entry_id) entry_id, amount, posted_at::DATE AS posted, lower(regexp_replace(currency, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS money, lower(regexp_replace(counterparty, '^[\s\p{Z}\x0B\x{85}]+|[\s\p{Z}\x0B\x{85}]+$', '', 'g')) AS counterparty
    FROM ledger_entries x WHERE entry_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.entry_ref = x.entry_id)
),
c AS (
    SELECT line_id, entry_id, abs(amount - total) AS apart, abs(posted - valued) AS days,
           -- Letters are mapped to ASCII ones, since this edit distance counts bytes.
           coalesce(CASE WHEN greatest(length(counterparty), length(payee)) = 0 THEN 1.0
                    ELSE 1.0 - levenshtein(translate(counterparty, 'áéíóúñüçàèòï·ÁÉÍÓÚÑ', '0123456789@#$%^~_=+'), translate(payee, 'áéíóúñüçàèòï·ÁÉÍÓÚÑ', '0123456789@#$%^~_=+'))::DOUBLE / greatest(length(counterparty), length(payee)) END, 0) AS similarity
    FROM l JOIN e USING (money) WHERE abs(amount - total) <= 1 AND abs(posted - valued) <= 7
),
r AS (
    SELECT *, count(*) OVER (PARTITION BY line_id) AS candidates,
           row_number() OVER (PARTITION BY line_id ORDER BY similarity DESC, apart, days, entry_id) AS place
    FROM c
)
SELECT l.line_id, coalesce(candidates, 0) AS candidates, entry_id, similarity
FROM l LEFT JOIN (SELECT * FROM r WHERE place = 1) r USING (line_id)
