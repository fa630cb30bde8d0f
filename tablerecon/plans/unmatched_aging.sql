-- Distinct ledger entries that no bank line quotes, aged in day buckets as of 2026-07-01.
WITH e AS (SELECT DISTINCT entry_id, posted_at, amount FROM ledger_entries),
     u AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM bank_lines b WHERE b.entry_ref = e.entry_id)),
     aged AS (SELECT *, DATE '2026-07-01' - CAST(posted_at AS DATE) AS age FROM u)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS entries,
       sum(amount) AS amount_total
FROM aged
GROUP BY 1
