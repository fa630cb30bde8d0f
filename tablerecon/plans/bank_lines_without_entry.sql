-- Bank lines whose ref is null or names no ledger entry, aged by value date in day buckets as of 2026-07-01.
WITH u AS (SELECT * FROM bank_lines b
           WHERE NOT EXISTS (SELECT 1 FROM ledger_entries e WHERE e.entry_id = b.entry_ref)),
     aged AS (SELECT *, DATE '2026-07-01' - CAST(value_at AS DATE) AS age FROM u)
SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS bucket,
       count(*) AS lines,
       sum(total) AS amount_total
FROM aged
GROUP BY 1
