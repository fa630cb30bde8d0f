WITH a AS (
  SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, upper(trim(currency, E' \t\n\r')) AS currency, count(*) AS entries, sum(amount) AS amount
  FROM (SELECT entry_id, any_value(posted_at) AS posted_at, min(currency) AS currency, min(amount) AS amount FROM ledger_entries GROUP BY entry_id)
  GROUP BY ALL
), b AS (
  SELECT CAST(date_trunc('month', value_at) AS DATE) AS month, upper(trim(currency, E' \t\n\r')) AS currency, count(*) AS lines, sum(total) AS total
  FROM bank_lines GROUP BY ALL
)
SELECT coalesce(a.month, b.month) AS month, coalesce(a.currency, b.currency) AS currency,
  CASE WHEN lines IS NULL THEN 'only_a' WHEN entries IS NULL THEN 'only_b' ELSE 'both' END AS match_status,
  entries, lines, amount, total, amount - total AS amount_minus_total
FROM a FULL JOIN b ON a.month = b.month AND a.currency = b.currency
