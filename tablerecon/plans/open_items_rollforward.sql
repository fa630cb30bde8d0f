-- Open entries counted anew at every month's start and end, without monthly moves.
WITH e AS (
  SELECT account_code, upper(trim(currency, E' \t\n\r')) AS currency, posted_at, amount, paid_at
  FROM (SELECT entry_id, min(account_code) AS account_code, min(currency) AS currency, min(posted_at) AS posted_at, min(amount) AS amount FROM ledger_entries WHERE entry_id IS NOT NULL GROUP BY entry_id)
  LEFT JOIN (SELECT entry_ref, min(value_at) AS paid_at FROM bank_lines GROUP BY entry_ref) ON entry_id = entry_ref
), m AS (
  SELECT unnest(generate_series(date_trunc('month', least((SELECT min(posted_at) FROM e), (SELECT min(paid_at) FROM e))),
    greatest((SELECT max(posted_at) FROM e), (SELECT max(paid_at) FROM e)), INTERVAL 1 MONTH)) AS start
), c AS (
  SELECT account_code, currency, CAST(start AS DATE) AS month,
    count(*) FILTER (posted_at < start AND (paid_at IS NULL OR paid_at >= start)) AS opening,
    count(*) FILTER (posted_at >= start AND posted_at < start + INTERVAL 1 MONTH) AS posted,
    count(*) FILTER (posted_at < start + INTERVAL 1 MONTH AND (paid_at IS NULL OR paid_at >= start + INTERVAL 1 MONTH)) AS closing,
    sum(amount) FILTER (posted_at < start + INTERVAL 1 MONTH AND (paid_at IS NULL OR paid_at >= start + INTERVAL 1 MONTH)) AS closing_amount
  FROM e CROSS JOIN m GROUP BY ALL
)
SELECT account_code, currency, month, opening, posted, opening + posted - closing AS settled, closing, closing_amount
FROM c WHERE posted > 0 OR opening + posted - closing > 0
