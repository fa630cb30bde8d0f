-- Distinct ledger entries loaded 20 or more days after posting, per account and posting month.
WITH late AS (SELECT DISTINCT entry_id, account_code, posted_at, loaded_at, amount
              FROM ledger_entries
              WHERE loaded_at >= posted_at + INTERVAL 20 DAY)
SELECT account_code,
       CAST(date_trunc('month', posted_at) AS DATE) AS posted_month,
       count(*) AS late_entries,
       max(CAST(loaded_at AS DATE) - CAST(posted_at AS DATE)) AS max_delay_days,
       sum(amount) AS amount_total
FROM late
GROUP BY 1, 2
