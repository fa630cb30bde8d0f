-- Posting and value times within 86400 seconds, inclusive.
SELECT l.entry_id, b.line_id, l.posted_at AS a, b.value_at AS b,
       abs(epoch_us(l.posted_at) - epoch_us(b.value_at)) <= CAST(86400 AS BIGINT) * 1000000 AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
