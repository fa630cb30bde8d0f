-- Posting time minus value time in fractional seconds.
SELECT l.entry_id, b.line_id, l.posted_at AS a, b.value_at AS b,
       CAST(epoch_us(l.posted_at) - epoch_us(b.value_at) AS DOUBLE) / 1000000 AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
