-- Posting and value on the same calendar day.
SELECT l.entry_id, b.line_id, l.posted_at AS a, b.value_at AS b,
       CAST(l.posted_at AS DATE) = CAST(b.value_at AS DATE) AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
