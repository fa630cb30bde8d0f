-- Calendar days from value date to posting date.
SELECT l.entry_id, b.line_id, l.posted_at AS a, b.value_at AS b,
       CAST(CAST(l.posted_at AS DATE) - CAST(b.value_at AS DATE) AS INTEGER) AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
