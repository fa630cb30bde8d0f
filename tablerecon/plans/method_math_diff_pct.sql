-- Percentage difference based on the ledger amount.
SELECT l.entry_id, b.line_id, l.amount AS a, b.total AS b,
       CASE WHEN l.amount = 0 THEN NULL
            ELSE CAST(l.amount - b.total AS DOUBLE) / CAST(abs(l.amount) AS DOUBLE) * 100 END AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
