-- Ledger references matching the invoice and credit-note pattern.
SELECT l.entry_id, b.line_id, l.reference AS a,
       regexp_matches(l.reference, '^(FAC|NC)-20[0-9]{2}-') AS result
FROM ledger_entries l JOIN bank_lines b ON l.entry_id = b.entry_ref
