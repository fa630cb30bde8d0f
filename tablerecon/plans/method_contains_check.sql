-- Whether the bank narrative contains the ledger reference, case-sensitively.
SELECT b.line_id, l.entry_id, b.narrative AS a, l.reference AS b,
       contains(b.narrative, l.reference) AS result
FROM bank_lines b JOIN ledger_entries l ON b.entry_ref = l.entry_id
