-- The ledger projected onto currency, entry_id and amount.
SELECT currency, entry_id, amount FROM ledger_entries
