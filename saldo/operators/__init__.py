"""DataFrame-to-DataFrame operators of the ledger marts and reports."""
