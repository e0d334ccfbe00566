"""Sources and sinks: ledger tables, delivered extracts, CSV and JDBC."""
