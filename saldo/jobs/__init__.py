"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the ledger tables as ``<name>.parquet``.  Parameters take
the defaults of the loaded quarter (opening 2024-12-31, range 2025-01-01 ..
2025-03-31, report date 2025-04-01); the operators they call take any dates.
Constants ending in ``_SQL`` state the same result as plain SQL over tables
registered under their own names, and the tests compare the two.
"""
