"""closebook: the monthly finance review (close, reporting, planning) on Spark.

Source tables are read with ``closebook.sources``; reports are DataFrame
functions in ``closebook.operators`` and are named, ready-to-run queries in
``closebook.plans``; streaming ingestion of the ledger is in
``closebook.streaming``.
"""

__version__ = "0.1.0"
