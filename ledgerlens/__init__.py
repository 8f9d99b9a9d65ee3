"""Ledger analytics on Apache Spark.

Batch and streaming jobs over the tables of a public value-transfer ledger:
transfers, blocks, contract listings, a scam registry, daily prices and raw
export lines.  Every job is a DataFrame plan that Spark optimises and runs on
the cluster; the library creates no session and names no data folder.
"""

__version__ = "0.1.0"
