"""Declared schemas of the ledger tables.

Jobs read every table with one of these schemas, so no job pays for schema
inference and a drifted input fails loudly instead of changing a result.
"""

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)
ETHER = T.DecimalType(38, 18)

TRANSACTIONS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("value", WEI),
    T.StructField("gas", T.LongType()),
    T.StructField("gas_price", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
])

BLOCKS = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("miner", T.StringType()),
    T.StructField("difficulty", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("gas_limit", T.LongType()),
    T.StructField("gas_used", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
    T.StructField("transaction_count", T.LongType()),
])

CONTRACTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("is_erc20", T.BooleanType()),
    T.StructField("is_erc721", T.BooleanType()),
    T.StructField("block_number", T.LongType()),
    T.StructField("block_timestamp", T.LongType()),
])

SCAM_REGISTRY = T.StructType([
    T.StructField("entry_pos", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("report_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("coin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("reporter", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
])

DAILY_PRICES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("price_day", T.DateType()),
    T.StructField("close_usd", T.DoubleType()),
    T.StructField("open_usd", T.DoubleType()),
    T.StructField("high_usd", T.DoubleType()),
    T.StructField("low_usd", T.DoubleType()),
])

LEDGER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLES = {
    "transactions": TRANSACTIONS,
    "blocks": BLOCKS,
    "contracts": CONTRACTS,
    "scam_registry": SCAM_REGISTRY,
    "daily_prices": DAILY_PRICES,
    "ledger_lines": LEDGER_LINES,
}
