"""Laws every result keeps, whatever the partitioning or the session time zone."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.plans import activity, fork, rankings
from ledgerlens.sources import tables


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_partition_count(spark, sf001):
    tx, contracts = tables.transactions(spark, sf001), tables.contracts(spark, sf001)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = (_rows(rankings.top_contracts(tx, contracts)), _rows(activity.monthly_counts(tx)),
             _rows(fork.rolling_value_mean(fork.fork_window(tx), 9)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = (_rows(rankings.top_contracts(tx, contracts)), _rows(activity.monthly_counts(tx)),
             _rows(fork.rolling_value_mean(fork.fork_window(tx), 9)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    tx = tables.transactions(spark, sf001)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        a = (_rows(activity.monthly_counts(tx)), _rows(activity.daily_totals(tx)), _rows(fork.window_transfers(fork.fork_window(tx))))
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        b = (_rows(activity.monthly_counts(tx)), _rows(activity.daily_totals(tx)), _rows(fork.window_transfers(fork.fork_window(tx))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert a == b


def test_counts_and_flows_balance(spark, odd):
    tx = tables.transactions(spark, odd)
    with_time = tx.where(F.col("block_timestamp").isNotNull()).count()
    assert activity.monthly_counts(tx).agg(F.sum("tx_count")).first()[0] == with_time
    assert activity.address_flows(tx).agg(F.sum("net_wei")).first()[0] == Decimal(0)
    window = fork.fork_window(tx)
    assert fork.window_net_flow(window).agg(F.sum("net_eth")).first()[0] == Decimal(0)
    phases = {r.phase: r.tx_count for r in fork.phase_summary(window).collect()}
    assert sum(phases.values()) == fork.window_count(window).first().tx_count


def test_repeated_listings_do_not_change_the_distinct_ranking(spark, odd):
    tx, contracts = tables.transactions(spark, odd), tables.contracts(spark, odd)
    doubled = contracts.unionByName(contracts)
    assert _rows(rankings.top_contracts(tx, doubled)) == _rows(rankings.top_contracts(tx, contracts))
    once = contracts.dropDuplicates(["address"])
    assert _rows(rankings.top_contracts_repeating_listings(tx, once)) == _rows(rankings.top_contracts(tx, once))


def test_fork_jobs_read_a_day_partitioned_table_the_same(spark, sf001, tmp_path):
    from ledgerlens.plans import exports

    folder = str(tmp_path / "by_day")
    exports.write_day_partitioned(tables.transactions(spark, sf001), f"{folder}/transactions.parquet")
    assert "day" in tables.transactions(spark, folder).columns
    for job in (fork.fork_window_count, fork.fork_top_senders, fork.fork_phase_summary):
        assert _rows(job(spark, folder)) == _rows(job(spark, sf001))
