"""Physical plans: filters reach the scan, top-k stays per task, no Python in the hot path."""

from ledgerlens.plans import activity, fork, rankings, scams
from ledgerlens.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fork_window_filter_is_pushed_to_parquet(spark, sf001):
    plan = _plan(fork.window_count(fork.fork_window(tables.transactions(spark, sf001))))
    pushed = plan[plan.index("PushedFilters"):]
    assert "GreaterThan(block_timestamp,1550102400)" in pushed


def test_rankings_use_a_bounded_top_k(spark, sf001):
    tx, contracts = tables.transactions(spark, sf001), tables.contracts(spark, sf001)
    assert "TakeOrderedAndProject" in _plan(rankings.top_contracts(tx, contracts))
    assert "TakeOrderedAndProject" in _plan(rankings.top_miners(tables.blocks(spark, sf001)))


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _plan(activity.monthly_counts(tables.transactions(spark, sf001)))
    assert "ReadSchema: struct<block_timestamp:bigint>" in plan


def test_no_python_evaluation_in_query_plans(spark, sf001):
    tx, registry = tables.transactions(spark, sf001), tables.scam_registry(spark, sf001)
    for df in (
        rankings.top_contracts(tx, tables.contracts(spark, sf001)),
        scams.transfers_to_scams(tx, registry),
        fork.window_net_flow(fork.fork_window(tx)),
        activity.approx_value_quantiles(tx),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_registry_match_does_not_shuffle_transfers(spark, sf001):
    plan = _plan(scams.transfers_to_scams(tables.transactions(spark, sf001), tables.scam_registry(spark, sf001)))
    assert "BroadcastHashJoin" in plan


def test_five_fork_rankings_share_one_scan(spark, sf001):
    window = fork.fork_window(tables.transactions(spark, sf001))
    plan = _plan(fork.all_rankings(window))
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1
    got = {}
    for r in fork.all_rankings(window).collect():
        got.setdefault(r.ranking, []).append(r)
    for name, cols in fork.RANKINGS.items():
        single = [tuple(r) for r in fork.largest_groups(window, list(cols)).collect()]
        combined = [tuple(getattr(r, c) for c in cols) + (r.total_eth,) for r in sorted(got[name], key=lambda r: r.rank)]
        assert combined == single, name


def test_fork_window_prunes_day_partitions(spark, sf001, tmp_path):
    from ledgerlens.plans import exports

    path = str(tmp_path / "by_day")
    exports.write_day_partitioned(tables.transactions(spark, sf001), path)
    by_day = exports.read_day_partitioned(spark, path)
    window = fork.fork_window(by_day)
    plan = _plan(window)
    assert "PartitionFilters: [isnotnull(day" in plan and "day#" in plan[plan.index("PartitionFilters"):]
    direct = fork.fork_window(tables.transactions(spark, sf001))
    cols = ["block_number", "from_address", "to_address", "value", "gas", "gas_price", "block_timestamp", "phase"]
    assert sorted(map(tuple, window.select(cols).collect())) == sorted(map(tuple, direct.select(cols).collect()))


def test_per_group_rankings_limit_before_the_shuffle(spark, sf001):
    tx, contracts = tables.transactions(spark, sf001), tables.contracts(spark, sf001)
    for df in (rankings.monthly_top_contracts(tx, contracts), fork.all_rankings(fork.fork_window(tx))):
        lines = [line for line in _plan(df).splitlines() if "WindowGroupLimit" in line or "Exchange hashpartitioning" in line]
        kinds = ["limit" if "WindowGroupLimit" in line else "exchange" for line in lines]
        assert kinds[:3] == ["limit", "exchange", "limit"]


def test_broadcast_only_within_the_checked_bound(spark):
    from ledgerlens.operators.joins import broadcast_if_small

    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = _plan(big.join(broadcast_if_small(small, 160), "k"))
        refused = _plan(big.join(broadcast_if_small(small, 159), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in hinted
    assert "BroadcastHashJoin" not in refused


def test_trailing_means_never_gather_the_series_in_one_partition(spark, sf001):
    from pyspark.sql import functions as F

    from ledgerlens.operators.rolling import ranged_running_counts

    window = fork.fork_window(tables.transactions(spark, sf001))
    groups = window.groupBy("block_timestamp", F.col("value").alias("_v_m")).agg(F.count(F.lit(1)).alias("_c"))
    plan = _plan(ranged_running_counts(groups, [F.col("block_timestamp").asc(), F.col("_v_m").asc()], 8))
    assert "rangepartitioning" in plan.lower()
    assert "SinglePartition" not in plan
