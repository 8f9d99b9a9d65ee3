"""Streaming jobs survive a stop and restart: no row lost, none counted twice."""

import tempfile
from fnmatch import fnmatch

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import activity, fork, rankings
from ledgerlens.schemas import TRANSACTIONS
from ledgerlens.sources import tables
from ledgerlens.streaming import jobs
from ledgerlens.streaming.keyed_table import later_epochs


@pytest.fixture()
def arrivals(spark, sf001):
    """The transfer table cut into an early and a late half, to arrive as separate files."""
    folder = tempfile.mkdtemp(prefix="ledgerlens-arrivals-")
    tx = tables.transactions(spark, sf001).withColumn("_half", F.col("block_number") % 2)
    early = f"{folder}/src"
    tx.where("_half = 0").drop("_half").coalesce(2).write.parquet(early)
    late = f"{folder}/late"
    tx.where("_half = 1").drop("_half").coalesce(2).write.parquet(late)
    return folder, early, late


def _stream(spark, path):
    return spark.readStream.schema(TRANSACTIONS).option("maxFilesPerTrigger", 1).parquet(path)


def _add_late_files(spark, late, early):
    spark.read.schema(TRANSACTIONS).parquet(late).write.mode("append").parquet(early)


def test_monthly_counts_after_restart_equal_batch(spark, sf001, arrivals):
    folder, early, late = arrivals
    out, ck = f"{folder}/out", f"{folder}/ck"
    jobs.start_monthly_counts(_stream(spark, early), out, ck).awaitTermination()
    _add_late_files(spark, late, early)
    jobs.start_monthly_counts(_stream(spark, early), out, ck).awaitTermination()
    jobs.start_monthly_counts(_stream(spark, early), out, ck).awaitTermination()
    got = {r.month: r.tx_count for r in jobs.read_monthly_counts(spark, out).collect()}
    expected = {r.month: r.tx_count for r in activity.monthly_counts(tables.transactions(spark, sf001)).collect()}
    assert got == expected


def test_recipient_totals_and_top_contracts_after_restart(spark, sf001, arrivals):
    folder, early, late = arrivals
    contracts = tables.contracts(spark, sf001)
    jobs.start_recipient_totals(_stream(spark, early), f"{folder}/r", f"{folder}/rck").awaitTermination()
    jobs.start_top_contracts(_stream(spark, early), contracts, f"{folder}/t", f"{folder}/tck").awaitTermination()
    _add_late_files(spark, late, early)
    jobs.start_recipient_totals(_stream(spark, early), f"{folder}/r", f"{folder}/rck").awaitTermination()
    jobs.start_top_contracts(_stream(spark, early), contracts, f"{folder}/t", f"{folder}/tck").awaitTermination()
    tx = tables.transactions(spark, sf001)
    got = {r.address: r.total_wei for r in jobs.read_recipient_totals(spark, f"{folder}/r").collect()}
    assert got == {r.address: r.total_wei for r in rankings.recipient_totals(tx).collect()}
    top = [tuple(r) for r in jobs.read_top_contracts(spark, f"{folder}/t").collect()]
    assert top == [tuple(r) for r in rankings.top_contracts(tx, contracts).collect()]


def test_fork_capture_lands_each_row_once(spark, sf001, arrivals):
    folder, early, late = arrivals
    out, ck = f"{folder}/fork", f"{folder}/fork-ck"
    jobs.start_fork_capture(_stream(spark, early), out, ck).awaitTermination()
    _add_late_files(spark, late, early)
    jobs.start_fork_capture(_stream(spark, early), out, ck).awaitTermination()
    got = spark.read.parquet(out).count()
    assert got == fork.fork_window(tables.transactions(spark, sf001)).count()


def test_line_ingest_quarantines_every_bad_line_once(spark, sf001):
    lines = tables.ledger_lines(spark, sf001)
    folder = tempfile.mkdtemp(prefix="ledgerlens-lines-")
    src = f"{folder}/src"
    lines.write.parquet(src)
    stream = spark.readStream.schema(lines.schema).parquet(src)
    for _ in range(2):
        jobs.start_line_ingest(stream, f"{folder}/out", f"{folder}/ck").awaitTermination()
    good = jobs.read_ingested_lines(spark, f"{folder}/out")
    bad = jobs.read_quarantine(spark, f"{folder}/out")
    total = lines.where(F.col("file_name").startswith("transactions/")).count()
    assert good.count() + bad.count() == total
    assert good.select("line_id").union(bad.select("line_id")).distinct().count() == total
    assert bad.where(F.col("reason").isNull()).count() == 0
    reasons = {r.reason.split(":")[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"blank", "header", "wrong_width", "bad_number"}


def test_top_contracts_stay_exact_when_a_total_shrinks(spark):
    from decimal import Decimal

    folder = tempfile.mkdtemp(prefix="ledgerlens-shrink-")
    contracts = spark.createDataFrame([(a, False, False, 1, 1) for a in ["0xa", "0xb", "0xc"]],
                                      "address string, is_erc20 boolean, is_erc721 boolean, block_number bigint, block_timestamp bigint")

    def rows(pairs):
        return spark.createDataFrame(
            [(1, "0xf", to, Decimal(v), 21000, 1, 1550000000) for to, v in pairs], TRANSACTIONS
        )

    # Made-up amounts: a negative one makes 0xa's total shrink below 0xc's.
    rows([("0xa", 9), ("0xb", 5), ("0xc", 7)]).coalesce(1).write.parquet(f"{folder}/src")
    jobs.start_top_contracts(_stream(spark, f"{folder}/src"), contracts, f"{folder}/out", f"{folder}/ck", k=2).awaitTermination()
    rows([("0xa", -8)]).coalesce(1).write.mode("append").parquet(f"{folder}/src")
    jobs.start_top_contracts(_stream(spark, f"{folder}/src"), contracts, f"{folder}/out", f"{folder}/ck", k=2).awaitTermination()
    got = [(r.address, int(r.total_wei)) for r in jobs.read_top_contracts(spark, f"{folder}/out").collect()]
    assert got == [("0xc", 7), ("0xb", 5)]


def test_upsert_table_reads_snapshot_plus_later_changes(spark, monkeypatch):
    from ledgerlens.streaming import keyed_table

    folder = tempfile.mkdtemp(prefix="ledgerlens-keyed-")
    schema = jobs.MINER_SCHEMA
    batches = [
        [("0xa", 1, 10), ("0xb", 1, 5)],
        [("0xa", 2, 30)],
        [("0xc", 1, 7)],
        [("0xb", 3, 50)],
        [("0xd", 1, 1)],
    ]
    for epoch, rows in enumerate(batches):
        keyed_table.write_changes(spark.createDataFrame(rows, schema), epoch, folder)
        keyed_table.maybe_snapshot(spark, folder, ["miner"], schema, epoch, every=2)
    got = {r.miner: (r.block_count, r.total_size) for r in keyed_table.read_current(spark, folder, ["miner"], schema).collect()}
    assert got == {"0xa": (2, 30), "0xb": (3, 50), "0xc": (1, 7), "0xd": (1, 1)}
    opened = keyed_table.read_current(spark, folder, ["miner"], schema).inputFiles()
    assert {"/".join(f.split("/")[-3:-1]) for f in opened} == {"snapshots/epoch=3", "changes/epoch=4"}
    # Replaying a batch rewrites the same folders: nothing doubles.
    keyed_table.write_changes(spark.createDataFrame(batches[3], schema), 3, folder)
    keyed_table.maybe_snapshot(spark, folder, ["miner"], schema, 3, every=2)
    again = {r.miner: (r.block_count, r.total_size) for r in keyed_table.read_current(spark, folder, ["miner"], schema).collect()}
    assert again == got


@pytest.mark.parametrize("epoch", [0, 8, 9, 19, 99, 139, 199, 999])
def test_patterns_match_later_epochs_only(epoch):
    patterns = later_epochs(epoch)
    assert [n for n in range(12_000) if any(fnmatch(str(n), p) for p in patterns)] == list(range(epoch + 1, 12_000))


@pytest.mark.parametrize("job,table", [
    (jobs.streaming_monthly_transaction_counts, "transactions"), (jobs.streaming_recipient_totals_upsert, "transactions"),
    (jobs.streaming_scam_transfer_alerts, "transactions"), (jobs.streaming_top_contracts, "transactions"),
    (jobs.streaming_miner_block_size_totals, "blocks"), (jobs.streaming_fork_window_capture, "transactions"),
    (jobs.streaming_daily_activity, "transactions"), (jobs.streaming_raw_line_ingest, "ledger_lines"),
])
def test_jobs_go_on_in_a_named_folder(spark, sf001, tmp_path, job, table):
    for name in {"contracts", "scam_registry"}:
        getattr(tables, name)(spark, sf001).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    rows = getattr(tables, table)(spark, sf001)
    late = F.pmod(F.xxhash64(*rows.columns), F.lit(2)) == 1
    for part in (~late, late):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{tmp_path}/tables/{table}.parquet")
        got = job(spark, f"{tmp_path}/tables", folder=f"{tmp_path}/kept")
    assert sorted(map(str, got.collect())) == sorted(map(str, job(spark, sf001).collect()))


@pytest.mark.parametrize("job,columns", [
    (jobs.streaming_scam_transfer_alerts, "value_wei"), (jobs.streaming_fork_window_capture, "phase"),
])
def test_jobs_without_a_matching_transfer_return_no_rows(spark, sf001, tmp_path, job, columns):
    tables.scam_registry(spark, sf001).write.parquet(f"{tmp_path}/scam_registry.parquet")
    tables.transactions(spark, sf001).limit(0).write.parquet(f"{tmp_path}/transactions.parquet")
    got = job(spark, str(tmp_path))
    assert columns in got.columns and got.count() == 0
    assert got.dtypes == job(spark, sf001).dtypes


def test_written_types_are_the_declared_ones(spark, sf001, tmp_path):
    for name, job in [("alerts", jobs.streaming_scam_transfer_alerts), ("fork", jobs.streaming_fork_window_capture)]:
        declared = job(spark, sf001, folder=f"{tmp_path}/{name}")
        assert spark.read.parquet(f"{tmp_path}/{name}/out").dtypes == declared.dtypes


def test_streams_a_table_stored_as_a_folder(spark, sf001):
    from ledgerlens.sources.tables import read_table_stream

    folder = tempfile.mkdtemp(prefix="ledgerlens-folder-")
    tables.transactions(spark, sf001).repartition(3).write.parquet(f"{folder}/tables/transactions.parquet")
    stream = read_table_stream(spark, f"{folder}/tables", "transactions", files_per_batch=1)
    jobs.start_monthly_counts(stream, f"{folder}/out", f"{folder}/ck").awaitTermination()
    got = {r.month: r.tx_count for r in jobs.read_monthly_counts(spark, f"{folder}/out").collect()}
    expected = {r.month: r.tx_count for r in activity.monthly_counts(tables.transactions(spark, sf001)).collect()}
    assert got == expected
