"""Small hand-built inputs with odd rows: malformed lines, ties, boundaries, empty tables."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import activity, fork, rankings, scams
from ledgerlens.schemas import CONTRACTS, TRANSACTIONS

# Made-up export lines for the test: a header, good rows on the fork bounds, a decimal,
# a bad time, a short line and a long line.
RAW_LINES = [
    "block_number,from_address,to_address,value,gas,gas_price,block_timestamp",
    "1,0xa,0xc1,20000000000000000001,21000,1000000000,1550102400",
    "2,0xa,0xc1,1,21000,1000000000,1550102401",
    "3,0xb,0xc2,5,21000,1000000000,1551312000",
    "4,0xb,0xc2,0,21000,1000000000,1551312001",
    "5,0xb,,7,21000,1000000000,1551398400",
    "6,0xa,0xd,9,21000,1000000000,1552521600",
    "7,0xa,0xc1,1.5,21000,1000000000,1551398400",
    "8,0xa,0xc2,3,21000,1000000000,oops",
    "9,0xa,0xc1,4,21000",
    "10,0xa,0xc1,4,21000,1000000000,1551398400,extra",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "transactions/part-0.csv", i + 1, line) for i, line in enumerate(RAW_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no bigint, line string")


@pytest.fixture(scope="module")
def contracts(spark):
    return spark.createDataFrame([(a, False, False, 1, 1) for a in ["0xc1", "0xc1", "0xc2", "0xc3"]], CONTRACTS)


def test_miner_ties_break_on_the_name(spark):
    blocks = spark.createDataFrame([("0xb", 5), ("0xa", 5), ("0xc", 9)], "miner string, size bigint")
    assert [r.miner for r in rankings.top_miners(blocks, 2).collect()] == ["0xc", "0xa"]


def test_peak_keeps_every_tied_copy(spark):
    rows = [(i, "0xa", "0xb", Decimal(v), 21000, 1, 1550000000 + i) for i, v in enumerate([3, 9, 9])]
    tx = spark.createDataFrame(rows, TRANSACTIONS)
    assert sorted(r.value_wei for r in activity.peak_transfers(tx).collect()) == [9, 9]


def test_empty_input_gives_zero_count_and_no_rankings(spark, contracts):
    empty = spark.createDataFrame([], TRANSACTIONS)
    assert fork.window_count(fork.fork_window(empty)).first().tx_count == 0
    assert rankings.top_contracts(empty, contracts).count() == 0
    assert fork.window_peaks(fork.fork_window(empty)).count() == 0


def test_report_csv_keeps_odd_category_text(spark, tmp_path):
    from ledgerlens.plans.scams import REPORT_SCHEMA
    from ledgerlens.sources.text import read_csv, write_csv

    # Made-up report rows for the test: padding, a comma and quotes, a line break, a backslash.
    rows = [("1", " phishing", "active"), ("2", 'fake "ico", sale', "offline"), ("3", "multi\nline", "active"), ("4", "back\\slash", "x")]
    path = str(tmp_path / "reports")
    write_csv(spark.createDataFrame(rows, REPORT_SCHEMA), path, header=False)
    back = read_csv(spark, path, REPORT_SCHEMA, header=False, multiline=True).collect()
    assert sorted(tuple(r) for r in back) == sorted(rows)


def test_hop_trace_on_a_small_graph(spark):
    from ledgerlens.operators.hops import hop_trace

    edges = spark.createDataFrame(
        [("s", "a", 5), ("s", "a", 2), ("a", "b", 3), ("b", "s", 1), ("a", "c", 0), (None, "x", 9), ("b", None, 4)],
        "src string, dst string, amount bigint",
    ).where("amount > 0").withColumn("amount", F.col("amount").cast("decimal(38,0)"))
    seeds = spark.createDataFrame([("s",)], "address string")
    got = {r.address: (r.hop, r.received) for r in hop_trace(edges, seeds, 5).collect()}
    assert got == {"s": (0, None), "a": (1, 7), "b": (2, 3)}


def test_registry_documents_order_by_file_then_position(spark, tmp_path):
    # Made-up registry documents for the test: the later file's entry for 0xd wins.
    folder = tmp_path / "registry"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps({"result": {"0xd": {"id": 1, "category": "Phishing", "status": "Active"}}}))
    (folder / "b.json").write_text(json.dumps({"result": {"0xd": {"id": 1, "category": "Hacking", "status": "Offline"}}}))
    registry = scams.read_registry_document(spark, str(folder))
    assert [tuple(r) for r in scams.normalized_reports(registry).collect()] == [("1", "hacking", "offline")]
    assert [(r.address, r.category) for r in scams.directory(registry).collect()] == [("0xd", "Hacking")]


def test_hop_trace_gives_the_same_by_broadcast_and_by_shuffle(spark):
    """One sender makes a third of all transfers; repeated transfers count each time."""
    from ledgerlens.operators.hops import hop_trace

    edges = [("hub", f"a{i % 40}", 1) for i in range(300)] + [(f"a{i % 40}", f"b{i % 90}", 2) for i in range(600)]
    edges = spark.createDataFrame(edges + [("x", "hub", 5), (None, "y", 1), ("hub", None, 1)], "src string, dst string, amount bigint")
    seeds = spark.createDataFrame([("x",)], "address string")
    near = {tuple(r) for r in hop_trace(edges, seeds, 3).collect()}
    far = {tuple(r) for r in hop_trace(edges, seeds, 3, max_bytes=0).collect()}
    assert near == far
    assert ("hub", 1, 5) in near and ("a0", 2, 8) in near and sum(r[2] for r in near if r[1] == 3) == 1200


def test_hops_move_numbers_not_addresses(spark, monkeypatch):
    """Between hops no text is written, and each pair and each address reached is one row."""
    from ledgerlens.operators import hops

    written = {}

    def keep(spark, df, label, write=hops.write_and_read):
        written[label] = write(spark, df, label)
        return written[label]

    monkeypatch.setattr(hops, "write_and_read", keep)
    edges = spark.createDataFrame([("x", f"a{i % 20}", 1) for i in range(200)], "src string, dst string, amount bigint")
    assert hops.hop_trace(edges, spark.createDataFrame([("x",)], "address string"), 1, max_bytes=0).count() == 21
    tables = {label: df for label, df in written.items() if label in ("hop-pairs", "hop-1")}
    assert {label: df.count() for label, df in tables.items()} == {"hop-pairs": 20, "hop-1": 20}
    assert not [c for df in tables.values() for c, kind in df.dtypes if kind == "string"]
