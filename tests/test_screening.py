"""Circular payments against plain loops, and scam likeness by what it promises.  All addresses and amounts are made up."""

from __future__ import annotations

import os
import random
from decimal import Decimal
from itertools import permutations

import pytest

from conftest import data_root
from ledgerlens.operators.likeness import ordered_share
from ledgerlens.plans.screening import circular_payers, scam_likeness, suspected_scam_addresses

TRANSFERS = "from_address string, to_address string, value decimal(38,0), gas long, block_timestamp long"


@pytest.mark.parametrize("seed", [1, 2])
def test_circular_payers_match_plain_loops(spark, seed):
    """One address trades with everyone; some transfers repeat, go to oneself, move nothing or have no recipient."""
    draw = random.Random(seed)
    names = "abcdefghij"
    rows = [(draw.choice(names), draw.choice([*names, None]), Decimal(draw.randrange(4)), 21000, 0) for _ in range(60)]
    rows += [("h", n, Decimal(5), 21000, 0) for n in names] + [(n, "h", Decimal(7), 21000, 0) for n in names[::2]] + rows[:9]
    paid = [r[:3] for r in rows if r[2] and r[1] and r[0] != r[1]]
    pairs = {r[:2] for r in paid}
    rings = [(a, b, c) for a, b, c in permutations(names, 3) if {(a, b), (b, c), (c, a)} <= pairs]
    want = {}
    for a in {r[0] for r in rings}:
        following = {r[1] for r in rings if r[0] == a}
        sent = [(to, wei) for source, to, wei in paid if source == a]
        want[a] = (sum(r[0] == a for r in rings), sum(w for _, w in sent), sum(w for to, w in sent if to in following))
    got = circular_payers(spark.createDataFrame(rows, TRANSFERS)).collect()
    assert {r.address: (r.ring_count, r.sent_wei, r.circular_wei) for r in got} == want and len(got) == len(want)
    assert circular_payers(spark.createDataFrame([], TRANSFERS)).count() == 0


def test_circular_payers_do_not_read_the_transfers_again(spark, tmp_path):
    """Once the pairs are known, what an address sent comes from them."""
    rows = [("a", "b", Decimal(1), 1, 0), ("b", "c", Decimal(2), 1, 0), ("c", "a", Decimal(3), 1, 0), ("a", "d", Decimal(4), 1, 0), (None, "a", Decimal(5), 1, 0)]
    spark.createDataFrame(rows, TRANSFERS).write.parquet(f"{tmp_path}/transfers")
    transfers = spark.read.schema(TRANSFERS).parquet(f"{tmp_path}/transfers")
    payers = circular_payers(transfers)
    assert sorted(map(tuple, payers.collect())) == [("a", 1, 5, 1), ("b", 1, 2, 2), ("c", 1, 3, 3)]
    assert payers.inputFiles() and not set(payers.inputFiles()) & set(transfers.inputFiles())


def test_scam_likeness(spark):
    """Made-up scams (s...) only take money in, others also pay; c is a contract."""
    draw = random.Random(3)
    rows = [("x", f"s{i}", Decimal(10**18), 21000, i) for i in range(60)] + [("x", "c", Decimal(1), 21000, 0), ("x", None, Decimal(1), 21000, 0)]
    for i in range(200):
        rows += [("x", f"p{i}", Decimal(draw.randrange(10**19)), 21000, i), (f"p{i}", "c", Decimal(draw.randrange(10**18)), 50000, i)]
    transfers = spark.createDataFrame(rows, TRANSFERS)

    def scores(listed):
        out = scam_likeness(transfers, spark.createDataFrame([("c",), ("c",)], "address string"), spark.createDataFrame([(a,) for a in listed], "address string"))
        return out, {r.address: (r.score, r.listed) for r in out.collect()}

    known = [f"s{i}" for i in range(40)]
    out, found = scores(known)
    everyone = {r[1] for r in rows} - {"c", None}
    assert set(found) == everyone and out.count() == len(everyone)
    assert min(found[f"s{i}"][0] for i in range(60)) > 0.5 > max(found[f"p{i}"][0] for i in range(200))
    assert ordered_share(out, "listed") > 0.9
    assert scores([*known, "s1", "s1", None])[1] == found
    # An address's own label has no say in its score.
    assert scores([*known, "p7"])[1]["p7"] == (found["p7"][0], True)
    assert {s for s, _ in scores([None])[1].values()} == {s for s, _ in scores(everyone)[1].values()} == {0}


def test_reported_addresses_score_higher(spark):
    scored = suspected_scam_addresses(spark, os.path.join(data_root(), "sf0.01"))
    assert ordered_share(scored, "listed") >= 0.75
    assert scored.filter("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
