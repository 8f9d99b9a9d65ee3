"""Scam follow-up, influence and balances against plain Python.  All addresses, reports and amounts are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from ledgerlens.functions.time import epoch_seconds
from ledgerlens.operators.groups import linked_groups
from ledgerlens.operators.influence import flow_influence
from ledgerlens.plans.tracing import operation_members, operation_totals, passed_on, victim_losses
from ledgerlens.plans.wealth import month_end_holders

TRANSFERS = "block_number long, from_address string, to_address string, value decimal(38,0), block_timestamp long"
REGISTRY = "entry_pos long, address string, report_id long, name string, addresses array<string>"


def registry(spark, *addresses):
    return spark.createDataFrame([(i, a, i, None, [a]) for i, a in enumerate(addresses)], REGISTRY)


def test_victims_and_prices_of_the_day(spark):
    """Days 3 and 4 have no price, day 5 has two, and the first payment comes before any price."""
    day = epoch_seconds("2018-01-01")
    ether = 10**18
    rows = [
        (1, "v", "s1", ether, day - 1), (2, "v", "s1", ether, day + 3 * 86400), (3, "v", "s2", 2 * ether, day + 4 * 86400),
        (3, "v", "s2", 2 * ether, day + 4 * 86400), (4, "v", "s2", ether, day + 99 * 86400), (5, "w", "s1", ether, day - 5),
        (6, "s1", "s2", ether, day), (7, "v", "x", ether, day), (8, "u", "s1", 0, day), (9, "v", None, ether, day),
    ]
    transfers = spark.createDataFrame([(*r[:3], Decimal(r[3]), r[4]) for r in rows], TRANSFERS)
    prices = [(0, 10.0), (1, 20.0), (2, 30.0), (5, 50.0), (5, 60.0)]
    prices = spark.createDataFrame([(dt.date(2018, 1, 1) + dt.timedelta(d), p) for d, p in prices], "price_day date, close_usd double")
    got = {r.address: r for r in victim_losses(transfers, registry(spark, "s1", "s2", "s2"), prices).collect()}
    assert set(got) == {"v", "w"}
    v = got["v"]
    assert (int(v.lost_wei), v.lost_usd, v.scam_count) == (7 * ether, 30 + 2 * 60 + 60, 2)
    assert v.first_paid == dt.datetime(2017, 12, 31, 23, 59, 59) and v.last_paid == dt.datetime(2018, 4, 10)
    assert got["w"].lost_usd == 0
    assert {r.lost_usd for r in victim_losses(transfers, registry(spark, "s1"), prices.limit(0)).collect()} == {0}


@pytest.mark.parametrize("within", [1, 10, 37])
def test_passed_on_matches_a_nested_loop(spark, within):
    """Times lie close together, so many fall on the edges of buckets and of the limit."""
    draw = random.Random(within)
    rows = [(i, draw.choice("sabcd"), draw.choice(["s", "a", "b", "c", "d", None]), draw.randrange(4), draw.randrange(200)) for i in range(300)]
    rows += rows[:30]
    want = Counter()
    moved = [r for r in rows if r[3] and r[1] != r[2]]
    proceeds = [r for r in moved if "s" in r[1:3]]
    for number, source, target, value, at in moved:
        found = [(p[4], p[3]) for p in proceeds if p[2] == source and at - within <= p[4] <= at]
        if found:
            want[number, source, target, value, at, sum(v for _, v in found), at - max(found)[0]] += 1
    transfers = spark.createDataFrame([(*r[:3], Decimal(r[3]), r[4]) for r in rows], TRANSFERS).repartition(3)
    assert Counter(map(tuple, passed_on(transfers, registry(spark, "s", "s", "zz"), within).collect())) == want


def test_operations_match_union_find(spark):
    draw, rows = random.Random(8), []
    for i in draw.sample(range(1000), 120):
        own = [draw.choice([f"a{draw.randrange(150)}", None, ""]) for _ in range(draw.randrange(3))]
        rows.append((i, f"a{draw.randrange(150)}", draw.choice([None, draw.randrange(200)]), draw.choice([None, "", " ", f" Site{draw.randrange(300)}", f"site{draw.randrange(300)} "]), own))
    root = {r[0]: r[0] for r in rows}
    keys = [{("r", r[2])} | {("s", (r[3] or "").strip().lower())} | {("a", a) for a in [r[1], *r[4]]} for r in rows]
    keys = [{k for k in some if k[1] not in (None, "")} for some in keys]
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if keys[i] & keys[j] and root[a[0]] != root[b[0]]:
                low, high = sorted((root[a[0]], root[b[0]]))
                root = {k: low if v == high else v for k, v in root.items()}
    members = operation_members(spark.createDataFrame(rows, REGISTRY).repartition(3))
    assert {r.entry_pos: r.operation_id for r in members.collect()} == root
    paid = [(1, "x", f"a{draw.randrange(200)}", Decimal(draw.randrange(100)), 0) for _ in range(300)]
    own = defaultdict(set)
    for r in rows:
        own[root[r[0]]].add(r[1])
    want = {o: (len(a), sum(int(p[3]) for p in paid if p[2] in a)) for o, a in own.items()}
    totals = operation_totals(members, spark.createDataFrame(paid, TRANSFERS)).collect()
    assert {r.operation_id: (r.address_count, int(r.received_wei)) for r in totals} == want
    assert sum(r.entry_count for r in totals) == len(rows)


def test_a_long_chain_is_one_group(spark):
    links = [(i, str(k)) for i in range(200) for k in (i, i + 1)] + [(500, None)]
    groups = {r.item: r.group for r in linked_groups(spark.createDataFrame(links, "item long, key string")).collect()}
    assert groups == {**dict.fromkeys(range(200), 0), 500: 500}


@pytest.mark.parametrize("factor", [1, 10**15])
def test_influence_matches_numpy(spark, factor):
    draw = random.Random(4)
    rows = [(draw.choice("abcdef"), draw.choice(["a", "b", "c", "x", "y", None]), draw.randrange(9)) for _ in range(60)]
    names = sorted({n for s, t, v in rows if v and t and s != t for n in (s, t)})
    paid = np.zeros((len(names), len(names)))
    for source, target, value in rows:
        if value and target and source != target:
            paid[names.index(source), names.index(target)] += value
    spent, score = paid.sum(axis=1), np.full(len(names), 1 / len(names))
    share = np.divide(paid, spent[:, None], out=np.zeros_like(paid), where=spent[:, None] > 0)
    for _ in range(20):
        score = 0.15 / len(names) + 0.85 * (score @ share + score[spent == 0].sum() / len(names))
    df = spark.createDataFrame([(s, t, Decimal(v * factor)) for s, t, v in rows], "src string, dst string, amount decimal(38,0)").repartition(3)
    got = {r.address: r.score for r in flow_influence(df).collect()}
    assert sorted(got) == names and np.allclose([got[n] for n in names], score, atol=1e-12) and abs(sum(got.values()) - 1) < 1e-9
    assert flow_influence(df.limit(0), 2).count() == 0


def test_influence_is_the_same_by_broadcast_and_by_shuffle(spark):
    rows = [(f"a{i % 7}", f"a{i * i % 11}", Decimal(i % 5)) for i in range(80)]
    df = spark.createDataFrame(rows, "src string, dst string, amount decimal(38,0)")
    near, far = ({r.address: r.score for r in flow_influence(df, 3, max_bytes=b).collect()} for b in (2**20, 0))
    assert near.keys() == far.keys() and all(abs(near[a] - far[a]) < 1e-12 for a in near) and abs(sum(far.values()) - 1) < 1e-9


@pytest.mark.parametrize("k", [1, 3])
def test_holders_in_months_without_transfers(spark, k):
    draw, rows = random.Random(k), []
    months = [(2016, 11), (2016, 12), (2017, 5), (2017, 6), (2019, 2)]
    for _ in range(80):
        at = dt.datetime(*draw.choice(months), draw.randint(1, 28), draw.randrange(24))
        rows.append((1, draw.choice("abcdef"), draw.choice(["a", "b", "c", "g", None]), Decimal(draw.randrange(50)), epoch_seconds(at)))
    want, last = [], max(r[4] for r in rows)
    year, month = 2016, 11
    while epoch_seconds(dt.datetime(year, month, 1)) <= last:
        name, (year, month) = f"{year}-{month:02}", (year + month // 12, month % 12 + 1)
        held = Counter()
        for _, source, target, value, at in rows:
            if at < epoch_seconds(dt.datetime(year, month, 1)):
                held[source] -= int(value)
                held[target] += int(value)
        best = sorted((-v, a) for a, v in held.items() if a and v > 0)[:k]
        want += [(name, a, -v) for v, a in best]
    transfers = spark.createDataFrame(rows, TRANSFERS)
    assert sorted((r.month, r.address, int(r.balance_wei)) for r in month_end_holders(transfers, k).collect()) == sorted(want)
    assert month_end_holders(transfers.limit(0)).count() == 0
