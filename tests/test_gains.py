"""Dollar gains around the fork against exact fractions and a queue of purchases.  All transfers are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.time import epoch_seconds
from ledgerlens.functions.usd import sum_usd
from ledgerlens.plans.gains import realized_gains, trading_gains

EVENT = epoch_seconds("2019-02-28")
PRICES = "price_day date, close_usd double"


def cents(amount: Fraction) -> Decimal:
    sign, amount = (-1 if amount < 0 else 1), abs(amount) * 100
    return Decimal(sign * int(amount + Fraction(1, 2))).scaleb(-2)


def ledger(seed: int):
    draw, rows = random.Random(seed), []
    for _ in range(400):
        at = EVENT + draw.choice([0, 1, -1, draw.randrange(-15, 15) * 86400, draw.randrange(-14 * 86400, 14 * 86400), draw.randrange(-3, 3) * 3600])
        rows.append((draw.choice("abcde"), draw.choice(["a", "b", "c", "d", "f", None]), Decimal(draw.choice([0, 1, 10**18, draw.randrange(10**25)])), at))
    rows += rows[:20]
    days = [dt.date(2019, 2, 1) + dt.timedelta(d) for d in range(40) if d % 7 != 3]
    prices = [(d, draw.choice([draw.uniform(90, 180), 100.0000005])) for d in [*days, days[5]]]
    kept = [r for r in rows if r[2] > 0 and 0 < abs(r[3] - EVENT) < 14 * 86400]
    return rows, prices, kept


def price_on(prices, at: int) -> Fraction:
    day = (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=at)).date()
    known = max((d for d, _ in prices if d <= day))
    highest = max(p for d, p in prices if d == known)
    return Fraction(Decimal(repr(highest)).quantize(Decimal("0.000001"), ROUND_HALF_UP))


@pytest.fixture(params=[1, 2])
def case(request, spark):
    rows, prices, kept = ledger(request.param)
    frame = spark.createDataFrame(rows, "from_address string, to_address string, value decimal(38,0), block_timestamp long")
    return frame.repartition(3), spark.createDataFrame(prices, PRICES), prices, kept


def test_trading_gains_are_exact(case):
    transfers, frame, prices, kept = case
    last = price_on(prices, EVENT + 14 * 86400 - 1)
    bought, sold, held = defaultdict(Fraction), defaultdict(Fraction), defaultdict(Fraction)
    for source, target, value, at in kept:
        ether = Fraction(value) / 10**18
        for who, side, sign in ((target, bought, 1), (source, sold, -1)):
            if who:
                side[who] += ether * price_on(prices, at)
                held[who] += sign * ether
    want = {a: (cents(bought[a]), cents(sold[a]), cents(sold[a] - bought[a] + held[a] * last)) for a in held}
    assert {r.address: tuple(r)[1:] for r in trading_gains(transfers, frame).collect()} == want


def test_constant_price_gains_nothing(case, spark):
    constant = spark.createDataFrame([(dt.date(2019, 1, 1), 123.456789)], PRICES)
    assert {r.gain_usd for r in trading_gains(case[0], constant).collect()} == {Decimal("0.00")}
    assert {r.gain_usd for r in realized_gains(case[0], constant).collect()} == {Decimal("0.00")}


def test_realized_gains_match_a_queue(case):
    transfers, frame, prices, kept = case
    events = defaultdict(list)
    for source, target, value, at in kept:
        if source != target:
            events[source].append((at, 1, int(value)))
            if target:
                events[target].append((at, 0, int(value)))
    want = {}
    for address, trades in events.items():
        queue, matched, unmatched, gain = deque(), 0, 0, Fraction(0)
        for at, selling, wei in sorted(trades):
            if not selling:
                queue.append([wei, price_on(prices, at)])
            while selling and wei and queue:
                part = min(wei, queue[0][0])
                gain += Fraction(part, 10**18) * (price_on(prices, at) - queue[0][1])
                matched, wei, queue[0][0] = matched + part, wei - part, queue[0][0] - part
                if not queue[0][0]:
                    queue.popleft()
            unmatched += wei if selling else 0
        want[address] = (matched, unmatched, sum(w for w, _ in queue), cents(gain))
    assert {r.address: tuple(r)[1:] for r in realized_gains(transfers, frame).collect()} == want


@pytest.mark.parametrize("wei,price,usd", [
    ([5 * 10**15], 1_000_000, "0.01"), ([5 * 10**15 - 1], 1_000_000, "0.00"), ([-5 * 10**15], 1_000_000, "-0.01"),
    ([-5 * 10**15 + 1], 1_000_000, "0.00"), ([10**27, -(10**27), -1], 999_999_999, "0.00"), ([10**27] * 3, 1_400_000_001, "4200000003000.00"),
    ([10**19, -5 * 10**15 - 10**19], 1_000_000, "-0.01"), ([], 1, "0.00"),
])
def test_rounding_to_cents(spark, wei, price, usd):
    df = spark.createDataFrame([(Decimal(w),) for w in wei], "wei decimal(38,0)")
    assert df.agg(sum_usd(F.col("wei"), F.lit(price))).first()[0] == Decimal(usd)
