"""The monthly report follows its folder.  All transfers are made up."""

from __future__ import annotations

import os
from decimal import Decimal

from ledgerlens.functions.time import epoch_seconds
from ledgerlens.plans import refresh
from ledgerlens.plans.refresh import EXPORT, monthly_report, refresh_monthly_report
from ledgerlens.session import fresh_dir


def test_only_new_and_changed_exports_are_read(spark, monkeypatch):
    folder, saved = fresh_dir(spark, "test exports"), fresh_dir(spark, "test report")

    def export(name, *rows):
        rows = [(1, "a", to, Decimal(wei), 21000, 1, epoch_seconds(day)) for to, wei, day in rows]
        spark.createDataFrame(rows, EXPORT).write.mode("overwrite").option("header", True).csv(f"{folder}/{name}")

    def report():
        return [tuple(map(str, r)) for r in monthly_report(spark, saved).orderBy("month").collect()]

    export("one", ("b", 5, "2018-01-01"), ("b", 5, "2018-01-01"), (None, 1, "2018-01-31"))
    export("two", ("b", 10**25, "2018-02-01"), ("c", 0, "2018-02-02"))
    assert refresh_monthly_report(spark, folder, saved) == ["one", "two"]
    first = [("2018-01", "3", "11", "1", "1"), ("2018-02", "2", str(10**25), "2", "1")]
    assert report() == first
    assert refresh_monthly_report(spark, folder, saved) == [] and report() == first
    export("one", ("b", 5, "2018-01-01"), ("d", 7, "2018-01-02"))
    export("three", ("b", 1, "2018-03-01"))
    assert refresh_monthly_report(spark, folder, saved) == ["one", "three"]
    assert report() == [("2018-01", "2", "12", "2", "2"), first[1], ("2018-03", "1", "1", "1", "1")]
    os.rename(f"{folder}/two", f"{folder}/_two")  # as good as gone, as Spark passes over such names
    reads, taken_in = [], refresh._taken_in
    monkeypatch.setattr(refresh, "_taken_in", lambda *args: reads.append(args) or taken_in(*args))
    assert refresh_monthly_report(spark, folder, saved) == [] and len(reads) == 1
    assert report() == [("2018-01", "2", "12", "2", "2"), ("2018-03", "1", "1", "1", "1")]


def test_exports_are_named_by_their_folder(spark):
    """No pattern is matched for each transfer: on long paths that takes longer than parsing its line."""
    folder, saved = fresh_dir(spark, "test exports"), fresh_dir(spark, "test report")
    names = ["a", "deep/er/b", "month=2018-01", "with.csv"]
    for name in names:
        spark.createDataFrame([(1, "a", "b", Decimal(1), 21000, 1, 0)], EXPORT).write.option("header", True).csv(f"{folder}/{name}")
    assert refresh_monthly_report(spark, folder, saved) == ["a", "b", "month=2018-01", "with.csv"]
    assert [r.tx_count for r in monthly_report(spark, saved).collect()] == [4]
    assert "regexp" not in str(refresh._export_name())
