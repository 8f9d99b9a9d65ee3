"""The command line lists every job and runs one into a folder."""

import os

from ledgerlens.__main__ import main
from ledgerlens.jobs import all_jobs


def test_every_job_is_found():
    jobs = all_jobs()
    assert len(jobs) >= 78
    assert "top_contracts_by_received_value" in jobs and "streaming_daily_activity" in jobs


def test_run_writes_the_result(spark, sf001, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "fork_window_count" in capsys.readouterr().out
    out = str(tmp_path / "count")
    assert main(["run", "fork_window_count", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).first().tx_count > 0
    assert os.path.isdir(out)


def test_run_passes_job_parameters(spark, sf001, tmp_path):
    import pytest

    from ledgerlens.plans import fork
    from ledgerlens.sources import tables

    out = str(tmp_path / "week")
    assert main(["run", "fork_window_count", sf001, "--param", "event=2018-06-01", "--param", "weeks=1", "--output", out]) == 0
    expected = fork.window_count(fork.fork_window(tables.transactions(spark, sf001), "2018-06-01", 1)).first().tx_count
    assert spark.read.parquet(out).first().tx_count == expected
    with pytest.raises(SystemExit):
        main(["run", "fork_window_count", sf001, "--param", "nope=1"])
