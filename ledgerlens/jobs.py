"""Every job of the package by name, found from the job modules.

A job is a public function of ``(spark, tables_dir)``, possibly followed by
keyword parameters with defaults (an event date, a window width, N, a
cutoff), defined in one of the job modules; the name is the function's name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.plans import activity, exports, fork, gains, gas, prices, rankings, raw, scams, screening, tracing, validation, wealth
from ledgerlens.streaming import jobs as streaming

JOB_MODULES = (activity, rankings, wealth, fork, gains, scams, screening, tracing, gas, prices, validation, raw, exports, streaming)

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job by name, sorted."""
    found: dict[str, Job] = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def job_parameters(job: Job) -> dict[str, object]:
    """A job's keyword parameters and their defaults."""
    return {p.name: p.default for p in list(inspect.signature(job).parameters.values())[2:]}
