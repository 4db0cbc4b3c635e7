"""Every job by name: the ``run_<name>(spark, tables_dir)`` functions of the job modules."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = [
    "loanlens.plans.decision_reports",
    "loanlens.plans.model_evaluation",
    "loanlens.plans.calibration_jobs",
    "loanlens.plans.score_monitoring",
    "loanlens.plans.book_profiles",
    "loanlens.plans.identity_jobs",
    "loanlens.plans.underwriting_jobs",
    "loanlens.plans.modelling",
    "loanlens.streaming.otp_stream",
    "loanlens.streaming.otp_bursts",
    "loanlens.streaming.score_stream",
]


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr in dir(module):
            fn = getattr(module, attr)
            if not (attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == name):
                continue
            required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if len(required) == 2:
                jobs[attr[len("run_"):]] = fn
    return dict(sorted(jobs.items()))
