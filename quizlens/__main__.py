"""Run one job from the command line and write its result as Parquet.

Usage::

    python -m quizlens <module>.<job> <data_folder> <output_folder>

``<module>`` is one of the job modules (``plans.profile``, ``plans.activity``,
``plans.sequences``, ``plans.features``, ``plans.evaluation``,
``plans.ingestion``, ``plans.models``, ``streaming.feed_stream``) and
``<job>`` a function in it, for example
``python -m quizlens plans.activity.rate_by_activity_decile /data/learning /data/out/deciles``.
The output folder must not exist yet.
"""

from __future__ import annotations

import importlib
import sys

from quizlens.session import build_session

JOB_MODULES = ("plans.profile", "plans.activity", "plans.sequences", "plans.features",
               "plans.evaluation", "plans.ingestion", "plans.models", "streaming.feed_stream")


def resolve(name: str):
    module_name, _, job_name = name.rpartition(".")
    if module_name not in JOB_MODULES:
        raise SystemExit(f"unknown job module {module_name!r}; choose one of {', '.join(JOB_MODULES)}")
    job = getattr(importlib.import_module(f"quizlens.{module_name}"), job_name, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {job_name!r} in {module_name}")
    return job


def main(argv: list[str]) -> None:
    if len(argv) != 3:
        raise SystemExit(__doc__)
    job = resolve(argv[0])
    spark = build_session()
    job(spark, argv[1]).write.mode("errorifexists").parquet(argv[2])
    spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
