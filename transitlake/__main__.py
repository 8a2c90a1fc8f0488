"""Run one job from the command line and write its result as Parquet.

    python -m transitlake live_report.live_trips /data/tables /data/out/live_trips
    python -m transitlake detector.delay_anomalies /data/tables /data/out/scores --master local[8]

The job is ``transitlake.plans.<module>.<name>_job`` (or
``transitlake.streaming.<module>.<name>_job`` for the run-to-end form of a
continuous job).
"""

from __future__ import annotations

import argparse
import importlib

from .session import build_session


def _resolve(spec: str):
    module, _, name = spec.partition(".")
    for package in ("transitlake.plans", "transitlake.streaming"):
        try:
            mod = importlib.import_module(f"{package}.{module}")
        except ModuleNotFoundError:
            continue
        job = getattr(mod, f"{name}_job", None)
        if job is not None:
            return job
    raise SystemExit(f"no job named {spec!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="transitlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.name, e.g. live_report.live_trips")
    parser.add_argument("tables", help="folder holding <table>.parquet datasets")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    _resolve(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
