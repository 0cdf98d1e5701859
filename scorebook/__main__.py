"""Run one job from the command line.

    python -m scorebook JOB DATA_DIR [--master local[8]] [--out FOLDER] [--show N]

JOB is the name of a job function in ``scorebook.plans`` (for example
``division_standings_run`` or ``feed_latest_state``); DATA_DIR holds the
stored tables. The job's result is written as Parquet under ``--out`` when
given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from scorebook.session import OUTPUT_DIR_CONF, build_session

JOB_MODULES = ["rosters", "standings", "pages", "feed", "streams", "archive", "ratings", "runs"]


def find_job(name: str):
    for module_name in JOB_MODULES:
        module = importlib.import_module(f"scorebook.plans.{module_name}")
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorebook", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--out", default=None, help="write the result here as Parquet")
    parser.add_argument("--output-dir", default=None, help="folder for maintained tables")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    extra = {OUTPUT_DIR_CONF: args.output_dir} if args.output_dir else {}
    spark = build_session(args.master, extra=extra)
    result = find_job(args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
