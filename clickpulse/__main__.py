"""Run one clickpulse job from the command line.

    python -m clickpulse JOB DATA_DIR [--show N] [--master URL] [--checkpoint-dir DIR] [--store DIR]

DATA_DIR holds the input tables as ``<name>.parquet``.  Jobs that write
tables put them below the session's ``spark.checkpoint.dir``; on a cluster
that names a shared file system.  ``--checkpoint-dir`` is used only when the
session names none.  The brand report jobs keep their tables in ``--store``;
for ``brand_report_from_csv``, DATA_DIR is the path of the CSV files.
"""

from __future__ import annotations

import argparse

from clickpulse.plans import activity, brand_reports, event_log, live, messages, models, sales, stream_analytics
from clickpulse.session import build_session

MODULES = (brand_reports, event_log, activity, messages, live, sales, stream_analytics, models)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="clickpulse")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--store", default=None, help="folder of the stored report tables")
    args = parser.parse_args()
    spark = build_session(f"clickpulse-{args.job}", args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    job = find_job(args.job)
    result = job(spark, args.data_dir, args.store) if args.store else job(spark, args.data_dir)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
