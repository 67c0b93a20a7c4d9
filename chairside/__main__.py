"""Run one job from the command line.

    python -m chairside revenue_by_payment_model /data/clinic
    python -m chairside untreated_diagnoses /data/clinic --out /data/reports/untreated

The job reads the clinic tables stored as ``{path}/{table}.parquet``. Without
``--out`` the first rows are printed; with it the whole result is written as
Parquet to that (new) folder.
"""

from __future__ import annotations

import argparse

from chairside.plans import billing_runs, clinic_release, publish, reports, research
from chairside.session import spark_session
from chairside.streaming import billing_stream, payment_stream

JOB_MODULES = (reports, research, publish, clinic_release, billing_runs, billing_stream, payment_stream)


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="chairside", description="Run one clinic job.")
    parser.add_argument("job", help="job name, e.g. revenue_by_payment_model")
    parser.add_argument("path", help="folder holding {table}.parquet for the nine clinic tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = spark_session(f"chairside-{args.job}")
    result = job(spark, args.path)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
