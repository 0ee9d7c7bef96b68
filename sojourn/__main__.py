"""Command line: run a preparation job on a folder of input tables.

    python -m sojourn prep /data/study --work-dir /shared/sojourn

On a cluster, submit this file with the package zipped on ``--py-files``.

Jobs: ``prep`` writes the five model-ready tables, ``intervals`` the two interval
tables, ``clean-audit`` the clean tables and the nest audit, ``update`` brings all
stored tables up to date with records keyed since ``--cut``, ``csv`` prepares CSV
exports into CSV tables, ``repair`` writes a corrected copy of the inputs. Each prints the row
counts it reports.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from sojourn.plans import jobs, repair
from sojourn.session import apply_recommended
from sojourn.sources.store import WORK_DIR_CONF

JOBS = {
    "prep": jobs.prep_outputs_run,
    "intervals": jobs.multinomial_prep_job,
    "clean-audit": jobs.clean_and_audit_job,
    "csv": jobs.csv_study_job,
    "repair": repair.repaired_visit_log,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sojourn", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=[*JOBS, "update"])
    parser.add_argument("data_dir", help="folder with nest_visits, site_treatments, site_climate")
    parser.add_argument("--work-dir", help="where written tables go (default: under spark.checkpoint.dir)")
    parser.add_argument("--cut", help="update: records keyed at or after this UTC time are new",
                        default="2020-01-01T00:00:00")
    args = parser.parse_args(argv)
    builder = apply_recommended(SparkSession.builder.appName(f"sojourn-{args.job}"))
    if args.work_dir:
        builder = builder.config(WORK_DIR_CONF, args.work_dir)
    spark = builder.getOrCreate()
    if args.job == "update":
        cut = datetime.fromisoformat(args.cut).replace(tzinfo=timezone.utc)
        jobs.update_job(spark, args.data_dir, cut).show(truncate=False)
    else:
        JOBS[args.job](spark, args.data_dir).show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
