"""Command line: run the batch harvest steps over a folder of captured tables.

    python -m harvestry ingest   --data DIR --out DIR
    python -m harvestry check    --data DIR [--rounds 5]
    python -m harvestry details  --data DIR --out DIR
    python -m harvestry export   --data DIR --out DIR [--single-file]
    python -m harvestry all      --data DIR --out DIR
    python -m harvestry harvest  --data DIR --out DIR [--single-file]
    python -m harvestry popups   --data DIR --out DIR [--single-file]

`harvest` is one incremental run from responses to exports, `popups` the same for the
older harvester's pop-ups: both extend the stores under `--out` by what they lack.

`--data` holds the captured tables as parquet (catalog_pages, detail_pages,
stored_details, ...). On a cluster, submit this module with spark-submit; the
session then comes from the cluster's settings, and `spark.checkpoint.dir`
must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import os
import sys

from harvestry.plans import harvest, jobs, legacy
from harvestry.session import build_session, submitted_session


def _under_spark_submit() -> bool:
    """spark-submit starts Python with its JVM already running and names the gateway in the environment."""
    return "PYSPARK_GATEWAY_PORT" in os.environ


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="harvestry", description=__doc__.split("\n\n")[0])
    parser.add_argument("step", choices=["ingest", "check", "details", "export", "all", "harvest", "popups"])
    parser.add_argument("--data", required=True, help="folder of the captured tables")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--rounds", type=int, default=5, help="reconciliation passes after the first")
    parser.add_argument("--single-file", action="store_true", help="write each export as one file")
    parser.add_argument("--max-pages", type=int, help="use only the first pages of every pass (partial run)")
    parser.add_argument("--strict", action="store_true", help="fail when any detail capture is rejected")
    args = parser.parse_args(argv)
    if args.step != "check" and not args.out:
        parser.error("--out is required for this step")

    # Under spark-submit the submission names the master; run directly, a local session is used.
    spark = submitted_session() if _under_spark_submit() else build_session()
    steps = ["ingest", "check", "details", "export"] if args.step == "all" else [args.step]
    try:
        for step in steps:
            if step == "ingest":
                jobs.ingest_list_pages(spark, args.data, args.out, args.max_pages).orderBy("catalog_id", "run_id").show(truncate=False)
                jobs.store_index(spark, args.data, args.out, args.max_pages)
            elif step == "check":
                jobs.require_complete_index(spark, args.data, args.rounds, args.max_pages).show(truncate=False)
            elif step == "details":
                jobs.extract_details(spark, args.data, args.out, args.strict).orderBy("catalog_id", "run_id").show(truncate=False)
            elif step == "harvest":
                harvest.run_harvest(spark, args.data, args.out, args.single_file).groupBy("catalog_id", "source").count().show()
            elif step == "popups":
                legacy.run_old_harvest(spark, args.data, args.out, args.single_file).groupBy("catalog_id", "status").count().show()
            else:
                jobs.export_records(spark, args.data, args.out, args.single_file).show(truncate=False)
    except (jobs.IndexIncomplete, jobs.CapturesRejected) as exc:
        print(exc, file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
