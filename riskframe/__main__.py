"""Command line: ``python -m riskframe <command> ...`` (or the same through spark-submit).

Commands:

* ``build-training-table RAW_CSV OUT_DIR`` — raw transaction CSV to the
  training table (Parquet and headed CSV export).
* ``train TRAINING_CSV OUT_DIR`` — fit, evaluate, record and select the two
  classifiers; prints the result table.
* ``score TABLES_DIR OUT_DIR`` — validate and score ``score_requests`` with
  the selected model of ``TABLES_DIR``.
* ``profile TABLES_DIR`` — print the profile of the ``transactions`` table.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskframe")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build-training-table")
    b.add_argument("raw_csv")
    b.add_argument("out_dir")
    t = sub.add_parser("train")
    t.add_argument("training_csv")
    t.add_argument("out_dir")
    s = sub.add_parser("score")
    s.add_argument("tables_dir")
    s.add_argument("out_dir")
    p = sub.add_parser("profile")
    p.add_argument("tables_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"riskframe-{args.command}").getOrCreate()
    if args.command == "build-training-table":
        from riskframe.plans.csv_jobs import build_training_table_csv

        table = build_training_table_csv(spark, args.raw_csv, args.out_dir)
        print(f"{table.count()} customers written to {args.out_dir}")
    elif args.command == "train":
        from riskframe.plans.csv_jobs import train_and_select_csv

        train_and_select_csv(spark, args.training_csv, args.out_dir).show(truncate=False)
    elif args.command == "score":
        from riskframe.plans.scoring import score_batch

        scored = score_batch(spark, args.tables_dir, args.out_dir)
        print(f"{scored.count()} requests scored into {args.out_dir}")
    else:
        from riskframe.plans.profiling import profile_report

        profile_report(spark, args.tables_dir).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
