"""Command line: run the next-day forecast or any report over a shop folder.

    python -m cartcast forecast --input /data/shop --output /shared/out/run-1
    python -m cartcast report training_set --input /data/shop --output /shared/out/train

``forecast`` is restartable: rerun it with the same ``--output`` to resume.
``report`` writes the named report's table as Parquet (or CSV) to ``--output``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json

from cartcast.plans import jobs
from cartcast.session import build_session
from cartcast.sources.tables import ShopTables

REPORT_MODULES = ("log_reports", "activity_reports", "feature_reports", "metric_reports",
                  "model_reports", "forecast_reports", "job_reports")


def available_reports() -> dict:
    """Every public ``(spark, folder)`` function of the report modules, by name."""
    found = {}
    for module_name in REPORT_MODULES:
        module = importlib.import_module(f"cartcast.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cartcast", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints when spark.checkpoint.dir is unset")
    sub = parser.add_subparsers(dest="command", required=True)
    fc = sub.add_parser("forecast", help="restartable next-day forecast")
    fc.add_argument("--input", required=True, help="folder with the three shop tables")
    fc.add_argument("--output", required=True, help="output folder (reuse it to resume)")
    fc.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    fc.add_argument("--single-file", action="store_true", help="write the predicted pairs as one CSV file")
    rp = sub.add_parser("report", help="write one report table")
    rp.add_argument("name", choices=sorted(available_reports()))
    rp.add_argument("--input", required=True)
    rp.add_argument("--output", required=True)
    rp.add_argument("--as-csv", action="store_true")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, checkpoint_dir=args.checkpoint_dir)
    if args.command == "forecast":
        result = jobs.run_next_day_forecast(spark, ShopTables.in_folder(args.input, args.format),
                                            args.output, args.single_file)
        print(json.dumps({"output": result.out_dir, "ran": result.ran, "skipped": result.skipped,
                          "reports": result.reports}, default=str))
    else:
        table = available_reports()[args.name](spark, args.input)
        writer = table.write.mode("overwrite")
        (writer.option("header", True).csv(args.output) if args.as_csv
         else writer.parquet(args.output))


if __name__ == "__main__":
    main()
