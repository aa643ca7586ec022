"""Run one job from the command line.

    python -m kronika news.corpus_summary /data/news
    python -m kronika tables.most_hyped_movies /data/news --out /data/reports/hyped

The job is ``<module>.<function>`` of ``kronika.plans``. Without ``--out`` the
first rows are printed; with it the whole result is written as Parquet to
that new folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("feed", "files", "models", "news", "pages", "streams", "tables", "text")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kronika", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function of kronika.plans, e.g. news.corpus_summary")
    parser.add_argument("tables_dir", help="folder of the stored Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.partition(".")
    if module_name not in MODULES or not function_name:
        parser.error(f"job must be one of {', '.join(MODULES)} followed by .function")
    job = getattr(importlib.import_module(f"kronika.plans.{module_name}"), function_name, None)
    if not callable(job):
        parser.error(f"kronika.plans.{module_name} has no job {function_name!r}")

    spark = SparkSession.builder.appName(f"kronika {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
