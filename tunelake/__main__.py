"""Run one job from the command line: ``python -m tunelake <job> <tables_dir> [--output PATH]``.

Without ``--output`` the first rows are shown, in the order of ``--order-by``; with it the result is
written as Parquet.  ``--sql`` asks a further query of the result, a view of that name.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tunelake.operators import preview, register_views
from tunelake.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tunelake", description="Run a tunelake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the input Parquet tables")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--order-by", nargs="+", help="columns that order the rows shown")
    parser.add_argument("--sql", help="a query over the job's result, such as 'SELECT count(*) FROM result'")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tunelake-{args.job}").getOrCreate()
    df = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.sql:
        register_views({"result": df})
        df = spark.sql(args.sql)
    if args.order_by:
        df = preview(df, args.order_by, args.rows)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
