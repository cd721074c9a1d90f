"""Run one job from the command line.

    python -m cobbler JOB RAW_FOLDER [--out PATH] [--show N] [--master URL]

JOB is the name of any job function in ``cobbler.jobs`` (for example
``audit_model``, ``validate_order_lines``, ``load_all_quarantine`` or
``monthly_revenue_by_currency``). The result is written as Parquet to ``--out``,
or its first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from cobbler.jobs import loading, reports, rules, store

MODULES = (rules, loading, reports, store)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cobbler", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("raw_folder")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    from cobbler.session import get_session

    job = find_job(args.job)
    spark = get_session(args.master, app=f"cobbler-{args.job}", **{"spark.ui.enabled": "false"})
    result = job(spark, args.raw_folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
