"""Run one job and write its result: ``python -m tessera <module>:<job> <data_dir> <out_dir> [--format F]``.

``<module>`` is relative to the package, e.g. ``plans.accounts:account_rolling_average``;
the job is any function of (spark, data_dir) returning a DataFrame.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m tessera", description=__doc__)
    ap.add_argument("job", help="module:function, e.g. plans.accounts:account_rolling_average")
    ap.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    ap.add_argument("out_dir", help="where the result is written (replaced)")
    ap.add_argument("--format", default="parquet", help="parquet (default), json, csv or orc")
    ap.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = ap.parse_args(argv)
    module_name, func_name = args.job.split(":", 1)
    fn = getattr(importlib.import_module(f"tessera.{module_name}"), func_name)
    spark = build_session(args.master, app_name=f"tessera {func_name}")
    fn(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.out_dir)


if __name__ == "__main__":
    main()
