"""Run one job over a folder of source tables from the command line.

    python -m kirana <job> <tables_dir> [--master local[8]] [--show 20] [--output DIR]

``<job>`` is any job of ``kirana.plans`` (for example ``customer_revenue`` or
``stream_customer_revenue``); ``--output`` writes the result as Parquet to a
new folder, otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kirana.plans import batch, corrections, events, handover, serde, streams, timeseries
from kirana.session import build_session

MODULES = (batch, timeseries, handover, events, corrections, streams, serde)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)[:2]
            if params == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    known = jobs()
    parser = argparse.ArgumentParser(prog="kirana", description="Run a kirana job over a table folder.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", default=None, help="new folder to write the result to as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"kirana-{args.job}")
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
