"""Run one named query over a table folder and write its result as Parquet.

    python -m wxframe QUERY DATA_DIR OUT_DIR [--master local[8]]
    python -m wxframe --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from wxframe.plans import catalog
from wxframe.session import build_session


def named_queries() -> dict:
    """Every catalog function of ``(spark, data_dir)``; current rows are
    listed as ``current_observations``."""
    out = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out["current_observations" if name == "current_rows" else name] = fn
    return out


def main(argv=None) -> int:
    queries = named_queries()
    ap = argparse.ArgumentParser(prog="wxframe", description=__doc__.splitlines()[0])
    ap.add_argument("query", nargs="?", choices=sorted(queries))
    ap.add_argument("data_dir", nargs="?")
    ap.add_argument("out_dir", nargs="?")
    ap.add_argument("--master", default=None)
    ap.add_argument("--list", action="store_true", help="list the query names")
    args = ap.parse_args(argv)
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if not (args.data_dir and args.out_dir):
        ap.error("QUERY, DATA_DIR and OUT_DIR are needed")
    spark = build_session(args.master)
    queries[args.query](spark, args.data_dir).write.mode("overwrite").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
