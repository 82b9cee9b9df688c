"""Run one job from the command line and write its result.

    python -m chemtidy publication_curation /data/exports /data/curated/document
    python -m chemtidy molecule_curation /data/exports /tmp/out --format csv
    python -m chemtidy release /data/csv /data/curated

``release`` curates all tables from delimited exports, one file or folder for each, and
prints how well their columns are filled. Any other job name is a query function of ``chemtidy.plans`` (``--list`` prints
them). The session is built with ``chemtidy.session`` defaults on top of the
usual Spark configuration; the output is replaced.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import activities, assays, dataset, exports, history, molecules, potency, publications, release, targets, worklists, works

MODULES = (activities, history, potency, publications, works, worklists, molecules, assays, targets, dataset, exports)


def jobs() -> dict:
    """Every query function ``(spark, root) -> DataFrame`` of the plans, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and \
                    list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="chemtidy", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="output path (replaced)")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.root and args.out):
        parser.error("job, root and out are required")
    if args.job != "release" and args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    if spark is None:
        from .session import build_session
        spark = build_session(app_name=f"chemtidy-{args.job}")
    if args.job == "release":
        report = release.curate_exports(spark, args.root, args.out)
        for row in report.orderBy("table_name", "position").collect():
            print(*row, sep="\t")
        return 0
    df = available[args.job](spark, args.root)
    if args.format == "csv":
        from .sources.delimited import write_delimited
        write_delimited(df, args.out)
    else:
        df.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
