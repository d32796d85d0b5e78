"""Run one job from the command line and store its result.

    spark-submit loanlens/__main__.py <job> --landing <folder> --out <path>
    python -m loanlens <job> --landing <folder> --show 20

``--out`` writes the job's result (Parquet by default) to a path that must
not exist yet; ``--show`` prints the first rows instead. ``--list`` names
the jobs. Jobs that take them also accept ``--root`` (where they store and
continue), ``--as-of`` (a UTC time), ``--layer``, ``--checks`` (names separated by
commas), ``--rejected`` and ``--cutoff``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from loanlens import jobs
from loanlens.session import RECOMMENDED_CONF


def available_jobs() -> dict[str, object]:
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "landing"] and name not in ("relations", "assessed"):
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--landing", help="folder holding <table>.parquet landing tables")
    parser.add_argument("--root", help="folder where the job stores its tables and continues from")
    parser.add_argument("--as-of", dest="as_of", help="UTC time to judge ages by; now by default")
    parser.add_argument("--layer", choices=("staging", "intermediate", "marts"))
    parser.add_argument("--checks", type=lambda text: tuple(text.split(",")), help="quality checks to run")
    parser.add_argument("--rejected", help="folder for rows that break the quality rules")
    parser.add_argument("--cutoff", help="UTC time that parts earlier loads from new ones")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    catalogue = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(catalogue.items()):
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in catalogue or not args.landing:
        parser.error("give a known job and --landing")
    accepted = inspect.signature(catalogue[args.job]).parameters
    options = {name: value for name in ("root", "as_of", "layer", "checks", "rejected", "cutoff")
               if (value := getattr(args, name)) is not None}
    if unknown := set(options) - set(accepted):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    builder = SparkSession.builder.appName(f"loanlens-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = catalogue[args.job](spark, args.landing, **options)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
