"""Command line: run one job over a folder of input tables and write its result as Parquet.

    python -m kindred recommend /data/tables --out /data/out/recommend
    python -m kindred --list

Spark settings come from the usual places (spark-submit, spark-defaults.conf);
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from kindred.plans import corpus, crawl, crawl_run, explore, fetch, recommend, text, weights
from kindred.session import get_session

MODULES = [recommend, explore, fetch, crawl, crawl_run, corpus, text, weights]


def jobs() -> dict:
    """Every public function of the plan modules that takes (spark, data_dir, ...)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m kindred", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="folder for the result (Parquet); without it the result is shown")
    parser.add_argument("--files", help="folder for the files that the job itself writes (JSON Lines, CSV, URL lists)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    job, options = available[args.job], {}
    if args.files:
        if "out_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no files of its own")
        options["out_dir"] = args.files
    spark = get_session(app_name=f"kindred-{args.job}")
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(20, truncate=80)


if __name__ == "__main__":
    main()
