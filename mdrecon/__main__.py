"""Run one job from the command line.

    python -m mdrecon JOB DATA_DIR [--show N] [--out PATH] [--format parquet|json|csv]
    python -m mdrecon --list

``DATA_DIR`` holds one Parquet dataset per table (``mara.parquet``, ``src_mara.parquet``, ...).
Without ``--out`` the first rows are printed; with it the whole result is written there
(replacing an earlier result).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mdrecon.plans import causes, custom_suite, customers, cutover, estimates, extracts, full_diff
from mdrecon.plans import history, profiling, reconciliation, report, suggestions, suite, trends
from mdrecon.plans import structure, weights
from mdrecon.session import build_session
from mdrecon.streaming import jobs as streaming
from mdrecon.streaming import watch

MODULES = (suite, reconciliation, profiling, extracts, estimates, customers, weights, report,
           cutover, custom_suite, suggestions, trends, full_diff, causes, history, structure,
           streaming, watch)


def available_jobs() -> dict:
    """Every public ``job(spark, data_dir)`` of the plan and streaming modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="mdrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR (see --list)")
    spark = build_session(args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
