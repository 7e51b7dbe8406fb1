"""Run one batch job over a folder of tables and store its result as Parquet.

    python -m weatherlens JOB TABLE_FOLDER OUTPUT_FOLDER [--master URL] [--list]

The output folder must not exist yet; the job's result is written there.
"""

from __future__ import annotations

import argparse
import inspect

from weatherlens.plans import analysis, reports


def batch_jobs() -> dict:
    jobs = {}
    for module in (reports, analysis):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = batch_jobs()
    parser = argparse.ArgumentParser(prog="python -m weatherlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.tables and args.output):
        parser.error("JOB needs TABLE_FOLDER and OUTPUT_FOLDER")
    from weatherlens.session import build_session

    spark = build_session(args.master)
    jobs[args.job](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
