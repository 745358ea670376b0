"""Command line: ``python -m carteira JOB DATA_DIR [--out FOLDER] [--show N]``.

Runs one read job (``carteira.plans.jobs``), write job (``carteira.plans.batch``)
or stream (``carteira.streaming.sales``, names starting with ``stream_``) with its
standard settings. ``--out`` names the folder for what a job writes: its own files
and, for a stream, how far it has come, so the next run handles only new input. The
result of a read job is written there as Parquet. Without it the first rows are shown.
Change jobs that apply a batch of requests take that batch as a DataFrame and are
run from Python.
"""

from __future__ import annotations

import argparse
import inspect

from carteira.plans import batch, jobs
from carteira.session import build_session
from carteira.streaming import sales as streams


def find_job(name: str):
    if name.startswith("stream_"):
        return getattr(streams, f"run_{name}")
    for module in (jobs, batch):
        job = getattr(module, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def job_names() -> list[tuple[str, str]]:
    """(name, first docstring line) of every job the command line can run."""
    found = {}
    for module, prefix in ((jobs, ""), (batch, ""), (streams, "run_")):
        for name in dir(module):
            job = getattr(module, name)
            if (callable(job) and name.startswith(prefix) and not name.startswith("_")
                    and getattr(job, "__module__", "") == module.__name__ and job.__doc__
                    and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]):
                found[name[len(prefix):]] = job.__doc__.strip().splitlines()[0]
    return sorted(found.items())


def main() -> None:
    parser = argparse.ArgumentParser(prog="carteira", description=__doc__)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--out", help="folder for the files of the job")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args()
    if args.list or not args.job:
        for name, doc in job_names():
            print(f"{name:32} {doc}")
        return
    if not args.data_dir:
        parser.error("DATA_DIR is required")
    spark = build_session(args.master)
    job = find_job(args.job)
    writes = "out_dir" in inspect.signature(job).parameters
    result = job(spark, args.data_dir, **({"out_dir": args.out} if args.out and writes else {}))
    if args.out and not writes:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
