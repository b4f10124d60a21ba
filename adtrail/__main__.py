"""Run one job from the command line.

    python -m adtrail list
    python -m adtrail region_report /data/tables --out /data/reports/region --format parquet
    python -m adtrail channel_report /data/tables --show 20
    python -m adtrail write_profile_snapshot /data/tables --param store=/data/profiles --param dt=2026-12-08

Jobs are the functions of ``adtrail.plans`` that take a session and a folder of tables.  The
result is written to ``--out`` (Parquet by default, or JSON) or shown on the console.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adtrail.plans import audiences, geo, identity, ingest, profiles, reports, tagging
from adtrail.streaming import log_files

_MODULES = [reports, ingest, tagging, geo, identity, profiles, audiences, log_files]


def jobs() -> dict:
    """Every public job: a function of (spark, tables_dir, ...) defined in a plans module."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def _typed_params(job, raw: dict[str, str]) -> dict:
    """Command-line values converted to the type of each parameter's default."""
    signature = inspect.signature(job).parameters
    out = {}
    for key, value in raw.items():
        default = signature[key].default if key in signature else None
        if isinstance(default, bool):
            out[key] = value.lower() in ("1", "true", "yes")
        elif isinstance(default, int):
            out[key] = int(value)
        elif isinstance(default, tuple):
            out[key] = tuple(v for v in value.split(",") if v)
        else:
            out[key] = value
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adtrail", description="Run an ad-log job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--param", action="append", default=[], metavar="KEY=VALUE",
                        help="a further argument of the job, such as store=... or dt=...")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    from adtrail.session import build_session

    spark = build_session(f"adtrail-{args.job}")
    job = available[args.job]
    params = _typed_params(job, dict(p.split("=", 1) for p in args.param))
    result = job(spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
