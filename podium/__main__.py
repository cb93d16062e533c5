"""Command line: run one job over a source folder.

    python -m podium list
    python -m podium medal_table /data/games/raw --year 1996 --medal G --show 20
    spark-submit --py-files podium.zip podium/__main__.py publish_tables /data/raw --out /data/pub
    python -m podium gender_breakdown /data/games/raw --write /data/reports/gender
    python -m podium medal_table /data/games/raw --explain

``--write`` saves the job's result as Parquet (replacing earlier output);
otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from podium import jobs
from podium.session import build_session, scale_settings, source_bytes


def available_jobs() -> dict[str, object]:
    """Public job functions of :mod:`podium.jobs` (those taking spark and source_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="podium", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder of source tables")
    parser.add_argument("--year", type=int)
    parser.add_argument("--medal", choices=["G", "S", "B", "Any"])
    parser.add_argument("--noc")
    parser.add_argument("--k", type=int)
    parser.add_argument("--out", dest="out_dir", help="output folder of writing jobs")
    parser.add_argument("--write", help="save the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan instead of running the job")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in registry or not args.source_dir:
        parser.error("give a job name (see 'list') and a source folder")
    fn = registry[args.job]
    accepted = inspect.signature(fn).parameters
    options = {k: v for k, v in vars(args).items()
               if k in accepted and k not in ("spark", "source_dir") and v is not None}

    spark = build_session(f"podium-{args.job}")
    for key, value in scale_settings(source_bytes(spark, args.source_dir)).items():
        spark.conf.set(key, value)
    result = fn(spark, args.source_dir, **options)
    if args.explain:
        result.explain("formatted")
    elif args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
