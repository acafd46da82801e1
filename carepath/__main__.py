"""Command line: ``python -m carepath {validate,run,stream,report} ...``."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import sys

from carepath.config import AS_OF_CONF_KEY, SETTINGS_CONF_KEY, WorklistConfig, default_run_date
from carepath.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="carepath", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("validate", "run", "stream", "report"):
        p = sub.add_parser(name)
        p.add_argument("--sources", required=True, help="folder with one <table>.parquet per table; run and report also take catalog:DATABASE or a jdbc: URL")
        p.add_argument("--master", default=None, help="Spark master, default from spark-submit")
        p.add_argument("--as-of", default=None, help="run date YYYY-MM-DD (default: today)")
    sub.choices["run"].add_argument("--output", required=True)
    sub.choices["run"].add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])
    sub.choices["run"].add_argument("--stage", default="auto", choices=["auto", "persist", "checkpoint"])
    sub.choices["run"].add_argument("--columns", default="extract", choices=["extract", "worklist"])
    sub.choices["report"].add_argument("job", help="name of a job in carepath.jobs, e.g. worklist_age_bands")
    sub.choices["report"].add_argument("--output", required=True)
    sub.choices["report"].add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])
    sub.choices["stream"].add_argument("--appointments", required=True, help="folder the appointment files arrive in")
    sub.choices["stream"].add_argument("--table", required=True, help="where the current pairs are published")
    sub.choices["stream"].add_argument("--checkpoint", required=True, help="reliable folder for stream progress")
    sub.choices["stream"].add_argument("--continuous", action="store_true", help="keep running")
    for name in ("run", "stream", "report"):
        sub.choices[name].add_argument(
            "--settings", help="JSON file with fields of WorklistConfig, such as a site's exclusion lists")
    args = parser.parse_args(argv)
    settings = {}
    if getattr(args, "settings", None):
        with open(args.settings, encoding="utf-8") as f:
            settings = json.load(f)
        if unknown := set(settings) - set(WorklistConfig.__dataclass_fields__):
            parser.error(f"unknown settings: {', '.join(sorted(unknown))}")

    spark = build_session(args.master)
    as_of = dt.date.fromisoformat(args.as_of) if args.as_of else default_run_date()
    spark.conf.set(AS_OF_CONF_KEY, as_of.isoformat())
    cfg = WorklistConfig.from_session(spark, **{"as_of": as_of, **settings})

    if args.command == "validate":
        from carepath.sources.validate import validate_sources

        result = validate_sources(spark, args.sources)
        result.show(truncate=False)
        return 0 if all(r.ok for r in result.select("ok").collect()) else 1
    if args.command == "report":
        from carepath.jobs import named_jobs
        from carepath.sources.sinks import write_extract

        jobs = named_jobs()
        if args.job not in jobs:
            parser.error(f"unknown job {args.job!r}; choose from {', '.join(sorted(jobs))}")
        before = spark.conf.get(SETTINGS_CONF_KEY, None)
        if settings:
            spark.conf.set(SETTINGS_CONF_KEY, json.dumps(settings))
        try:
            write_extract(jobs[args.job](spark, args.sources), args.output, fmt=args.format, order=None)
        finally:
            if settings:
                spark.conf.unset(SETTINGS_CONF_KEY) if before is None else spark.conf.set(SETTINGS_CONF_KEY, before)
        return 0
    if args.command == "run":
        from carepath.jobs.worklist import run_worklist

        run_worklist(
            spark, args.sources, args.output, cfg, stage_mode=args.stage, fmt=args.format,
            columns=args.columns,
        )
        return 0
    from carepath.streaming.pairs import start_pair_stream

    stream = start_pair_stream(
        spark, args.sources, args.appointments, args.table, args.checkpoint, cfg,
        available_now=not args.continuous,
    )
    stream.wait()
    return 0


if __name__ == "__main__":
    sys.exit(main())
