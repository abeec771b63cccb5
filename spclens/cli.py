"""Run one job over a source folder and publish its result in place of its earlier output.

    python -m spclens.cli measurement_table --source /data/spc --out /out/measurement_table
    python -m spclens.cli route_table --source /data/spc --out /out/route_table --format csv
    python -m spclens.cli spc_dashboard_refresh --source /data/spc --out /out/dashboard

The job names are the functions of `spclens.plans.jobs`. Jobs that publish
their own outputs (the dashboard refresh, the source audit's quarantine) write
them under `--out` and print their small report instead. Sources are read with
their declared schemas, so a missing or mistyped source stops the run before
anything is written; the output replaces the earlier one only once it is complete.

Look-back windows end at `--as-of`, by default now in the time zone `--zone` of the tables.
The dashboard's choices are options too:

    python -m spclens.cli chart_points ... --all-rows --scale upper_limit
    python -m spclens.cli route_table_filter ... --where entity=TCA401 --where "slot>=5"
    python -m spclens.cli dashboard_on_request ... --all-rows --where "bake3 is_null"
"""

from __future__ import annotations

import argparse
import inspect
import re
import sys
from dataclasses import replace
from datetime import datetime
from zoneinfo import ZoneInfo

from spclens.config import ROUTE_COLUMNS, DashboardSettings, PageRequest, RouteFilter
from spclens.operators.charts import COMPARISONS
from spclens.operators.panels import SCALES
from spclens.plans import jobs
from spclens.session import build_session
from spclens.sources.write import export_table


def job_names() -> list[str]:
    return sorted(
        name for name, value in vars(jobs).items()
        if callable(value) and not name.startswith("_") and value.__module__ == jobs.__name__
    )


_CONDITION = re.compile(r"\s*(\w+)\s*(is_null|not_null|contains|startswith|[<>!]?=|[<>])\s*(.*)")


def route_condition(text: str) -> RouteFilter:
    """A condition such as `slot>=5`, `chill1 contains CPL` or `bake3 is_null`."""
    match = _CONDITION.fullmatch(text)
    if not match or match.group(1) not in ROUTE_COLUMNS or match.group(2) not in COMPARISONS:
        raise argparse.ArgumentTypeError(f"not a route condition: {text!r}")
    column, op, value = match.groups()
    return RouteFilter(column, op, int(value) if column == "slot" and value else value or None)


def main(argv: list[str] | None = None) -> str:
    parser = argparse.ArgumentParser(prog="spclens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("--source", required=True, help="folder holding the source tables")
    parser.add_argument("--out", required=True, help="table folder to publish into")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", default=None, help="Spark master; default from the cluster")
    parser.add_argument("--as-of", type=datetime.fromisoformat, default=None,
                        help="end of the look-back windows, as 2027-01-01T06:00; default now")
    parser.add_argument("--zone", type=ZoneInfo, default=None,
                        help="time zone of the tables, for now; default this machine's")
    parser.add_argument("--all-rows", action="store_true", help="show invalid rows too")
    parser.add_argument("--scale", choices=SCALES, default="auto", help="y range of the panels")
    parser.add_argument("--where", type=route_condition, action="append", default=[],
                        help="condition on a route column; may be repeated")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    job = getattr(jobs, args.job)
    parameters = inspect.signature(job).parameters
    as_of = args.as_of or datetime.now(args.zone).replace(tzinfo=None)
    settings = DashboardSettings(only_valid=not args.all_rows, scale=args.scale)
    conditions = tuple(args.where)
    choices = {
        "settings": settings, "conditions": conditions,
        "request": PageRequest(as_of, settings, conditions),
    }
    options = {name: value for name, value in choices.items() if name in parameters}
    options |= {
        name: replace(parameters[name].default, as_of=as_of)
        for name in ("scope", "route_scope") if name in parameters
    }
    if args.as_of and not {"scope", "route_scope"} & options.keys():
        parser.error(f"{args.job} has no look-back window to set")
    if settings != DashboardSettings() and not {"settings", "request"} & options.keys():
        parser.error(f"{args.job} has no display settings")
    if conditions and not {"conditions", "request"} & options.keys():
        parser.error(f"{args.job} has no route conditions")
    if "output_root" in parameters:
        job(spark, args.source, output_root=args.out, **options).show(truncate=False)
        return args.out
    path = export_table(job(spark, args.source, **options), args.out, args.format)
    print(path)
    return path


if __name__ == "__main__":
    main(sys.argv[1:])
