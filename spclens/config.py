"""Scopes, stage rules and column layouts.

What a site hard-codes in its extraction SQL (monitor names, tools, lots,
recipes, look-back windows) is an argument here. `SITE_MEASUREMENT_SCOPE` and
`SITE_ROUTE_SCOPE` hold the values of the deployment whose tables the jobs in
`spclens.plans.jobs` read.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime


@dataclass(frozen=True)
class MeasurementScope:
    """Which monitor sessions enter the measurement table.

    monitor_patterns, tool_patterns: SQL LIKE patterns (case-sensitive, `_`
    matches one character). operations: exact operation codes as text.
    The look-back is rolling: entity collection time >= as_of - lookback_days.
    """

    as_of: datetime
    monitor_patterns: tuple[str, ...]
    operations: tuple[str, ...]
    tool_patterns: tuple[str, ...]
    lookback_days: int = 30


# Substrings of chamber names that route flattening keeps (case-sensitive).
CHAMBER_SUBSTRINGS: tuple[str, ...] = (
    "ADH", "HP", "PH", "CPHG", "RGCH", "CGCH", "CPL", "WEE", "ITC", "BCT", "COT", "PCT", "DEV",
)


@dataclass(frozen=True)
class RouteScope:
    """Which chamber visits enter the route table.

    The look-back is calendar aligned: run_txn_time >= midnight of as_of minus
    lookback_days. tools are exact names; lot and recipe patterns are LIKE
    patterns applied to the raw (not yet normalised) values.
    """

    as_of: datetime
    tools: tuple[str, ...]
    lot_patterns: tuple[str, ...]
    recipe_patterns: tuple[str, ...]
    chamber_substrings: tuple[str, ...] = CHAMBER_SUBSTRINGS
    lookback_days: int = 31


# Chamber-name prefixes of each process stage, checked in this order (case-sensitive).
STAGE_PREFIXES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("adh", ("ADH", "CADH")),
    ("cot", ("COT",)),
    ("itc", ("ITC",)),
    ("bct", ("BCT",)),
    ("pct", ("PCT",)),
    ("dev", ("DEV",)),
    ("bake", ("RGCH", "CGCH", "CPHG", "CPHP", "PHP")),
    ("chill", ("CPL", "SCPL", "CLHP")),
)

# Stages whose route column holds the last visit of that stage.
SINGLE_STAGES: tuple[str, ...] = ("adh", "cot", "itc", "bct", "pct", "dev")
BAKE_SLOTS = 3
CHILL_SLOTS = 4
BAKE_COLUMNS = tuple(f"bake{i}" for i in range(1, BAKE_SLOTS + 1))
CHILL_COLUMNS = tuple(f"chill{i}" for i in range(1, CHILL_SLOTS + 1))
STAGE_COLUMNS = SINGLE_STAGES + BAKE_COLUMNS + CHILL_COLUMNS

# One route row per run key.
RUN_KEY: tuple[str, ...] = ("entity", "intro_date", "opn", "lot", "slot", "waf3", "rcp")
ROUTE_COLUMNS: tuple[str, ...] = (
    "lot", "waf3", "entity", "slot", "state", "opn", "rcp", "intro_date",
) + STAGE_COLUMNS

MEASUREMENT_COLUMNS: tuple[str, ...] = (
    "spcs_id", "monitor_set_name", "fail", "entity", "entity_data_collect_date", "lot",
    "spc_operation", "route", "lot_data_collect_date", "measurement_set_name",
    "parameter_class", "chart_id", "chart_point_seq", "chart_value", "chart_test_name",
    "chart_type", "spc_chart_category", "spc_chart_subset", "valid_flag", "std_flag",
    "centerline", "lo_control_lmt", "up_control_lmt", "measurement_id", "foup_slot",
    "raw_wafer", "raw_wafer3", "raw_value", "zone", "resist", "valid", "plot_time",
)

MEASUREMENT_SCHEMA = (
    "spcs_id bigint, monitor_set_name string, fail string, entity string, "
    "entity_data_collect_date timestamp_ntz, lot string, spc_operation string, route string, "
    "lot_data_collect_date string, measurement_set_name string, parameter_class string, "
    "chart_id bigint, chart_point_seq bigint, chart_value double, chart_test_name string, "
    "chart_type string, spc_chart_category string, spc_chart_subset string, valid_flag string, "
    "std_flag string, centerline double, lo_control_lmt double, up_control_lmt double, "
    "measurement_id bigint, foup_slot int, raw_wafer string, raw_wafer3 string, "
    "raw_value double, zone int, resist string, valid string, plot_time timestamp_ntz"
)

ROUTE_SCHEMA = (
    "lot string, waf3 string, entity string, slot int, state string, opn string, rcp string, "
    "intro_date string, adh string, cot string, itc string, bct string, pct string, "
    "dev string, bake1 string, bake2 string, bake3 string, chill1 string, chill2 string, "
    "chill3 string, chill4 string"
)

# Tag and label text in chart metadata.
RESIST_TAG = "RESIST"
SUBSET_LABEL = "PARTICLE_SIZE="


@dataclass(frozen=True)
class DashboardSettings:
    """The two dashboard toggles: validity filter and y-axis scaling."""

    only_valid: bool = True
    scale: str = "auto"  # "auto" or "upper_limit"
    pick: str = "last_row"  # "last_row" (last tool's newest row) or "latest"


@dataclass(frozen=True)
class RouteFilter:
    """One column condition on a route table: (column, op, value)."""

    column: str
    op: str
    value: object = field(default=None)


@dataclass(frozen=True)
class PageRequest:
    """What the viewer of a dashboard page chose; without `as_of` the page shows now."""

    as_of: datetime | None = None
    settings: DashboardSettings = DashboardSettings()
    conditions: tuple[RouteFilter, ...] = ()


SITE_AS_OF = datetime(2027, 1, 1, 6, 0, 0)

SITE_MEASUREMENT_SCOPE = MeasurementScope(
    as_of=SITE_AS_OF,
    monitor_patterns=("%PRT_BARE.7340.MON", "%PRT.7340.MON"),
    operations=("6120", "6145"),
    tool_patterns=("T%",),
)

SITE_ROUTE_SCOPE = RouteScope(
    as_of=SITE_AS_OF,
    tools=("TCA401", "TCA402", "TCB511", "TCB512", "TDK610", "TDK611"),
    lot_patterns=("MNT%", "BRC%"),
    recipe_patterns=("C-%", "ZC-%", "Flex/C-%", "Flex/ZC-%", "RAD%"),
)
