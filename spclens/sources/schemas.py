"""Declared schemas of the twelve source tables.

Reads always use these schemas, so a source whose columns or types drift fails
loudly instead of flowing wrong types into the joins.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType()

SPC_SESSION = _schema(
    ("spcs_id", L), ("data_collection_time", T), ("monitor_set_name", S),
    ("violation_flag", S), ("load_time", T),
)
SPC_ENTITY = _schema(("spcs_id", L), ("entity", S), ("data_collection_time", T))
SPC_LOT = _schema(
    ("spcs_id", L), ("lot", S), ("operation", S), ("route", S), ("data_collection_time", T),
)
SPC_MEASUREMENT_SET = _schema(
    ("spcs_id", L), ("measurement_set_name", S), ("parameter_class", S),
)
SPC_CHART_POINT = _schema(
    ("spcs_id", L), ("measurement_set_name", S), ("chart_id", L), ("chart_point_seq", L),
    ("limit_id", L), ("value", D), ("test_name", S), ("spc_chart_category", S),
    ("spc_chart_subset", S), ("valid_flag", S), ("standard_flag", S), ("chart_type", S),
)
SPC_POINT_MEASUREMENT = _schema(
    ("spcs_id", L), ("measurement_set_name", S), ("chart_id", L), ("chart_point_seq", L),
    ("measurement_id", L),
)
SPC_CHART_LIMIT = _schema(
    ("chart_id", L), ("limit_id", L), ("centerline", D), ("lo_control_lmt", D),
    ("up_control_lmt", D),
)
SPC_MEASUREMENT = _schema(
    ("measurement_id", L), ("spcs_id", L), ("measurement_set_name", S), ("foup_slot", I),
    ("wafer", S), ("value", D), ("wafer3", S),
)
LOT_RUN = _schema(
    ("runkey", L), ("lot", S), ("entity", S), ("operation", I), ("lot_recipe_id", L),
    ("introduce_txn_time", T), ("run_txn_time", T),
)
CHAMBER_VISIT = _schema(
    ("runkey", L), ("wafer", S), ("waf3", S), ("slot", I), ("chamber", S), ("state", S),
    ("start_time", T), ("end_time", T), ("load_time", T),
)
RECIPE = _schema(("recipe_id", L), ("recipe", S))
CHART_CONFIG = _schema(
    ("chart_test_name", S), ("recipes", ArrayType(S)), ("hidden_columns", ArrayType(S)),
)

SCHEMAS: dict[str, StructType] = {
    "spc_session": SPC_SESSION,
    "spc_entity": SPC_ENTITY,
    "spc_lot": SPC_LOT,
    "spc_measurement_set": SPC_MEASUREMENT_SET,
    "spc_chart_point": SPC_CHART_POINT,
    "spc_point_measurement": SPC_POINT_MEASUREMENT,
    "spc_chart_limit": SPC_CHART_LIMIT,
    "spc_measurement": SPC_MEASUREMENT,
    "lot_run": LOT_RUN,
    "chamber_visit": CHAMBER_VISIT,
    "recipe": RECIPE,
    "chart_config": CHART_CONFIG,
}

MEASUREMENT_SOURCES = (
    "spc_entity", "spc_lot", "spc_session", "spc_measurement_set", "spc_chart_point",
    "spc_point_measurement", "spc_chart_limit", "spc_measurement",
)
HISTORY_SOURCES = ("lot_run", "chamber_visit", "recipe")
ALL_SOURCES = MEASUREMENT_SOURCES + HISTORY_SOURCES + ("chart_config",)
