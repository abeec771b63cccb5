"""How much each chamber adds to the particle readings of the wafers that used it.

Chambers are used together, so a clean chamber that always follows a dirty one has a high
mean reading too. A regularised least-squares fit over all readings tells them apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spclens.config import STAGE_COLUMNS
from spclens.operators.panels import PANEL_KEY, panel_rows
from spclens.operators.stats import with_latest_run
from spclens.session import materialize


def _fit_tool(pairs: pd.DataFrame) -> pd.DataFrame:
    """Effects of one tool's chambers from the readings that each two of them share.

    `left`, `right` name two chambers (or one twice), `n` counts the readings that used both
    and `excess` sums their excess. The effects solve (X'X + 1) b = X'y.
    """
    names = sorted(set(pairs["left"]))
    place = {name: i for i, name in enumerate(names)}
    i, j = pairs["left"].map(place), pairs["right"].map(place)
    shared, excess = np.zeros((len(names), len(names))), np.zeros((len(names), len(names)))
    shared[i, j], excess[i, j] = pairs["n"], pairs["excess"]
    count = shared.diagonal()
    # Chambers used by the same readings share all of them, and so one effect.
    same = (shared == count) & (shared == count[:, None])
    first = same.argmax(axis=1)
    total = excess.diagonal()[first]
    effect = np.linalg.solve(shared + np.eye(len(names)), total)[first]
    return pd.DataFrame({
        "entity": pairs["entity"].iloc[0], "chamber": names, "readings": count.astype(np.int64),
        "mean_excess": np.round(total / count, 6) + 0.0, "effect": np.round(effect, 6) + 0.0,
    })


def chamber_effects(measurements: DataFrame, routes: DataFrame) -> DataFrame:
    """Per tool and chamber: its readings, their mean excess and the chamber's own effect.

    Every valid reading with a finite value takes the latest earlier run of its wafer; those
    without one are left out. Its excess is its distance from the mean of its panel. The
    effects minimise the squared distances between each reading's excess and the sum of its
    chambers' effects, plus the sum of the squared effects.

    Readings are summed per combination of chambers before chambers are paired. A run uses
    one tool, so the tools are fitted apart, each from one row per pair of its chambers.
    """
    rows = panel_rows(measurements, only_valid=True).where(F.abs("raw_value") < float("inf"))
    wafers = rows.groupBy(*PANEL_KEY, "lot", "raw_wafer3", "entity_data_collect_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("raw_value").alias("total")
    )
    linked = with_latest_run(wafers, routes, ("entity", *STAGE_COLUMNS)).where("run IS NOT NULL")
    chambers = F.array(*[F.col(f"run.{c}") for c in STAGE_COLUMNS])
    used = materialize(
        linked.groupBy(
            *PANEL_KEY, F.col("run.entity").alias("entity"),
            F.array_sort(F.array_distinct(F.array_compact(chambers))).alias("chambers"),
        ).agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    panels = used.groupBy(*PANEL_KEY).agg((F.sum("total") / F.sum("n")).alias("mean"))
    excess = F.col("total") - F.col("n") * F.col("mean")
    combinations = used.join(panels, list(PANEL_KEY)).groupBy("entity", "chambers").agg(
        F.sum("n").alias("n"), F.sum(excess).alias("excess")
    )
    pairs = (
        combinations.withColumn("left", F.explode("chambers"))
        .withColumn("right", F.explode("chambers"))
        .groupBy("entity", "left", "right")
        .agg(F.sum("n").alias("n"), F.sum("excess").alias("excess"))
    )
    return pairs.groupBy("entity").applyInPandas(
        _fit_tool,
        "entity string, chamber string, readings bigint, mean_excess double, effect double",
    )
