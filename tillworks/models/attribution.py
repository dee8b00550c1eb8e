"""Marketing channel attribution using a first-order Markov model of customer journeys."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join, union_by_name
from tillworks.core.scratch import materialize, materialize_observed
from tillworks.functions.conditions import all_not_null

MAX_MATRIX_CHANNELS = 500
PROBABILITY_TOLERANCE = 1e-13


def compute_removal_effects(
    transition_counts: DataFrame, *, max_matrix_channels: int = MAX_MATRIX_CHANNELS
) -> DataFrame:
    """Compute each channel's removal effect (relative drop in conversion probability) and its share of the total.

    ``transition_counts`` comes from ``count_channel_transitions``. Removing a channel loses exactly the journeys that
    would have reached it and then converted, so the chain is solved once for all channels: by matrix inversion for up
    to ``max_matrix_channels`` channels, and by joins otherwise. Both metrics are null if no journey converts.
    """
    transition_counts, metrics = materialize_observed(
        transition_counts, won=F.sum(F.when(F.isnull("to_channel"), F.col("steps")))
    )
    channels = (
        transition_counts.where(all_not_null("to_channel"))
        .groupBy(F.col("to_channel").alias("channel"))
        .agg(F.sum("steps").alias("touch_count"))
    )
    transitions = skew_join(
        transition_counts.withColumnRenamed("from_channel", "channel"),
        channels,
        "channel",
    ).select(
        "channel", "to_channel", (F.col("steps") / F.col("touch_count")).alias("weight")
    )
    solve = (
        _solve_as_matrix
        if channels.count() <= max_matrix_channels
        else _solve_by_squaring
    )

    journeys_reaching = F.col("touch_count") / F.col("own_visits")
    effects = channels.join(
        solve(channels.select("channel"), transitions), "channel"
    ).select(
        *channels.columns,
        (journeys_reaching * F.col("win_chance") / F.lit(metrics["won"])).alias(
            "removal_effect"
        ),
    )
    return effects.withColumn(
        "credit_share",
        F.col("removal_effect") / effects.agg(F.sum("removal_effect")).scalar(),
    )


def _solve_as_matrix(channels: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute expected visits (``own_visits``) and conversion probability (``win_chance``) for each starting channel."""
    names = [row.channel for row in channels.collect()]
    state_index = {name: index for index, name in enumerate([*names, None])}
    transitions = np.zeros((len(state_index), len(state_index)))
    for channel, to_channel, weight in moves.collect():
        transitions[state_index[channel], state_index[to_channel]] = weight
    visits = np.linalg.inv(np.eye(len(state_index)) - transitions)[:-1]
    columns = {
        "channel": pa.array(names, pa.string()),
        "own_visits": np.diag(visits),
        "win_chance": visits[:, -1],
    }
    return channels.sparkSession.createDataFrame(pa.table(columns))


def _solve_by_squaring(channels: DataFrame, moves: DataFrame) -> DataFrame:
    """Solve the chain by summing powers of the transition matrix. Each iteration doubles the path length covered."""
    visits = channels.withColumns(
        {"to_channel": F.col("channel"), "weight": F.lit(1.0)}
    )
    residual_mass = 1.0
    while residual_mass > PROBABILITY_TOLERANCE:
        visits = materialize(
            _sum_path_weights(
                union_by_name([visits, _multiply_transitions(visits, moves)])
            )
        )
        moves, metrics = materialize_observed(
            _sum_path_weights(_multiply_transitions(moves, moves)),
            weight=F.sum("weight"),
        )
        residual_mass = metrics["weight"] or 0.0
    return visits.groupBy("channel").agg(
        F.sum(F.when(F.col("to_channel") == F.col("channel"), F.col("weight"))).alias(
            "own_visits"
        ),
        F.sum(F.when(F.isnull("to_channel"), F.col("weight")).otherwise(0)).alias(
            "win_chance"
        ),
    )


def _multiply_transitions(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = skew_join(
        left.toDF("channel", "via", "first"),
        right.toDF("via", "to_channel", "second"),
        "via",
    )
    return paths.select(
        "channel", "to_channel", (F.col("first") * F.col("second")).alias("weight")
    )


def _sum_path_weights(paths: DataFrame) -> DataFrame:
    return paths.groupBy("channel", "to_channel").agg(F.sum("weight").alias("weight"))
