"""Unsupervised login anomaly detection based on each customer's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.core.joins import skew_join
from tillworks.core.ordered import with_running_aggregates
from tillworks.core.scratch import materialize, materialize_observed
from tillworks.functions.conditions import all_not_null
from tillworks.functions.dates import day_of
from tillworks.functions.text import normalize_text

TIME_BUCKETS_PER_DAY = 4

# Pseudocounts for an IP address or device that the customer has never used.
NOVELTY_PRIORS = {"address": 1 / 16, "device": 1 / 64}


def score_login_anomalies(logins: DataFrame) -> DataFrame:
    """Score each distinct login by how unusual its time of day, IP address and device are for the customer.

    Each attribute's surprisal is ``log2((observations + 1) / (seen + prior))`` bits. ``observations`` counts the
    customer's previous active days plus the other values already used that day, and ``seen`` counts the previous days
    with this value. Surprisal is near 0 for a habitual value and grows with history length for a new one. Repeated
    attempts are not counted, so a burst cannot lower its own score. A time bucket's prior is its share of all logins.

    Surprisal is null if the value, customer or timestamp is missing, or if an address or device has no earlier
    observations to compare with. The score sums the non-null surprisals, so a first login is scored on time alone.
    """
    attributes = {
        "time": F.floor(F.hour("login_date") * TIME_BUCKETS_PER_DAY / 24).cast(
            "string"
        ),
        "address": normalize_text("ip_address"),
        "device": F.col("device_id"),
    }
    columns = ("login_id", "customer_id", "login_date", "ip_address", "device_id")
    attempts, metrics = materialize_observed(
        logins.select(*columns)
        .distinct()
        .withColumns({"day": day_of("login_date"), **attributes}),
        shares=F.array(
            *(
                F.avg((F.col("time") == str(bucket)).cast("int"))
                for bucket in range(TIME_BUCKETS_PER_DAY)
            )
        ),
    )
    priors = {
        "time": F.lit([share or 1.0 for share in metrics["shares"]])[
            F.col("time").cast("int")
        ],
        **NOVELTY_PRIORS,
    }

    valid_attempts = attempts.where(all_not_null("customer_id", "day"))
    active_days = (
        valid_attempts.select("customer_id", "day")
        .distinct()
        .withColumn("earlier_days", _count_prior_days())
    )
    scored = skew_join(attempts, active_days, ["customer_id", "day"], "left")
    history = materialize(_build_attribute_history(valid_attempts, list(attributes)))
    for attribute in attributes:
        attribute_history = history.where(F.col("trait") == attribute).select(
            "customer_id", "day", "value", "place", "seen"
        )
        observations = F.col("earlier_days") + F.col("place") - 1
        surprisal = F.log2((observations + 1) / (F.col("seen") + priors[attribute]))
        scored = (
            skew_join(
                scored,
                attribute_history.withColumnRenamed("value", attribute),
                ["customer_id", "day", attribute],
                "left",
            )
            .withColumn(
                f"{attribute}_surprise",
                (
                    F.when(observations > 0, surprisal)
                    if attribute in NOVELTY_PRIORS
                    else surprisal
                ),
            )
            .drop("place", "seen")
        )
    surprisal_cols = [f"{attribute}_surprise" for attribute in attributes]
    return scored.select(
        *columns,
        "earlier_days",
        *surprisal_cols,
        sum(map(F.zeroifnull, surprisal_cols)).alias("anomaly_score"),
    )


def _build_attribute_history(attempts: DataFrame, attributes: list[str]) -> DataFrame:
    """Return each customer's daily attribute values with first-use rank (``place``) and prior days used (``seen``)."""
    group_keys = ["customer_id", "day", "trait"]
    first_uses = (
        attempts.unpivot(
            ["customer_id", "day", "login_date"], attributes, "trait", "value"
        )
        .where(all_not_null("value"))
        .groupBy(*group_keys, "value")
        .agg(F.min("login_date").alias("first_used"), F.lit(1).alias("place"))
    )
    ranked = with_running_aggregates(
        first_uses, {"place": F.sum}, keys=group_keys, order=["first_used", "value"]
    )
    return ranked.withColumn("seen", _count_prior_days("trait", "value"))


def _count_prior_days(*keys: str) -> Column:
    return (
        F.row_number().over(Window.partitionBy("customer_id", *keys).orderBy("day")) - 1
    )
