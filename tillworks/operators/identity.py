"""Identity resolution: link accounts of the same person that deduplication misses because their rows differ."""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.core.graph import connected_components
from tillworks.core.joins import skew_join
from tillworks.core.scratch import materialize
from tillworks.functions.conditions import all_not_null
from tillworks.functions.text import digits_only, normalize_text, is_plausible_email

MIN_PHONE_DIGITS = 10
MAX_EDIT_DISTANCE = 2
NAME_SEGMENTS = 6
LARGE_POSTCODE_THRESHOLD = 64


class Mask(NamedTuple):
    """Two spans to exclude from a name, as segment indices, and each span's length delta in a similar name."""

    first_from: int
    first_to: int
    second_from: int
    second_to: int
    first_growth: int
    second_growth: int


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each account a ``person_id``: the lowest ID transitively linked to it by email or phone number."""
    accounts = customers.where(all_not_null("customer_id"))
    phone = digits_only("phone")
    # Emails contain an @ and phone numbers only digits, so the two key types cannot collide.
    match_keys = F.array(
        F.when(is_plausible_email("email"), normalize_text("email")),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, phone),
    )
    edges = (
        accounts.select("customer_id", F.explode(match_keys))
        .toDF("member", "group")
        .where(all_not_null("group"))
    )
    components = connected_components(edges.distinct()).toDF("customer_id", "component")
    identities = components.groupBy("component").agg(
        F.min("customer_id").alias("person_id"), F.count("*").alias("accounts")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(skew_join(components, identities, "component"), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("person_id", "customer_id").alias("person_id"),
            F.coalesce("accounts", F.lit(1)).alias("account_count"),
        )
    )


def find_similar_records(
    customers: DataFrame, *, crowded_postcode: int = LARGE_POSTCODE_THRESHOLD
) -> DataFrame:
    """Find all account pairs with the same postcode and names within a Levenshtein distance of two.

    Two edits affect at most two segments of a name, so similar names match on the rest. Those remaining segments
    serve as blocking keys before comparison, which keeps the work linear even if one postcode holds most accounts.
    Postcodes with at most ``crowded_postcode`` names are blocked on name length alone, which is cheaper.
    """
    full_name = F.concat(
        normalize_text("first_name"), F.lit(" "), normalize_text("last_name")
    ).alias("name")
    complete_records = customers.where(
        all_not_null("customer_id", "zip_code", "first_name", "last_name")
    )
    customer_names = materialize(
        complete_records.select("customer_id", "zip_code", full_name).distinct()
    )
    names = customer_names.select("zip_code", "name").distinct()
    large_postcode_flags = names.groupBy("zip_code").agg(
        (F.count("*") > crowded_postcode).alias("crowded")
    )
    names = skew_join(names, large_postcode_flags, "zip_code")

    shorter_name_keys = _hash_masked_names(names, growing=False).toDF(
        "zip_code", "name_a", "remainder"
    )
    longer_name_keys = _hash_masked_names(names, growing=True).toDF(
        "zip_code", "name_b", "remainder"
    )
    # Force a sort-merge join: Spark's size estimates ignore the exploded rows, so it could wrongly broadcast them.
    matches = (
        longer_name_keys.join(
            shorter_name_keys.hint("merge"), ["zip_code", "remainder"]
        )
        .select("zip_code", "name_a", "name_b")
        .distinct()
        .withColumn(
            "edit_distance", F.levenshtein("name_a", "name_b", MAX_EDIT_DISTANCE)
        )
        .where(F.col("edit_distance").between(0, MAX_EDIT_DISTANCE))
    )
    for side in "ab":
        join_keys = ["zip_code", f"name_{side}"]
        matches = skew_join(
            matches, customer_names.toDF(f"id_{side}", *join_keys), join_keys
        )
    return (
        matches.where(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least("id_a", "id_b").alias("customer_a"),
            F.greatest("id_a", "id_b").alias("customer_b"),
        )
        .agg(F.min("edit_distance").alias("edit_distance"))
    )


def _hash_masked_names(names: DataFrame, *, growing: bool) -> DataFrame:
    """Hash each name's unmasked segments, once per mask. If ``growing``, treat it as the longer name of a pair."""
    masks = F.when(
        F.col("crowded"), _masks_to_literal(_build_segment_masks(growing))
    ).otherwise(_masks_to_literal(_build_full_name_masks(growing)))
    length_delta = F.col("first_growth") + F.col("second_growth")
    base_length = F.length("name") - length_delta

    def slice_segments(start: Column, end: Column, offset: Column | int) -> Column:
        start_pos, end_pos = (
            F.floor(segment * base_length / NAME_SEGMENTS).cast("int")
            for segment in (start, end)
        )
        return F.substring("name", start_pos + offset + 1, end_pos - start_pos)

    blocking_key = F.xxhash64(
        base_length,
        "first_from",
        "second_from",
        slice_segments(F.lit(0), F.col("first_from"), 0),
        slice_segments(F.col("first_to"), F.col("second_from"), F.col("first_growth")),
        slice_segments(F.col("second_to"), F.lit(NAME_SEGMENTS), length_delta),
    )
    names_with_masks = names.select(
        "zip_code", "name", F.inline(masks).alias(*Mask._fields)
    )
    return names_with_masks.select("zip_code", "name", blocking_key)


def _get_length_deltas(growing: bool) -> list[tuple[int, int]]:
    """Return the pairs of span length deltas that two edits can produce without shortening the name."""
    deltas = range(-1, MAX_EDIT_DISTANCE + 1) if growing else [0]
    return [
        (first, second)
        for first in deltas
        for second in deltas
        if first + second >= 0 and abs(first) + abs(second) <= MAX_EDIT_DISTANCE
    ]


def _build_segment_masks(growing: bool) -> list[Mask]:
    """Build masks for every segment pair. Adjacent segments form one span, so only the first needs a length delta."""
    return [
        Mask(first, first + 1, second, second + 1, first_delta, second_delta)
        for first, second in combinations(range(NAME_SEGMENTS), 2)
        for first_delta, second_delta in _get_length_deltas(growing)
        if second > first + 1 or second_delta == 0
    ]


def _build_full_name_masks(growing: bool) -> list[Mask]:
    """Build masks that cover the entire name, so the blocking key depends only on its length."""
    return [
        Mask(0, NAME_SEGMENTS, NAME_SEGMENTS, NAME_SEGMENTS, first_delta, second_delta)
        for first_delta, second_delta in _get_length_deltas(growing)
        if second_delta == 0
    ]


def _masks_to_literal(masks: list[Mask]) -> Column:
    return F.expr(f"array({', '.join(f'struct{tuple(mask)}' for mask in masks)})")
