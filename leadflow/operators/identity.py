"""Identity resolution: link leads to the same person, regardless of manual duplicate flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.measures import total
from leadflow.functions.text import normalize_text
from leadflow.scale.components import connected_components
from leadflow.scale.skew import skew_join
from leadflow.storage.scratch import materialize_to_parquet

# Anything shorter is a placeholder or an extension rather than a phone number.
_MIN_NUMBER_LENGTH = 7

# Digits removed to form a blocking key. This limits each block to 100,000 distinct numbers.
_KEY_BLOCK_WIDTH = 5


def extract_contact_points(leads: DataFrame) -> DataFrame:
    """Return one row per lead and `contact`: digits-only phone and key, and normalized email."""
    numbers = (
        F.regexp_replace(name, "[^0-9]+", "")
        for name in ("customer_phone", "contact_key")
    )
    email = F.col("customer_email")
    contacts = F.array_distinct(
        F.array(*numbers, F.when(email.contains("@"), normalize_text(email)))
    )
    contact = F.col("contact")
    return leads.select("lead_id", F.explode(contacts).alias("contact")).where(
        contact.contains("@") | (F.length(contact) >= _MIN_NUMBER_LENGTH)
    )


def link_leads_by_contact(leads: DataFrame) -> DataFrame:
    """Return leads that share a contact, with their cluster's lowest lead ID as `person_id`.

    Each shared contact is represented by its lowest lead ID, the anchor. Only leads with multiple
    anchors connect different contacts, so connected components runs on a graph far smaller than
    the input table.
    """
    contact_points = materialize_to_parquet(extract_contact_points(leads))
    shared_contacts = materialize_to_parquet(
        contact_points.groupBy("contact")
        .agg(F.min("lead_id").alias("anchor"), F.count("*").alias("leads"))
        .where(F.col("leads") > 1)
    )
    lead_anchors = materialize_to_parquet(
        skew_join(contact_points, shared_contacts, ["contact"], spread_by=["lead_id"])
        .groupBy("lead_id")
        .agg(F.min("anchor").alias("anchor"), F.collect_set("anchor").alias("anchors"))
    )
    edges = lead_anchors.select(
        F.col("anchor").alias("a"), F.explode("anchors").alias("b")
    )
    components = connected_components(edges).toDF("anchor", "person_id")
    joined = skew_join(
        lead_anchors, components, ["anchor"], "left", spread_by=["lead_id"]
    )
    return joined.select(
        "lead_id", F.coalesce("person_id", "anchor").alias("person_id")
    )


def duplicate_lead_clusters(leads: DataFrame) -> DataFrame:
    """Return each lead's transitively resolved `person_id` and the size of its cluster."""
    linked_leads = materialize_to_parquet(link_leads_by_contact(leads))
    cluster_sizes = linked_leads.groupBy("person_id").agg(
        F.count("*").alias("person_leads")
    )
    linked_with_sizes = skew_join(
        linked_leads, cluster_sizes, ["person_id"], spread_by=["lead_id"]
    )
    return leads.join(linked_with_sizes, "lead_id", "left").select(
        "lead_id",
        F.coalesce("person_id", "lead_id").alias("person_id"),
        F.coalesce("person_leads", F.lit(1)).alias("person_leads"),
    )


def unique_person_funnel(leads: DataFrame) -> DataFrame:
    """Compute the funnel deduplicated by person, attributing each to their first lead's source.

    `unmarked_duplicates` counts a person's later leads that staff did not flag as duplicates.
    """
    arrival_order = F.struct(
        F.col("first_contact_at").isNull(), "first_contact_at", "lead_id"
    )
    persons = (
        leads.withColumn("unmarked", 1 - F.col("duplicado"))
        .join(link_leads_by_contact(leads), "lead_id", "left")
        .groupBy(F.coalesce("person_id", "lead_id"))
        .agg(
            F.min_by(F.struct("fuente", "unmarked"), arrival_order).alias("first"),
            F.count("*").alias("leads"),
            F.max("ventas").alias("ventas"),
            F.max("ganados").alias("ganados"),
            F.sum("unmarked").alias("unmarked"),
        )
    )
    return persons.groupBy("first.fuente").agg(
        F.count("*").alias("persons"),
        *(total(name).alias(name) for name in ("leads", "ventas", "ganados")),
        F.sum(F.col("unmarked") - F.col("first.unmarked")).alias("unmarked_duplicates"),
    )


def mistyped_contact_pairs(leads: DataFrame) -> DataFrame:
    """Find pairs of leads with the same name whose contact keys differ in exactly one character.

    Similar keys are found among distinct (name, key) values and then joined back to the leads.
    This avoids pairwise lead comparisons, so a common name costs no more per lead than a rare one.
    """
    name = normalize_text(F.col("customer_name"))
    key = F.col("contact_key")
    valid_leads = leads.where(
        (F.trim("customer_name") != "") & (F.length(key) >= _MIN_NUMBER_LENGTH)
    )
    lead_keys = materialize_to_parquet(
        valid_leads.select("lead_id", name.alias("name"), key.alias("key"))
    )
    left_leads = materialize_to_parquet(
        skew_join(
            lead_keys,
            materialize_to_parquet(_find_similar_keys(lead_keys)),
            ["name", "key"],
            spread_by=["lead_id"],
        ).select("lead_id", "name", F.col("rarer_key").alias("key"), "differs_at")
    )
    right_leads = lead_keys.withColumnRenamed("lead_id", "other_id")
    return skew_join(
        left_leads, right_leads, ["name", "key"], spread_by=["lead_id"]
    ).select(
        F.least("lead_id", "other_id").alias("lead_a"),
        F.greatest("lead_id", "other_id").alias("lead_b"),
        "differs_at",
    )


def _find_similar_keys(lead_keys: DataFrame) -> DataFrame:
    """For each name, find (`key`, `rarer_key`) pairs that differ only at position `differs_at`.

    Two distinct keys have Hamming distance 1 if deleting the same position makes them equal. Each
    such group is bounded by the alphabet size, and every pair in it is a match. A blocking step
    first deletes whole substrings, so a key is shuffled a few times instead of once per character.
    Only keys that share a block are then checked at each position, with no further shuffle.

    `key` is the more frequent of the two, so hot keys are on the salted side of later joins.
    """
    key_length = F.length("key")
    block_starts = F.sequence(F.lit(1), key_length, F.lit(_KEY_BLOCK_WIDTH))
    candidates = (
        lead_keys.groupBy("name", "key")
        .count()
        .withColumn("start", F.explode(block_starts))
        .withColumn(
            "block", F.xxhash64(*_deletion_signature("start", _KEY_BLOCK_WIDTH))
        )
        .withColumn("in_block", F.count("*").over(Window.partitionBy("block")))
        .where(F.col("in_block") > 1)
    )
    positions = F.sequence(
        "start", F.least(F.col("start") + _KEY_BLOCK_WIDTH - 1, key_length)
    )
    frequency_window = Window.partitionBy(
        "block", *_deletion_signature("differs_at", 1)
    ).orderBy("count", "key")
    rarer_keys = F.collect_list("key").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.withColumn("differs_at", F.explode(positions))
        .withColumn("rarer", rarer_keys)
        .select("name", "key", "differs_at", F.explode("rarer").alias("rarer_key"))
    )


def _deletion_signature(position_col: str, width: int) -> list[Column]:
    """Return grouping columns for a name and its key minus `width` characters at `position_col`."""
    return [
        F.col("name"),
        F.length("key"),
        F.col(position_col),
        F.overlay("key", F.lit(""), position_col, width),
    ]
