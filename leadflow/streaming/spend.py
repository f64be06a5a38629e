"""A live table of campaign spend, built from the ad platform's replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.numbers import MONEY_TYPE, zero_if_null
from leadflow.operators.spend import REPLY_ORDER
from leadflow.scale.skew import skew_join
from leadflow.sources.spend_replies import with_live_spend
from leadflow.storage.files import join_path
from leadflow.storage.scratch import cached
from leadflow.storage.versioned_table import DELETED, VersionedTable
from leadflow.streaming.live_table import DeliveredRowLog, LiveTable

_REPLY_SCHEMA = (
    f"reply_id bigint, campaign_id bigint, fetched_at timestamp_ntz, spend {MONEY_TYPE}"
)
_FAILURE_SCHEMA = "campaign_id bigint, reply_id bigint, fetched_at timestamp_ntz"
_CAMPAIGN_SCHEMA = (
    f"campaign_id bigint, replies bigint, spend {MONEY_TYPE}, "
    "last_good struct<fetched_at: timestamp_ntz, reply_id: bigint>, failures_since bigint"
)


class CampaignSpend(LiveTable):
    """Each campaign's latest successfully fetched spend, and the number of failed requests since.

    A late-arriving successful reply can fall between consecutive failures, so all failures since
    the last success are stored. They are read only when their campaign gets a successful reply.
    """

    feed = "spend_replies"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self._delivered = DeliveredRowLog(spark, folder, _REPLY_SCHEMA, "fetched_at")
        self._failures = VersionedTable(
            spark,
            join_path(folder, "failures"),
            _FAILURE_SCHEMA,
            ["campaign_id", "reply_id"],
        )
        self._campaigns = VersionedTable(
            spark, join_path(folder, "campaigns"), _CAMPAIGN_SCHEMA, ["campaign_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        spend = F.col("live_spend").alias("spend")
        return with_live_spend(stream).select("campaign_id", *REPLY_ORDER, spend)

    def update(self, batch: DataFrame, version: int) -> None:
        new_replies = self._delivered.keep_new(batch, version)
        campaigns = self._with_replies(new_replies, version)
        with cached(campaigns):
            failures = self._judged_failures(new_replies, campaigns, version)
            self._failures.commit(
                failures.where(F.col("is_new") != F.col(DELETED)), version
            )
            cleared_counts = failures.where(DELETED).groupBy("campaign_id").count()
            remaining_failures = F.col("failures_since") - zero_if_null("count")
            updated = campaigns.join(cleared_counts, "campaign_id", "left")
            self._campaigns.commit(
                updated.withColumn("failures_since", remaining_failures), version
            )

    def read(self) -> DataFrame:
        spend_at = F.col("last_good.fetched_at").alias("spend_at")
        campaigns = self._campaigns.read()
        return campaigns.select(
            "campaign_id", "replies", "spend", spend_at, "failures_since"
        )

    def _with_replies(self, new_replies: DataFrame, version: int) -> DataFrame:
        """Merge new replies into their campaigns' aggregates, without deducting cleared failures."""
        is_success = F.col("spend").isNotNull()
        increments = new_replies.select(
            "campaign_id",
            F.lit(1).alias("replies"),
            "spend",
            F.when(is_success, F.struct(*REPLY_ORDER)).alias("last_good"),
            (~is_success).cast("long").alias("failures_since"),
        )
        existing = self._campaigns.rows_for(
            new_replies.select("campaign_id"), version - 1
        )
        return (
            increments.unionByName(existing)
            .groupBy("campaign_id")
            .agg(
                F.sum("replies").alias("replies"),
                F.max_by("spend", "last_good").alias("spend"),
                F.max("last_good").alias("last_good"),
                F.sum("failures_since").alias("failures_since"),
            )
        )

    def _judged_failures(
        self, new_replies: DataFrame, campaigns: DataFrame, version: int
    ) -> DataFrame:
        """Return the failures the batch can affect, marked as deleted if a success followed."""
        success_keys = new_replies.where("spend IS NOT NULL").select("campaign_id")
        existing = self._failures.rows_for(success_keys, version - 1)
        incoming = new_replies.where("spend IS NULL").select(
            *existing.columns, F.lit(True).alias("is_new")
        )
        failures = incoming.unionByName(existing.withColumn("is_new", F.lit(False)))
        joined = skew_join(failures, campaigns, ["campaign_id"], spread_by=["reply_id"])
        is_cleared = F.struct(*REPLY_ORDER) < F.col("last_good")
        return joined.withColumn(DELETED, F.coalesce(is_cleared, F.lit(False)))
