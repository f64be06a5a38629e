"""Parse campaign lifetime spend from the ad platform's API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.functions.numbers import parse_money
from leadflow.functions.rows import evaluate_once
from leadflow.functions.text import parse_json_object

# Matches a spend given as a JSON number. It must be quoted, or the parser rounds it to a double.
_UNQUOTED_AMOUNT_PATTERN = (
    r'("spend"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'
)


def with_live_spend(responses: DataFrame) -> DataFrame:
    """Add `live_spend`, parsed from the payload's `data[0].spend` and exact to the cent.

    It is null for error responses, HTML, truncated JSON and any other payload without an amount.
    Zero is a valid amount.
    """
    payload = F.regexp_replace("payload", _UNQUOTED_AMOUNT_PATTERN, '$1"$2"')
    is_valid_json = parse_json_object(payload, StructType()).isNotNull()
    raw_spend = F.when(is_valid_json, F.get_json_object(payload, "$.data[0].spend"))
    parsed = responses.select("*", evaluate_once(raw_spend).alias("live_spend"))
    return parsed.withColumn("live_spend", parse_money(F.col("live_spend")))


def spend_readings(responses: DataFrame) -> DataFrame:
    """Return deduplicated responses with their `live_spend`. Only failures keep their `payload`."""
    failed_payload = F.when(F.col("live_spend").isNull(), F.col("payload")).alias(
        "payload"
    )
    return (
        with_live_spend(responses)
        .select("reply_id", "campaign_id", "fetched_at", "live_spend", failed_payload)
        .distinct()
    )
