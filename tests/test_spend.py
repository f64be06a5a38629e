"""Tests for parsing ad platform replies and resolving campaign spend."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from leadflow.jobs.ingest import ingest_spend
from leadflow.operators.spend import daily_campaign_spend, resolve_spend
from tests.support import CLOCK, assert_rows_equal, make_reply, table

# Synthetic payloads mapped to their expected spend. Most are deliberately malformed.
PAYLOADS = {
    '{"data":[{"spend":"12345.678"},{"spend":"1"}]}': Decimal("12345.68"),
    '{"data":[{"spend":1.0049999999999999999}]}': Decimal("1.00"),
    '{"data":[{"spend":1.005e2},null,"x"],"data2":1}': Decimal("100.50"),
    '{"paging":{},"paging":{},\n "data":[{"spend":"0"}]}': Decimal(0),
    '{"data":[{"date":"x"},{"spend":"1"}]}': None,
    '{"data":[null,{"spend":"1"}]}': None,
    '{"data":[{"spend":["1"]}]}': None,
    '{"data":{"spend":"1"}}': None,
    '{"wrapped":{"data":[{"spend":"1"}]}}': None,
    '{"data":[{"spend":"1"}]': None,
    '[{"data":[{"spend":"1"}]}]': None,
    '{"data":[{"Spend":"1"}]}': None,
    '{"data":[{"spend":"1.50"},{"a":1,"a":2}]}': Decimal("1.50"),
    '{"data":[{"spend":"1.50"}]},{"_end_of_text":true}] junk': None,
    '{"data":[{"spend":"1.50"}]},{}': None,
    '{"data":[{"spend" : 1.00499999999999999999e0 }]}': Decimal("1.00"),
    '{"data":[{"spend":01}]}': None,
    '{"data":["{\\"spend\\":1}"]}': None,
}


def test_parses_spend_only_from_first_element_of_well_formed_reply(spark, tmp_path):
    rows = [
        make_reply(n, 1, "2024-03-01", None) | {"payload": payload}
        for n, payload in enumerate(PAYLOADS)
    ]
    spend_df = ingest_spend(table(spark, "spend_replies", rows + rows), str(tmp_path))
    assert_rows_equal(
        spend_df.select("reply_id", "live_spend"), enumerate(PAYLOADS.values())
    )
    failed_df = spark.read.parquet(str(tmp_path / "failed_replies")).select("payload")
    assert_rows_equal(
        failed_df,
        [(payload,) for payload, amount in PAYLOADS.items() if amount is None],
    )


def test_latest_reply_determines_live_or_fallback_spend(spark):
    fallback_date = date(2024, 1, 17)
    fallback = {"fallback_spend": 80.005, "fallback_date": fallback_date}
    campaigns = [
        {"campaign_id": 1, **fallback},
        {"campaign_id": 2, **fallback},
        {"campaign_id": 3},
    ]
    replies = [
        make_reply(1, 1, "2024-03-22 04:00", "9"),
        make_reply(2, 1, "2024-03-22 04:00", "0"),
        make_reply(3, 1, "2024-03-22 15:00:00.000001", "99"),
        make_reply(4, 2, "2024-03-21 15:00", "50"),
        make_reply(5, 2, "2024-03-22 15:00", None),
        make_reply(6, 7, "2024-03-21 15:00", "1"),
    ]
    resolved_df = resolve_spend(
        table(spark, "ad_campaigns", campaigns),
        table(spark, "spend_replies", replies),
        CLOCK,
    )
    assert_rows_equal(
        resolved_df.drop("source"),
        [
            (1, 0, date(2024, 3, 21), True),
            (2, Decimal("80.01"), fallback_date, False),
            (3, None, None, False),
        ],
    )


def test_daily_spend_handles_date_gaps_and_negative_corrections(spark):
    replies = [
        make_reply(1, 1, "2024-03-01 15:00", "0.10"),
        make_reply(2, 1, "2024-03-02 15:00", None),
        make_reply(3, 1, "2024-03-03 15:00", "0.30"),
        make_reply(4, 1, "2024-03-05 04:00", "0.25"),
    ]
    daily_spend_df = daily_campaign_spend(table(spark, "spend_replies", replies))
    assert_rows_equal(
        daily_spend_df.selectExpr("day(spend_day)", "day_spend", "days_covered"),
        [(1, Decimal("0.10"), None), (3, Decimal("0.20"), 2), (4, Decimal("-0.05"), 1)],
    )
