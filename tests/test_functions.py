"""Tests for column expressions: local dates, periods, rounding, QA filtering and strict parsing."""

from __future__ import annotations

from datetime import UTC, date, timedelta
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow import QaRules, ReportClock
from leadflow.clock import start_of_day
from leadflow.functions.numbers import divide_money, parse_money, rounded_percent
from leadflow.functions.periods import period_conditions
from leadflow.functions.text import ascii_lower, to_json_string, parse_json_object
from leadflow.functions.times import date_literal, local_date, local_hour
from tests.support import at, lead, table


def evaluate(spark, schema, rows, expression):
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_report_clock_uses_local_time_zone():
    clock = ReportClock(at("2024-03-01 05:59+01:00"))
    assert clock.at == at("2024-03-01 04:59")
    assert (clock.today, clock.previous_month_start) == (
        date(2024, 2, 29),
        date(2024, 1, 1),
    )
    assert clock.stamp == "29/02/2024 23:59 (Cancún)"
    assert start_of_day(date(2014, 1, 10), clock.zone) == at("2014-01-10 06:00")
    assert (
        ReportClock(clock.at, "America/Mexico_City").stamp
        == "29/02/2024 22:59 (Mexico City)"
    )


@pytest.mark.parametrize("zone", ["America/Cancun", "Europe/Madrid", "Asia/Kathmandu"])
def test_local_date_and_hour_match_zoneinfo(spark, zone):
    # Cover the epoch, a historical UTC offset, and both DST transitions of the session time zone.
    start_dates = ["1969-12-31", "2014-01-10", "2023-11-05", "2024-03-10", "2024-03-31"]
    timestamps = [
        at(start) + timedelta(hours=hours, microseconds=offset_us)
        for start in start_dates
        for hours in range(25)
        for offset_us in (-1, 0)
    ]
    date_and_hour = F.struct(local_date(F.col("t"), zone), local_hour(F.col("t"), zone))
    actual = evaluate(
        spark, "t timestamp_ntz", [(ts,) for ts in timestamps], date_and_hour
    )
    local_times = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)) for ts in timestamps
    ]
    assert [tuple(row) for row in actual] == [
        (ts.date(), ts.hour) for ts in local_times
    ]


@pytest.mark.parametrize(
    ("as_of", "first", "last"),
    [
        (date(2024, 3, 31), date(2024, 2, 1), date(2024, 2, 29)),
        (date(2024, 4, 30), date(2024, 3, 1), date(2024, 3, 30)),
        (date(2024, 1, 15), date(2023, 12, 1), date(2023, 12, 15)),
    ],
)
def test_previous_month_to_date_is_clamped_to_month_end(spark, as_of, first, last):
    days = spark.createDataFrame(
        [(as_of - timedelta(days=n),) for n in range(70)], "d date"
    )
    period_days = days.where(
        period_conditions(F.col("d"), date_literal(as_of))["pm_mtd"]
    )
    assert tuple(period_days.agg(F.min("d"), F.max("d")).first()) == (first, last)


def test_rounded_percent_rounds_half_up(spark):
    cases = {(1, 8): 13, (-1, 8): -12, (23, 40): 57, (-1, 1000): 0, (3, 0): None}
    actual = evaluate(
        spark, "a long, b long", list(cases), rounded_percent(F.col("a"), F.col("b"))
    )
    assert actual == list(cases.values())


def test_parse_money_returns_decimal_or_null(spark):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +.5 ": "0.50",
        "5.": "5",
        "12e-3": "0.01",
    }
    amounts |= {
        "0.004999999999999999999999": "0",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    invalid_amounts = [
        "",
        "n/a",
        "$5",
        "1,000",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1e999",
        "٣",
        None,
    ]
    rows = [(text,) for text in (*amounts, *invalid_amounts)]
    actual = evaluate(spark, "text string", rows, parse_money(F.col("text")))
    assert actual == [*map(Decimal, amounts.values()), *[None] * len(invalid_amounts)]


def test_divide_money_has_no_precision_loss(spark):
    cases = {
        ("7000.00", 971): "7.21",
        ("0.05", 2): "0.03",
        ("-0.05", 2): "-0.03",
        ("12.00", 0): "0",
        ("49999999999.99", 10**13): "0",
        ("50000000000.00", 10**13): "0.01",
    }
    rows = [(Decimal(amount), count) for amount, count in cases]
    actual = evaluate(
        spark, "a decimal(34,2), n long", rows, divide_money(F.col("a"), F.col("n"))
    )
    assert actual == list(map(Decimal, cases.values()))


def test_ascii_lower_preserves_non_ascii_characters(spark):
    actual = evaluate(
        spark, "s string", [("ANA",), ("ÓSCAR K",)], ascii_lower(F.col("s"))
    )
    assert actual == ["ana", "Óscar K"]


def test_parse_json_object_requires_one_complete_object(spark):
    # Synthetic, deliberately malformed documents.
    malformed = [
        '{"a":1',
        '{"a":1} x',
        '{"a":1}]',
        '{"a":1},{}',
        '{"a":1},{}]',
        "{'a':1}",
        "null",
        "",
    ]
    malformed += ['[{"a":1}]', '{"a":1,"b":NaN}', None]
    rows = [(text,) for text in (' {"b":[{}],\n"a":1} ', *malformed)]
    parsed = parse_json_object(F.col("text"), StructType.fromDDL("a int"))
    assert evaluate(spark, "text string", rows, parsed["a"]) == [
        1,
        *[None] * len(malformed),
    ]


def test_to_json_string_preserves_accents_and_nulls(spark):
    value = F.struct(F.lit('ñ"\n').alias("a"), F.lit(None).cast("int").alias("b"))
    actual = spark.range(1).select(
        to_json_string(value), to_json_string(F.lit("é")), to_json_string(F.lit(3))
    )
    assert tuple(actual.first()) == ('{"a":"ñ\\"\\n","b":null}', '"é"', "3")


VERDICT_CASES = [
    ({}, "kept"),
    ({"customer_phone": "POST1"}, "test_phone"),
    ({"customer_phone": "eVal-1", "customer_name": None}, "test_phone"),
    ({"customer_phone": "eval1"}, "kept"),
    ({"customer_phone": " audit1"}, "kept"),
    ({"customer_phone": "AUDİT"}, "kept"),
    ({"customer_name": "Modesto\ntEsta"}, "test_name"),
    ({"customer_name": "WEB visitor 7"}, "web_visitor"),
    ({"customer_name": "A\nweb visitor"}, "kept"),
    ({"customer_name": ""}, "kept"),
    ({"customer_email": "qa@Test.com"}, "test_email"),
    ({"customer_email": "qa@test.EXAMPLE"}, "test_email"),
    ({"customer_email": "a@test.example.org"}, "kept"),
    ({"customer_email": "a@testxcom"}, "kept"),
    ({"customer_email": "a@test.com\n"}, "kept"),
    ({"contact_key": "+123"}, "short_key"),
    ({"contact_key": "1234"}, "kept"),
    ({"contact_key": "52\n"}, "kept"),
    ({"customer_name": None}, "no_contact"),
    ({"customer_name": None, "customer_phone": "5550001"}, "null_name"),
    ({"contact_key": None}, "null_key"),
]


def test_qa_verdict_uses_first_matching_rule(spark):
    leads = table(
        spark,
        "lead_report",
        (lead(n, **row) for n, (row, _) in enumerate(VERDICT_CASES)),
    )
    actual = (
        leads.orderBy("lead_id")
        .select(QaRules().verdict(), QaRules().is_clean())
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (reason, reason == "kept") for _, reason in VERDICT_CASES
    ]


def test_qa_rules_can_be_overridden_or_disabled(spark):
    rules = QaRules(
        phone_prefixes=(),
        name_fragments=("[qa]",),
        email_suffixes=(),
        short_key_digits=0,
    )
    rows = [
        lead(
            1,
            customer_name="Testa",
            customer_phone="post1",
            customer_email="a@test.com",
        ),
        lead(2, customer_name="a [QA] row"),
        lead(3, contact_key="7"),
    ]
    clean_leads = table(spark, "lead_report", rows).where(rules.is_clean())
    assert sorted(row.lead_id for row in clean_leads.collect()) == [1, 3]
