"""Small synthetic input tables for edge-case testing.

Values are sampled from short lists of edge cases, so that ties, nulls, duplicates and boundary
timestamps often coincide. Keys are skewed: lead 0 and campaign 0 get about a third of the log rows.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    StringType,
    StructType,
)

from leadflow.schemas import REPORT
from tests.support import at

_NUM_LEADS = 90

# Local midnights, month boundaries and the report time, plus offsets at business rule thresholds.
_BASE_TIMESTAMPS = [
    at(text)
    for text in (
        "2024-02-01 05:00",
        "2024-02-23 05:00",
        "2024-03-01 05:00",
        "2024-03-16 05:00",
        "2024-03-21 15:00",
        "2024-03-22 05:00",
        "2024-03-22 15:00",
        "2024-03-23 05:00",
    )
]
_OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 15, 30, 60, 240, 1440)]
_MICROSECOND_JITTER = [timedelta(microseconds=micros) for micros in (0, 0, 0, -1, 1)]
_OUTLIER_TIMESTAMPS = [
    None,
    at("1970-01-01"),
    at("1969-12-31 05:59:59.5"),
    at("2014-01-10 05:30"),
]

_FLAGS = [True, False, None]
_COUNTERS = [None, -1, 0, 0, 1, 2, 2**31 - 1]
_SOURCES = ["meta_ad"] * 5 + [
    "organic",
    "Meta_Ad",
    "",
    None,
    "(sin fuente)",
    "ｚ",
    "😀",
]
_LEAD_VALUES = {
    "source": _SOURCES,
    "disposition": [None] * 6
    + ["no_answer", "spam", "spam ", "duplicate", "won", "", "x5550001"],
    "was_handed_off": _FLAGS,
    "ai_handled": _FLAGS,
    "conversation_count": _COUNTERS,
    "outbound_call_count": _COUNTERS,
    "customer_name": [
        "Ana Luz",
        " ana LUZ ",
        "Óscar Paz",
        "óscar paz",
        "",
        "Web Vİsitor",
    ]
    * 3
    + [None, "Modesto TESTa", "web visitor 7"],
    "customer_phone": [None, "", "555-0001", "000", " audit1", "eval1", "+999 555 0002"]
    * 3
    + ["POST1", "Eval-9"],
    "customer_email": [None, None, "", "A@x.example ", "a@x.example", "b@test.com\n"]
    * 3
    + ["qa@Test.COM"],
    "contact_key": [
        "5550001",
        "5550002",
        "5550012",
        "6550001",
        "55500😀1",
        "52\n",
        "1234",
        "",
    ]
    * 2
    + [None, "+52"],
    "odoo_lead_id": [None, "", "1", "2", "ANA LUZ", 'a "b",\n\\c'],
    "odoo_stage": [None, "", "New", "New", "Visit", "won", "ÓSCAR PAZ"],
    "odoo_probability": [None, -1.0, -0.0, 0.0, -0.5, 49.5, 50.0, 69.999, 70.0, 120.0],
    "odoo_won": [None, False, False, False, True],
    "odoo_salesperson": [None, "", "Desk", "Desk", "desk", "(sin asignar)"],
}

# Deliberately malformed and unusual ad platform responses.
_AMOUNTS = [
    '"10.005"',
    '"0"',
    "250.5",
    '" 1e2 "',
    '"-3.335"',
    '"n/a"',
    '""',
    "null",
    "true",
]
_PAYLOADS = [
    f'{{"data":[{{"spend":{amount}}},{{"spend":"7"}}]}}' for amount in _AMOUNTS
] + [
    None,
    "<html>",
    '{"data":[]}',
    '{"data":[{"spend":"5"}',
    '{"data":[{"spend":"5"}]} and more',
    '{"data":[{"spend":"6.5"},3]}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table used by a reference SQL query."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 5)
        rng.shuffle(all_rows)
        return all_rows

    return {
        "lead_report": [
            _random_lead(rng, lead_id) for lead_id in range(_NUM_LEADS - 10)
        ],
        "lead_changes": add_duplicates(
            [_random_change(rng, change_id) for change_id in range(300)]
        ),
        "lead_touches": add_duplicates(
            [_random_touch(rng, touch_id) for touch_id in range(600)]
        ),
        "ad_campaigns": [
            _random_campaign(rng, campaign_id) for campaign_id in range(10)
        ],
        "spend_replies": add_duplicates(
            [_random_reply(rng, reply_id) for reply_id in range(120)]
        ),
        "report_documents": [
            _random_document(rng, document_id) for document_id in range(40)
        ],
        "report_runs": [
            {"run_id": run_id, "run_at": _time(rng)} for run_id in range(25)
        ],
        "staff_directory": [_random_account(rng, staff_id) for staff_id in range(8)],
        "sales_calls": add_duplicates(
            [_random_sales_call(rng, call_id) for call_id in range(400)]
        ),
    }


def _time(rng: random.Random) -> datetime:
    return (
        rng.choice(_BASE_TIMESTAMPS)
        + rng.choice(_OFFSETS)
        + rng.choice(_MICROSECOND_JITTER)
    )


def _random_time_with_outliers(rng: random.Random) -> datetime | None:
    return rng.choice(_OUTLIER_TIMESTAMPS) if rng.random() < 0.12 else _time(rng)


def _random_skewed_id(rng: random.Random, num_ids: int) -> int:
    return 0 if rng.random() < 1 / 3 else rng.randrange(num_ids)


def _random_lead(rng: random.Random, lead_id: int) -> dict:
    row = {name: rng.choice(values) for name, values in _LEAD_VALUES.items()}
    if lead_id == 0:
        row |= {"customer_name": "Unknown", "contact_key": "0000"}
        row |= {"customer_phone": None, "customer_email": None}
    timestamps = {
        "first_contact_at": _random_time_with_outliers(rng),
        "last_activity_at": _random_time_with_outliers(rng),
    }
    return {"lead_id": lead_id, **timestamps, **row}


def _random_change(rng: random.Random, change_id: int) -> dict:
    op = rng.choice(
        ["insert", "insert", "insert", "update", "update", "DELETE", "delete"]
    )
    lead_id = _random_skewed_id(rng, _NUM_LEADS)
    row = {"lead_id": lead_id} if op == "delete" else _random_lead(rng, lead_id)
    timestamps = {"changed_at": _time(rng), "logged_at": _time(rng)}
    return {"change_id": change_id, "op": op, **timestamps, **row}


def _random_touch(rng: random.Random, touch_id: int) -> dict:
    return {
        "touch_id": touch_id,
        "lead_id": None if rng.random() < 0.05 else _random_skewed_id(rng, _NUM_LEADS),
        "kind": rng.choice(
            ["chat", "outbound_call"] * 3 + ["inbound_call", "Chat", None]
        ),
        "occurred_at": _random_time_with_outliers(rng),
        "logged_at": _time(rng),
        "agent": rng.choice(["ai", "desk", "", None]),
        "outcome": rng.choice(["no_answer"] * 3 + ["answered", "Answered", None]),
        "duration_s": rng.choice(_COUNTERS),
        "campaign_id": rng.choice([None, _random_skewed_id(rng, 12)]),
    }


def _random_account(rng: random.Random, staff_id: int) -> dict:
    return {
        "staff_id": staff_id,
        "login": rng.choice(["desk", "Desk", "", None]),
        "crm_name": rng.choice(_LEAD_VALUES["odoo_salesperson"]),
    }


def _random_sales_call(rng: random.Random, call_id: int) -> dict:
    return {
        **_random_touch(rng, call_id),
        "call_id": call_id,
        "staff_id": rng.choice([None, *range(9)]),
    }


def _random_campaign(rng: random.Random, campaign_id: int) -> dict:
    return {
        "campaign_id": campaign_id,
        "source": rng.choice([*_SOURCES, "radio"]),
        "fallback_spend": rng.choice([None, 0.0, 12.345, 6000.5]),
        "fallback_date": rng.choice([None, date(2024, 1, 17)]),
    }


def _random_reply(rng: random.Random, reply_id: int) -> dict:
    return {
        "reply_id": reply_id,
        "campaign_id": _random_skewed_id(rng, 12),
        "fetched_at": _time(rng),
        "payload": rng.choice(_PAYLOADS),
    }


def _random_document(rng: random.Random, document_id: int) -> dict:
    report = _random_json_value(rng, REPORT) | {"unknown": [1, {"a": None}]}
    body = json.dumps(report, indent=rng.choice([None, 2]))
    return {
        "document_id": document_id,
        "site_id": rng.randrange(3),
        "published_at": _time(rng),
        "body": rng.choice(
            [body] * 15 + [None, "", body[:-1], body + "}", f"[{body}]"]
        ),
    }


def _random_json_value(rng: random.Random, data_type: DataType) -> object:
    match data_type:
        case StructType():
            included_fields = [field for field in data_type if rng.random() > 0.03]
            return {
                field.name: (
                    None
                    if rng.random() < 0.03
                    else _random_json_value(rng, field.dataType)
                )
                for field in included_fields
            }
        case ArrayType():
            return [
                _random_json_value(rng, data_type.elementType)
                for _ in range(rng.randrange(4))
            ]
        case StringType():
            return rng.choice(["meta_ad", "órganico", "22/03/2024", "30/02/2024"])
        case BooleanType():
            return rng.random() < 0.5
        case DoubleType():
            return rng.choice([0, 1.0, 8.0, 7.21])
    return rng.choice([0, 0, 1, 2, 7, 8, 23, 40, 999, 1000, -3])
