"""Schemas for the input tables and the published report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from leadflow.functions.measures import (
    DAY_MEASURES,
    FUNNEL_MEASURES,
    HOT_MEASURES,
    MONTH_MEASURES,
)

_BOOLEAN = BooleanType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_UTC_TIMESTAMP = TimestampNTZType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _counts(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, _LONG)


_LEAD_FIELDS = {
    "lead_id": _LONG,
    "first_contact_at": _UTC_TIMESTAMP,
    "last_activity_at": _UTC_TIMESTAMP,
    "source": _STRING,
    "disposition": _STRING,
    "was_handed_off": _BOOLEAN,
    "ai_handled": _BOOLEAN,
    "conversation_count": _INT,
    "outbound_call_count": _INT,
    "customer_name": _STRING,
    "customer_phone": _STRING,
    "customer_email": _STRING,
    "contact_key": _STRING,
    "odoo_lead_id": _STRING,
    "odoo_stage": _STRING,
    "odoo_probability": _DOUBLE,
    "odoo_won": _BOOLEAN,
    "odoo_salesperson": _STRING,
}

LEAD = _struct(**_LEAD_FIELDS)
LEAD_COLUMNS = tuple(_LEAD_FIELDS)

# PII columns, which must never be published, and the free-text columns that the report includes.
PRIVATE_COLUMNS = ("customer_name", "customer_phone", "customer_email", "contact_key")
PUBLISHED_COLUMNS = (
    "odoo_lead_id",
    "source",
    "odoo_stage",
    "disposition",
    "odoo_salesperson",
)

TABLES = {
    "lead_report": LEAD,
    "lead_changes": _struct(
        change_id=_LONG,
        op=_STRING,
        changed_at=_UTC_TIMESTAMP,
        logged_at=_UTC_TIMESTAMP,
        **_LEAD_FIELDS,
    ),
    "lead_touches": _struct(
        touch_id=_LONG,
        lead_id=_LONG,
        kind=_STRING,
        occurred_at=_UTC_TIMESTAMP,
        logged_at=_UTC_TIMESTAMP,
        agent=_STRING,
        outcome=_STRING,
        duration_s=_INT,
        campaign_id=_LONG,
        note=_STRING,
    ),
    "ad_campaigns": _struct(
        campaign_id=_LONG,
        source=_STRING,
        campaign_name=_STRING,
        fallback_spend=_DOUBLE,
        fallback_date=DateType(),
    ),
    "spend_replies": _struct(
        reply_id=_LONG, campaign_id=_LONG, fetched_at=_UTC_TIMESTAMP, payload=_STRING
    ),
    "report_documents": _struct(
        document_id=_LONG, site_id=_LONG, published_at=_UTC_TIMESTAMP, body=_STRING
    ),
    "lead_export_lines": _struct(line_id=_LONG, record=_STRING),
    "report_runs": _struct(run_id=_LONG, run_at=_UTC_TIMESTAMP, started_by=_STRING),
    "staff_directory": _struct(staff_id=_LONG, login=_STRING, crm_name=_STRING),
    "sales_calls": _struct(
        call_id=_LONG,
        lead_id=_LONG,
        staff_id=_LONG,
        occurred_at=_UTC_TIMESTAMP,
        logged_at=_UTC_TIMESTAMP,
        outcome=_STRING,
    ),
}

# Counts for one source's Sankey diagram: total leads, followed by one count per edge.
FLOW_COUNTS = (
    "total",
    "ai",
    "sin_ai",
    "ai_activo",
    "ai_aband",
    "ai_dup",
    "sinai_activo",
    "sinai_aband",
    "sinai_dup",
    "call",
    "chat",
    "call_cer",
    "call_sin",
    "chat_cer",
    "chat_sin",
)

DETAIL = _struct(
    ref=_STRING,
    fecha=_STRING,
    fuente=_STRING,
    etapa=_STRING,
    estatus=_STRING,
    prob=_INT,
    cerrador=_STRING,
)

# Schema of the published JSON document, with sections in output order.
REPORT = _struct(
    generado_en=_STRING,
    today_lbl=_STRING,
    mes_act=_STRING,
    mes_ant=_STRING,
    hoy=_struct(**_counts(*DAY_MEASURES)),
    ayer=_struct(**_counts(*DAY_MEASURES)),
    mtd=_struct(**_counts(*MONTH_MEASURES)),
    pm_full=_struct(**_counts(*MONTH_MEASURES)),
    pm_mtd_leads=_LONG,
    funnel=_struct(**_counts(*FUNNEL_MEASURES)),
    fuentes=ArrayType(
        _struct(fuente=_STRING, **_counts("mtd", "act", "ventas", "total"))
    ),
    daily=ArrayType(_struct(lbl=_STRING, **_counts("leads", "ventas"))),
    sankey=ArrayType(_struct(fuente=_STRING, **_counts(*FLOW_COUNTS))),
    hot=_struct(**_counts(*HOT_MEASURES)),
    sankey_periodo=_STRING,
    detalle_nuevos=ArrayType(DETAIL),
    detalle_ventas=ArrayType(DETAIL),
    meta=_struct(
        spend=_DOUBLE, updated=_STRING, leads=_LONG, cpl=_DOUBLE, auto=_BOOLEAN
    ),
)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)
