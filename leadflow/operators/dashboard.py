"""Derive dashboard metrics from a batch of published reports.

The input is the output of `parse_reports`. Most operators are narrow, per-document transformations
and need no shuffle. Published values can be arbitrarily large, so sums use a wider type and become
null if they overflow a bigint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.clock import DEFAULT_ZONE
from leadflow.functions.leads import PAID_SOURCE
from leadflow.functions.measures import DAY_MEASURES, FUNNEL_MEASURES, MONTH_MEASURES
from leadflow.functions.numbers import (
    MONEY_TYPE,
    divide_money,
    zero_if_null,
    percent_of_leads,
    rounded_percent,
)
from leadflow.functions.periods import DAY_FORMAT, TREND_DAYS
from leadflow.functions.rows import explode_rows, build_struct
from leadflow.functions.times import local_date
from leadflow.operators.worklists import HANDOFF_LIST_LENGTH

# Maps each card scope to (current period section, previous period section, measures).
_KPI_CARDS = {
    "day": ("hoy", "ayer", DAY_MEASURES),
    "month": ("mtd", "pm_full", MONTH_MEASURES),
}
_LOWER_IS_BETTER_MEASURE = "abandono"

# Sections that the dashboard displays verbatim.
CAPTIONS = ("generado_en", "today_lbl", "mes_act", "mes_ant")

# Funnel stages in display order, top to bottom.
_FUNNEL_STAGES = ("leads", "activos", "ventas", "ganados", "abandono", "duplicado")


def report_date() -> Column:
    """Parse `today_lbl` as a date. `try_to_date` would raise on strings that Spark 2 accepted."""
    date_pattern = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
    iso_date = F.regexp_replace("today_lbl", date_pattern, "$3-$2-$1")
    return F.when(F.col("today_lbl").rlike(date_pattern), iso_date.try_cast("date"))


def explode_list_section(reports: DataFrame, section: str) -> DataFrame:
    """Explode a list section into one row per element, with a 1-based `position`."""
    elements = reports.select(
        "document_id", F.posexplode(section).alias("index", "element")
    )
    return elements.select(
        "document_id", (F.col("index") + 1).alias("position"), "element.*"
    )


def summarize_reports(parsed_reports: DataFrame) -> DataFrame:
    """Return each document's `usable` flag and, if usable, its key metrics and list lengths."""
    return parsed_reports.select(
        "document_id",
        "site_id",
        "usable",
        report_date().alias("report_date"),
        F.col("hoy.leads").alias("leads_today"),
        F.col("mtd.leads").alias("leads_mtd"),
        F.col("funnel.leads").alias("leads_total"),
        "hot.p50",
        "hot.p70",
        F.array_size("fuentes").alias("n_sources"),
        F.array_size("daily").alias("n_days"),
        F.array_size("sankey").alias("n_flows"),
        F.array_size("detalle_nuevos").alias("n_new"),
        F.array_size("detalle_ventas").alias("n_handoffs"),
        "meta.spend",
        "meta.auto",
    )


def kpi_deltas(reports: DataFrame) -> DataFrame:
    """Compute the percent change, direction and sentiment for each of the ten KPI cards.

    The direction follows the rounded percentage, so 999 against 1000 is flat. Growth from zero
    has no percentage; it is labelled `new` and always counts as good.
    """
    cards = explode_rows(
        {
            "scope": scope,
            "metric": name,
            "cur": F.col(current)[name],
            "prev": F.col(previous)[name],
        }
        for scope, (current, previous, measures) in _KPI_CARDS.items()
        for name in measures
    )
    cur, prev, pct, direction = map(F.col, ("cur", "prev", "pct", "direction"))
    bad_direction = F.when(F.col("metric") == _LOWER_IS_BETTER_MEASURE, "up").otherwise(
        "down"
    )
    return (
        reports.select("document_id", cards)
        .withColumn("pct", rounded_percent(_to_decimal(cur) - prev, prev))
        .withColumn(
            "direction",
            F.when((prev == 0) & (cur > 0), "new")
            .when(pct > 0, "up")
            .when(pct < 0, "down")
            .otherwise("flat"),
        )
        .withColumn(
            "sentiment",
            F.when(direction == "flat", "neutral")
            .when(direction == bad_direction, "bad")
            .otherwise("good"),
        )
    )


def funnel_shares(reports: DataFrame) -> DataFrame:
    """Return each funnel stage's percentage of all leads. Stages overlap, so sums can exceed 100."""
    stages = explode_rows(
        {
            "position": position,
            "stage": stage,
            "value": F.col("funnel")[stage],
            "pct": percent_of_leads(F.col("funnel")[stage], F.col("funnel.leads")),
        }
        for position, stage in enumerate(_FUNNEL_STAGES, start=1)
    )
    return reports.select("document_id", stages)


def source_share(reports: DataFrame) -> DataFrame:
    """Return each source's percentage of the total leads across the report's listed sources."""
    sources = reports.withColumn("listed", _source_share_denominator()).select(
        "document_id", "listed", F.posexplode("fuentes").alias("index", "source")
    )
    return sources.select(
        "document_id",
        (F.col("index") + 1).alias("position"),
        "source.fuente",
        "source.total",
        rounded_percent(F.col("source.total"), F.col("listed")).alias("pct"),
    )


def report_findings(reports: DataFrame, paid_source: str = PAID_SOURCE) -> DataFrame:
    """Return the nine metrics used in each report's findings, plus its `detail_coverage` columns.

    `called` and `assigned` cover the flow diagram's seven-day window; the others are all-time.
    """
    paid_entry = F.get(
        F.filter("fuentes", lambda source: source["fuente"] == paid_source), 0
    )
    assigned = _array_sum("sankey.call_cer") + _array_sum("sankey.chat_cer")
    return reports.select(
        "document_id",
        "site_id",
        rounded_percent(
            zero_if_null(paid_entry["total"]), _source_share_denominator()
        ).alias("paid_share"),
        "funnel.activos",
        _array_sum("sankey.call").try_cast("long").alias("called"),
        assigned.try_cast("long").alias("assigned"),
        percent_of_leads(F.col("funnel.abandono"), F.col("funnel.leads")).alias(
            "abandon_pct"
        ),
        "hot.p50",
        "hot.p70",
        zero_if_null("meta.cpl").alias("cpl"),
        "funnel.ganados",
        *_coverage_columns(),
    )


def detail_coverage(reports: DataFrame) -> DataFrame:
    """Return each report's new-lead and handoff worklist lengths, and its total handoff count."""
    return reports.select("document_id", *_coverage_columns())


def spend_cards_and_captions(reports: DataFrame) -> DataFrame:
    """Return each report's date captions, like-for-like note and spend cards (if `has_spend`)."""
    return reports.select(
        "document_id",
        "site_id",
        *CAPTIONS,
        F.coalesce("sankey_periodo", F.lit("")).alias("sankey_periodo"),
        F.col("pm_full.leads").alias("pm_leads"),
        "pm_mtd_leads",
        F.col("funnel.leads").alias("leads_total"),
        F.col("meta").isNotNull().alias("has_spend"),
        "meta.spend",
        "meta.updated",
        F.col("meta.leads").alias("paid_leads"),
        "meta.cpl",
        "meta.auto",
    )


def consolidate_sites(reports: DataFrame) -> DataFrame:
    """Aggregate metrics across all sites for each report date `d`.

    A site that missed a day contributes its last report and is counted in `stale_sites`. Instead of
    forward-filling rows, this takes each report's delta from the site's previous report and computes
    a running sum over dates. Both windows have at most one row per calendar day in each partition.
    """
    metrics = {
        "sites": F.lit(1),
        "spend_sites": F.col("meta").isNotNull().cast("int"),
        **{name: _to_decimal(F.col("funnel")[name]) for name in FUNNEL_MEASURES},
        "spend": zero_if_null(F.col("meta.spend").try_cast(MONEY_TYPE)),
        "paid_leads": _to_decimal(zero_if_null("meta.leads")),
    }
    values = build_struct({**metrics, "today": _to_decimal(F.col("hoy.leads"))})
    site_days = (
        reports.withColumn("d", report_date())
        .where("d IS NOT NULL")
        .groupBy("site_id", "d")
        .agg(F.max_by(values, F.struct("published_at", "document_id")).alias("now"))
        .withColumn(
            "before", F.lag("now").over(Window.partitionBy("site_id").orderBy("d"))
        )
    )
    deltas = site_days.groupBy("d").agg(
        F.count("*").alias("reporting"),
        F.sum("now.today").alias("leads_today"),
        *(
            F.sum(F.col("now")[name] - zero_if_null(f"before.{name}")).alias(name)
            for name in metrics
        ),
    )
    totals = deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("d")) for name in metrics}
    )
    count_columns = ["leads_today", *FUNNEL_MEASURES]
    cast_totals = totals.withColumns(
        {name: F.col(name).try_cast("long") for name in (*count_columns, "paid_leads")}
    )
    return cast_totals.select(
        "d",
        "sites",
        (F.col("sites") - F.col("reporting")).alias("stale_sites"),
        "spend_sites",
        *count_columns,
        "spend",
        "paid_leads",
        divide_money(F.col("spend"), F.greatest("paid_leads", F.lit(0))).alias("cpl"),
    )


def audit_reports(parsed_reports: DataFrame) -> DataFrame:
    """Return one row per document and `problem`: a load failure or a failed consistency check."""
    funnel, meta = F.col("funnel"), F.col("meta")
    expected_length = F.least(funnel["ventas"], F.lit(HANDOFF_LIST_LENGTH))
    classified_count = (
        _to_decimal(funnel["activos"]) + funnel["abandono"] + funnel["duplicado"]
    )

    def sum_fields(row: Column, left: str, right: str) -> Column:
        return _to_decimal(row[left]) + row[right]

    checks = {
        "source_totals": _array_sum("fuentes.total") != funnel["leads"],
        "classes": classified_count > funnel["leads"],
        "hot": F.col("hot.p70") > F.col("hot.p50"),
        "ai_split": F.exists(
            "sankey", lambda row: sum_fields(row, "ai", "sin_ai") != row["total"]
        ),
        "channels": F.exists(
            "sankey",
            lambda row: sum_fields(row, "call", "chat")
            != sum_fields(row, "ai_activo", "sinai_activo"),
        ),
        "handoff_list": F.col("has_handoff_list")
        & (F.size("detalle_ventas") != expected_length),
        "cpl": (meta["leads"] > 0) & _has_cpl_mismatch(meta),
    }
    failures = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    problems = F.when(F.col("usable"), F.array_compact(failures)).otherwise(
        F.lit(["unusable"])
    )
    return parsed_reports.select(
        "document_id", "site_id", F.explode(problems).alias("problem")
    )


def missed_refreshes(parsed_reports: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Find date gaps between each site's usable reports and count the unusable uploads in each.

    Uploads are pre-aggregated, so the window processes one row per day regardless of upload volume.
    """
    day = local_date(F.col("published_at"), zone).alias("day")
    daily_uploads = parsed_reports.groupBy("site_id", day).agg(
        F.bool_or("usable").alias("good"), F.count("*").alias("uploads")
    )
    window = Window.partitionBy("site_id").orderBy("day")
    cumulative_unusable = F.sum(
        F.when(F.col("good"), 0).otherwise(F.col("uploads"))
    ).over(window)
    usable_days = daily_uploads.withColumn("broken_so_far", cumulative_unusable).where(
        "good"
    )
    previous_usable_day = F.lag("day").over(window)
    gaps = usable_days.select(
        "site_id",
        F.date_add(previous_usable_day, 1).alias("first_day"),
        F.date_sub("day", 1).alias("last_day"),
        (F.datediff("day", previous_usable_day) - 1).alias("days"),
        (F.col("broken_so_far") - F.lag("broken_so_far").over(window)).alias(
            "broken_documents"
        ),
    )
    return gaps.where(F.col("days") > 0)


def site_daily_series(reports: DataFrame, days: int = TREND_DAYS) -> DataFrame:
    """Build each site's daily lead and handoff series from the trend windows in its reports.

    Each day takes its metrics from the latest report that covers it, and `first_leads` and
    `first_ventas` from the earliest. A day missing from a trend has zero leads. The report date
    itself is excluded because it is a partial day.
    """
    dated_reports = reports.withColumn("as_of", report_date())
    covered_dates = F.sequence(F.date_sub("as_of", days - 1), F.date_sub("as_of", 1))
    position = F.array_position("daily.lbl", F.date_format("d", DAY_FORMAT))
    counts = F.get("daily", position.cast("int") - 1)
    publish_order = F.struct("published_at", "document_id")
    aggregations = (
        agg_func(zero_if_null(F.col("counts")[measure]), publish_order).alias(
            prefix + measure
        )
        for prefix, agg_func in (("", F.max_by), ("first_", F.min_by))
        for measure in ("leads", "ventas")
    )
    return (
        dated_reports.withColumn("d", F.explode(covered_dates))
        .withColumn("counts", counts)
        .groupBy("site_id", "d")
        .agg(*aggregations, F.count("*").alias("reports"))
    )


def _has_cpl_mismatch(meta: Column) -> Column:
    """Check whether `cpl` differs from spend per lead by more than one cent.

    Uses decimals where possible, since floating-point error can inflate a one-cent difference.
    """

    def exceeds_tolerance(cpl: Column, spend: Column) -> Column:
        return F.abs(cpl * meta["leads"] - spend) > F.expr("0.01") * meta["leads"]

    decimal_mismatch = exceeds_tolerance(
        meta["cpl"].try_cast("decimal(17,8)"), meta["spend"].try_cast("decimal(28,8)")
    )
    return F.coalesce(decimal_mismatch, exceeds_tolerance(meta["cpl"], meta["spend"]))


def _to_decimal(number: Column) -> Column:
    return number.cast("decimal(38,0)")


def _array_sum(array_column: str) -> Column:
    return F.aggregate(array_column, _to_decimal(F.lit(0)), lambda acc, x: acc + x)


def _source_share_denominator() -> Column:
    """Sum leads across listed sources, falling back to 1 if the sum is zero or null."""
    return F.coalesce(F.nullifzero(_array_sum("fuentes.total")), F.lit(1))


def _coverage_columns() -> list[Column]:
    return [
        F.size("detalle_nuevos").cast("long").alias("new_count"),
        F.size("detalle_ventas").cast("long").alias("shown"),
        F.col("funnel.ventas").alias("total_handoffs"),
    ]
