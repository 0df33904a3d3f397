"""Named jobs: each takes (spark, folder of raw Parquet tables) and returns a DataFrame.

The clean tables of a folder are built once per Spark application and shared by
every job that reads them, as a data team would refresh them once and then run
reports over them.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import audit, order_changes, pos_import
from tillsight.operators.cleaning import CleanTables, clean
from tillsight.config import DEFAULT_COSTS
from tillsight.plans import attendance, bundles, campaigns, crew_hours, forecast, insights, marts, monthly, refresh, registers, reports, staffing, statistics
from tillsight.sinks import catalogue, exports
from tillsight.streaming.channel_day import ChannelDaySalesStream, stream_state
from tillsight.session import input_files, resolved
from tillsight.sinks.tables import bucket_count, build_folder, output_folder
from tillsight.sources.raw import RawTables, load_raw, read_table

_LOCK = threading.Lock()
_CLEAN: dict[tuple, CleanTables] = {}


def _key(spark: SparkSession, base: str) -> tuple:
    """Names a state of the input files: replaced, added or removed files make another key."""
    return spark.sparkContext.applicationId, resolved(base), frozenset(input_files(spark, base).items())


def _buckets(spark: SparkSession, base: str, table: str, raw: RawTables) -> int:
    """Number of buckets for the orders and lines of ``raw``, which come from the tables whose names begin with ``table``."""
    size = sum(size for file, (size, _) in input_files(spark, base).items() if f"/{table}" in file)
    return bucket_count(spark, size, raw.orders.count() + raw.order_items.count())


class Prepared(str):
    """A folder of input tables with clean tables that are already at hand; jobs take it like any other folder."""

    tables: CleanTables

    @classmethod
    def of(cls, base: str, tables: CleanTables) -> Prepared:
        folder = cls(base)
        folder.tables = tables
        return folder


def clean_tables(spark: SparkSession, base: str) -> CleanTables:
    """Clean tables of ``base``, built once per Spark application and again when an input file has changed."""
    if isinstance(base, Prepared):
        return base.tables
    key = _key(spark, base)
    with _LOCK:
        ct = _CLEAN.get(key)
        if ct is None:
            raw = load_raw(spark, base)
            ct = clean(raw, out=build_folder(spark, base, "clean"), buckets=_buckets(spark, base, "raw_order", raw))
            _CLEAN[key] = ct
        return ct


def forget(spark: SparkSession, base: str) -> None:
    """Drop the shared tables of ``base`` so the next job rebuilds them."""
    key = _key(spark, base)
    with _LOCK:
        _CLEAN.pop(key, None)
        _POS.pop(key, None)
        _POS_CLEAN.pop(key, None)


_POS: dict[tuple, pos_import.ImportedTables] = {}
_POS_CLEAN: dict[tuple, CleanTables] = {}


def pos_tables(spark: SparkSession, base: str) -> pos_import.ImportedTables:
    """Raw tables imported from the point-of-sale export of ``base``, written once per application."""
    key = _key(spark, base)
    with _LOCK:
        t = _POS.get(key)
        if t is None:
            t = pos_import.import_to(read_table(spark, base, "pos_export"), read_table(spark, base, "item_costs"),
                                     read_table(spark, base, "event_calendar"),
                                     build_folder(spark, base, "pos_import"))
            _POS[key] = t
        return t


def pos_clean_tables(spark: SparkSession, base: str) -> CleanTables:
    """Clean tables of the imported point-of-sale data, with the event calendar as event table."""
    key = _key(spark, base)
    t = pos_tables(spark, base)
    with _LOCK:
        ct = _POS_CLEAN.get(key)
        if ct is None:
            raw = RawTables(orders=t.orders, order_items=t.order_items, customers=t.customers, menu=t.menu,
                            spice_levels=t.spice_levels, event_calendar=read_table(spark, base, "event_calendar"))
            ct = clean(raw, out=build_folder(spark, base, "pos_clean"), buckets=_buckets(spark, base, "pos_export", raw))
            _POS_CLEAN[key] = ct
        return ct


def spice_levels(spark: SparkSession, base: str) -> DataFrame:
    return base.tables.raw.spice_levels if isinstance(base, Prepared) else read_table(spark, base, "spice_levels")


# ---------------------------------------------------------------- clean tables

def clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Clean, priced, time-enriched order table."""
    return clean_tables(spark, base).orders


def clean_order_items(spark: SparkSession, base: str) -> DataFrame:
    """Clean order lines with names, line money and allocated discount."""
    return clean_tables(spark, base).order_items


def clean_customers(spark: SparkSession, base: str) -> DataFrame:
    """Clean customers with county and order history."""
    return clean_tables(spark, base).customers


def clean_events(spark: SparkSession, base: str) -> DataFrame:
    """Event calendar with selling days."""
    return clean_tables(spark, base).events


# ---------------------------------------------------------------- reports

def revenue_by_channel_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_channel_month(clean_orders(spark, base))


def channel_scorecard(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return reports.channel_scorecard(ct.orders, ct.events)


def event_roi(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return reports.event_roi(ct.orders, ct.events)


def top_items_by_profit(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_items_by_profit(clean_order_items(spark, base))


def category_profitability(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_profitability(clean_order_items(spark, base))


def spice_by_channel(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return reports.spice_by_channel(ct.order_items, ct.orders, ct.raw.spice_levels)


def spice_by_daypart(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return reports.spice_by_daypart(ct.order_items, ct.orders, ct.raw.spice_levels)


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_retention(clean_customers(spark, base))


def cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return reports.cohort_retention(ct.customers, ct.orders)


def peak_hour_heatmap(spark: SparkSession, base: str) -> DataFrame:
    return reports.peak_hour_heatmap(clean_orders(spark, base))


def month_over_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.month_over_month(clean_orders(spark, base))


def prep_vs_volume(spark: SparkSession, base: str) -> DataFrame:
    return reports.prep_vs_volume(clean_orders(spark, base))


def daypart_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.daypart_by_channel(clean_orders(spark, base))


def loyalty_value(spark: SparkSession, base: str) -> DataFrame:
    return reports.loyalty_value(clean_orders(spark, base))


def dow_by_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.dow_by_channel(clean_orders(spark, base))


# ---------------------------------------------------------------- audit and quality

def cleaning_log(spark: SparkSession, base: str) -> DataFrame:
    return audit.cleaning_log(clean_tables(spark, base))


def data_quality_checks(spark: SparkSession, base: str) -> DataFrame:
    return audit.data_quality_checks(clean_tables(spark, base))


def price_mismatch_lines(spark: SparkSession, base: str) -> DataFrame:
    return audit.price_mismatch_lines(clean_tables(spark, base))


def first_order_date_disagreements(spark: SparkSession, base: str) -> DataFrame:
    return audit.first_order_date_disagreements(clean_tables(spark, base))


def clean_order_changes(spark: SparkSession, base: str) -> DataFrame:
    """Clean orders that differ from the last run, and in which columns."""
    return order_changes.clean_order_changes(load_raw(spark, base), read_table(spark, base, "order_changes"))


def order_line_enrichment(spark: SparkSession, base: str) -> DataFrame:
    return audit.order_line_enrichment(clean_tables(spark, base))


# ---------------------------------------------------------------- marts and views

def fact_month_channel(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_month_channel(clean_orders(spark, base))


def fact_hour(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_hour(clean_orders(spark, base))


def fact_heat(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_heat(clean_orders(spark, base))


def fact_dow(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_dow(clean_orders(spark, base))


def fact_item(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_item(order_line_enrichment(spark, base))


def fact_spice(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_spice(order_line_enrichment(spark, base), spice_levels(spark, base))


def fact_customer(spark: SparkSession, base: str) -> DataFrame:
    return marts.fact_customer(clean_orders(spark, base))


def dimension_codes(spark: SparkSession, base: str) -> DataFrame:
    return marts.dimension_codes(clean_orders(spark, base), clean_order_items(spark, base))


def kpis_selection(spark: SparkSession, base: str, channel: str | None = None,
                   month: str | None = None) -> DataFrame:
    return marts.kpis_selection(clean_orders(spark, base), channel, month)


def stored_kpis(spark: SparkSession, base: str, channel: str | None = None, month: str | None = None) -> DataFrame:
    """``kpis_selection`` from the facts that ``refresh_all_incremental`` keeps; of a month only its own files are read."""
    kept = monthly_tables(spark, base)
    return marts.kpis_from_facts(kept.output("fact_month_channel", month), kept.output("fact_customer"), channel, month)


def trend_by_channel(spark: SparkSession, base: str, channel: str | None = None) -> DataFrame:
    return marts.trend_by_channel(clean_orders(spark, base), channel)


def channel_mix_month(spark: SparkSession, base: str, month: str | None = None) -> DataFrame:
    return marts.channel_mix_month(clean_orders(spark, base), month)


def top_items_selection(spark: SparkSession, base: str, channel: str | None = None,
                        month: str | None = None) -> DataFrame:
    return marts.top_items_selection(fact_item(spark, base), channel, month)


def spice_mix_selection(spark: SparkSession, base: str, channel: str | None = None,
                        month: str | None = None) -> DataFrame:
    return marts.spice_mix_selection(fact_spice(spark, base), spice_levels(spark, base), channel, month)


def hourly_selection(spark: SparkSession, base: str, channel: str | None = None,
                     month: str | None = None) -> DataFrame:
    return marts.hourly_selection(clean_orders(spark, base), channel, month)


def dow_selection(spark: SparkSession, base: str, channel: str | None = None,
                  month: str | None = None) -> DataFrame:
    return marts.dow_selection(clean_orders(spark, base), channel, month)


def heatmap_selection(spark: SparkSession, base: str, channel: str | None = None,
                      month: str | None = None) -> DataFrame:
    return marts.heatmap_selection(clean_orders(spark, base), channel, month)


def category_profit_selection(spark: SparkSession, base: str, channel: str | None = None,
                              month: str | None = None) -> DataFrame:
    return marts.category_profit_selection(order_line_enrichment(spark, base),
                                           clean_tables(spark, base).raw.menu, channel, month)


def channel_month_pivot(spark: SparkSession, base: str) -> DataFrame:
    return marts.channel_month_pivot(clean_orders(spark, base))


def channel_margin_pivot(spark: SparkSession, base: str) -> DataFrame:
    return marts.channel_margin_pivot(clean_orders(spark, base))


def category_item_rollup(spark: SparkSession, base: str) -> DataFrame:
    return marts.category_item_rollup(clean_order_items(spark, base))


def spice_share_pivot(spark: SparkSession, base: str) -> DataFrame:
    return marts.spice_share_pivot(order_line_enrichment(spark, base))


def weekday_daypart_counts(spark: SparkSession, base: str) -> DataFrame:
    return marts.weekday_daypart_counts(clean_orders(spark, base))


def event_totals_pivot(spark: SparkSession, base: str) -> DataFrame:
    return marts.event_totals_pivot(clean_orders(spark, base))


def loyalty_totals_pivot(spark: SparkSession, base: str) -> DataFrame:
    return marts.loyalty_totals_pivot(clean_orders(spark, base))


# ---------------------------------------------------------------- staffing and scenarios

def storefront_day_profit(spark: SparkSession, base: str) -> DataFrame:
    return staffing.storefront_day_profit(clean_orders(spark, base))


def building_blocks(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return staffing.building_blocks(ct.orders, ct.events)


def labor_rate_sensitivity(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return staffing.labor_rate_sensitivity(ct.orders, ct.events)


def attendance_scenarios(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return staffing.attendance_scenarios(ct.orders, ct.events)


def attendance_summary(spark: SparkSession, base: str) -> DataFrame:
    return staffing.attendance_summary(attendance_scenarios(spark, base))


def what_if_wage_attendance(spark: SparkSession, base: str,
                            pairs: list[tuple[float, float]] | None = None) -> DataFrame:
    ct = clean_tables(spark, base)
    return staffing.what_if_wage_attendance(ct.orders, ct.events, pairs or [(22.0, 0.0)])


def baseline_contribution(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return staffing.baseline_contribution(ct.orders, ct.events)


def scenario_plan(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return staffing.scenario_plan(ct.orders, ct.order_items, ct.events)


def storefront_weekday_economics(spark: SparkSession, base: str) -> DataFrame:
    return staffing.storefront_weekday_economics(storefront_day_profit(spark, base))


def late_night_economics(spark: SparkSession, base: str) -> DataFrame:
    return staffing.late_night_economics(clean_orders(spark, base))


def storefront_opening_hours(spark: SparkSession, base: str) -> DataFrame:
    """Opening hours of each storefront weekday that earn most after paying the crew."""
    return crew_hours.storefront_opening_hours(clean_orders(spark, base))


def staffing_pilot_result(spark: SparkSession, base: str, weekday: str = "Thursday") -> DataFrame:
    """Whether six weeks with one person fewer on a storefront weekday paid."""
    last_day = clean_orders(spark, base).agg(F.max("order_date")).first()[0]
    return crew_hours.staffing_pilot_result(storefront_day_profit(spark, base), last_day, weekday)


# ---------------------------------------------------------------- campaigns

def basket_affinity(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.basket_affinity(clean_order_items(spark, base))


def come_back_offers(spark: SparkSession, base: str) -> DataFrame:
    return campaigns.come_back_offers(clean_orders(spark, base), clean_customers(spark, base))


# ---------------------------------------------------------------- forecast

def sales_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Daily orders and revenue four weeks ahead, with the last four weeks forecast the same way."""
    return forecast.sales_forecast(clean_orders(spark, base))


# ---------------------------------------------------------------- event attendance and registers

def attendance_response(spark: SparkSession, base: str) -> DataFrame:
    """How orders, revenue and profit of event days follow booked attendance."""
    return attendance.attendance_response(clean_orders(spark, base), read_table(spark, base, "event_attendance"))


def event_prep_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Orders and prep time to expect per hour of the booked event days to come."""
    return attendance.event_prep_forecast(clean_orders(spark, base), read_table(spark, base, "event_attendance"))


def event_stock_plan(spark: SparkSession, base: str) -> DataFrame:
    """Units of menu items and spice levels to bring to the booked event days to come."""
    ct = clean_tables(spark, base)
    return attendance.event_stock_plan(ct.orders, ct.order_items, ct.raw.spice_levels, read_table(spark, base, "event_attendance"))


def register_cash_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Counted against expected cash of every register and day."""
    return registers.register_cash_reconciliation(clean_orders(spark, base), read_table(spark, base, "order_registers"),
                                                  read_table(spark, base, "register_counts"))


# ---------------------------------------------------------------- statistics

def weekday_breakeven(spark: SparkSession, base: str) -> DataFrame:
    return statistics.weekday_breakeven(storefront_day_profit(spark, base))


def loyalty_repeat_ztest(spark: SparkSession, base: str) -> DataFrame:
    return statistics.loyalty_repeat_ztest(clean_customers(spark, base))


def event_prep_busy_quiet(spark: SparkSession, base: str) -> DataFrame:
    return statistics.event_prep_busy_quiet(clean_orders(spark, base))


def claim_tests(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return statistics.claim_tests(ct.customers, ct.orders, storefront_day_profit(spark, base))


# ---------------------------------------------------------------- insights

def drink_attach_rate(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return insights.drink_attach_rate(ct.orders, ct.order_items)


def customer_id_capture(spark: SparkSession, base: str) -> DataFrame:
    return insights.customer_id_capture(clean_orders(spark, base))


def hot_share_by_context(spark: SparkSession, base: str) -> DataFrame:
    return insights.hot_share_by_context(order_line_enrichment(spark, base))


def channel_mix_insights(spark: SparkSession, base: str) -> DataFrame:
    return insights.channel_mix_insights(clean_orders(spark, base), event_roi(spark, base))


def menu_insights(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    return insights.menu_insights(ct.orders, ct.order_items)


def loyalty_insights(spark: SparkSession, base: str) -> DataFrame:
    return insights.loyalty_insights(clean_customers(spark, base))


def peak_demand_insights(spark: SparkSession, base: str) -> DataFrame:
    return insights.peak_demand_insights(clean_orders(spark, base), channel_scorecard(spark, base))


def event_prep_load(spark: SparkSession, base: str) -> DataFrame:
    return insights.event_prep_load(prep_vs_volume(spark, base))


def event_gp_cross_check(spark: SparkSession, base: str) -> DataFrame:
    ct = clean_tables(spark, base)
    nets = staffing.attendance_nets(ct.orders, ct.events, [0])
    return insights.event_gp_cross_check(event_roi(spark, base), nets, ct.events)


def sensitivity_sanity_checks(spark: SparkSession, base: str) -> DataFrame:
    return insights.sensitivity_sanity_checks(labor_rate_sensitivity(spark, base), weekday_breakeven(spark, base),
                                              scenario_plan(spark, base))


def insight_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Long table of every headline number, tagged by the insight it supports."""
    return insights.insight_metrics({
        "channel_mix": channel_mix_insights(spark, base),
        "staffing": storefront_weekday_economics(spark, base),
        "operations": event_prep_load(spark, base),
        "menu": menu_insights(spark, base),
        "inventory": hot_share_by_context(spark, base),
        "loyalty": loyalty_insights(spark, base),
        "id_capture": customer_id_capture(spark, base),
        "peak_demand": peak_demand_insights(spark, base),
        "hours": late_night_economics(spark, base),
    })


# ---------------------------------------------------------------- point-of-sale import

def pos_header_check(spark: SparkSession, base: str) -> DataFrame:
    """Normalised export header: which layout columns are required, present and where from."""
    return pos_import.header_check(spark, read_table(spark, base, "pos_export").columns)


def pos_import_orders(spark: SparkSession, base: str) -> DataFrame:
    return pos_tables(spark, base).orders


def pos_import_order_items(spark: SparkSession, base: str) -> DataFrame:
    return pos_tables(spark, base).order_items


def pos_import_menu(spark: SparkSession, base: str) -> DataFrame:
    return pos_tables(spark, base).menu


def pos_import_customers(spark: SparkSession, base: str) -> DataFrame:
    return pos_tables(spark, base).customers


def pos_rejected_lines(spark: SparkSession, base: str) -> DataFrame:
    return pos_tables(spark, base).rejected


def pos_line_food_cost(spark: SparkSession, base: str) -> DataFrame:
    return pos_import.line_food_cost_report(pos_tables(spark, base))


def pos_import_warnings(spark: SparkSession, base: str) -> DataFrame:
    return pos_import.import_warnings(read_table(spark, base, "pos_export"), read_table(spark, base, "item_costs"))


def pos_event_name_check(spark: SparkSession, base: str) -> DataFrame:
    """Event names of imported event orders that the calendar lacks (computed before any write)."""
    t = pos_import.import_export(read_table(spark, base, "pos_export"), read_table(spark, base, "item_costs"))
    return pos_import.event_name_check(t.orders, read_table(spark, base, "event_calendar"))


def pos_clean_orders(spark: SparkSession, base: str) -> DataFrame:
    """Priced order table of a point-of-sale export: import, then the order cleaning rules."""
    return pos_clean_tables(spark, base).orders.select(
        "order_id", "order_datetime", "channel", "customer_id", "subtotal", "revenue", "food_cost_total",
        "gross_profit", "item_count", "daypart", "days_to_repeat_order")


# ---------------------------------------------------------------- exports, bundles and the full refresh

def export_clean_csv(spark: SparkSession, base: str) -> DataFrame:
    """CSV copies of the clean tables, with a totals comparison of both copies."""
    ct = clean_tables(spark, base)
    return exports.csv_round_trip({"clean_orders": ct.orders, "clean_order_items": ct.order_items,
                                   "clean_customers": ct.customers, "clean_events": ct.events},
                                  output_folder(spark, base, "csv"))


def publish_clean_tables(spark: SparkSession, base: str) -> DataFrame:
    """Publish the clean tables in the catalogue; rows and revenue of each table and month."""
    return catalogue.publish_clean_tables(clean_tables(spark, base), build_folder(spark, base, "published"))


def sensitivity_summary(spark: SparkSession, base: str) -> DataFrame:
    """One nested document of the scenario inputs and every sensitivity table."""
    roi = event_roi(spark, base).select("event_name", "gross_profit", "booth_fee", "staff_count", "event_days")
    return bundles.sensitivity_summary(
        DEFAULT_COSTS.hourly_wage, building_blocks(spark, base), baseline_contribution(spark, base),
        labor_rate_sensitivity(spark, base), attendance_summary(spark, base), weekday_breakeven(spark, base),
        claim_tests(spark, base), scenario_plan(spark, base), roi)


def dashboard_parts(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Every part of the browser dashboard payload."""
    return {
        "dimension_codes": dimension_codes(spark, base),
        "fact_month_channel": fact_month_channel(spark, base),
        "fact_hour": fact_hour(spark, base),
        "fact_heat": fact_heat(spark, base),
        "fact_dow": fact_dow(spark, base),
        "fact_item": fact_item(spark, base),
        "fact_spice": fact_spice(spark, base),
        "fact_customer": fact_customer(spark, base),
        "events": event_roi(spark, base).select("event_name", "city", "event_days", "orders", "revenue",
                                                "booth_fee", "staff_cost", "net_profit", "roi_pct", "verdict"),
        "scorecard": channel_scorecard(spark, base),
        "insights": insight_metrics(spark, base),
        "sensitivity": sensitivity_summary(spark, base),
    }


def dashboard_payload(spark: SparkSession, base: str) -> DataFrame:
    """Write the dashboard payload (one JSON data set per part) and return its manifest."""
    return exports.write_payload(dashboard_parts(spark, base), output_folder(spark, base, "dashboard"))


def report_jobs() -> list[Callable[[SparkSession, str], DataFrame]]:
    """The reports on sales, menu, customers and kitchen."""
    return [revenue_by_channel_month, channel_scorecard, event_roi, top_items_by_profit, category_profitability,
            spice_by_channel, spice_by_daypart, customer_retention, cohort_retention, peak_hour_heatmap, month_over_month,
            prep_vs_volume, daypart_by_channel, loyalty_value, dow_by_channel]


def refresh_jobs() -> list[tuple[str, list[Callable[[SparkSession, str], DataFrame]]]]:
    """The jobs whose results a full refresh writes, stage by stage."""
    return [
        ("clean", [clean_orders, clean_order_items, clean_customers, clean_events, cleaning_log,
                   data_quality_checks, order_line_enrichment, price_mismatch_lines,
                   first_order_date_disagreements]),
        ("reports", [*report_jobs(), basket_affinity, come_back_offers, sales_forecast]),
        ("marts", [fact_month_channel, fact_hour, fact_heat, fact_dow, fact_item, fact_spice, fact_customer,
                   dimension_codes, kpis_selection, trend_by_channel, channel_mix_month, top_items_selection,
                   spice_mix_selection, hourly_selection, dow_selection, heatmap_selection,
                   category_profit_selection, channel_month_pivot, channel_margin_pivot,
                   category_item_rollup, spice_share_pivot, weekday_daypart_counts, event_totals_pivot,
                   loyalty_totals_pivot]),
        ("scenarios", [storefront_day_profit, building_blocks, labor_rate_sensitivity, attendance_scenarios,
                       attendance_summary, what_if_wage_attendance, baseline_contribution, scenario_plan, sensitivity_summary,
                       storefront_weekday_economics, late_night_economics, storefront_opening_hours, staffing_pilot_result]),
        ("statistics", [weekday_breakeven, loyalty_repeat_ztest, event_prep_busy_quiet, claim_tests]),
        ("insights", [drink_attach_rate, customer_id_capture, hot_share_by_context, channel_mix_insights,
                      menu_insights, loyalty_insights, peak_demand_insights, event_prep_load,
                      event_gp_cross_check, sensitivity_sanity_checks, insight_metrics]),
    ]


def refresh_stages(spark: SparkSession, base: str, folder: str) -> list:
    """The outputs of a full refresh to ``folder``, stage by stage, each as (name, builder).

    The first stage writes the lines joined with their orders; later ones read them there.
    """
    def joined() -> Prepared:
        lines = spark.read.parquet(f"{folder}/{order_line_enrichment.__name__}")
        return Prepared.of(base, replace(clean_tables(spark, base), enriched_lines=lines))

    (first, jobs), *later = refresh_jobs()
    return [(first, [(job.__name__, lambda job=job: job(spark, base)) for job in jobs]),
            *((stage, [(job.__name__, lambda job=job: job(spark, joined())) for job in jobs]) for stage, jobs in later)]


def refresh_all(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every clean table and result set of ``base``; one report row per written output."""
    forget(spark, base)
    folder = output_folder(spark, base, "refresh")
    return refresh.run_stages(spark, refresh_stages(spark, base, folder), folder)


def monthly_tables(spark: SparkSession, base: str) -> monthly.MonthlyTables:
    """Clean tables and result sets that ``refresh_all_incremental`` keeps for ``base``."""
    return monthly.MonthlyTables(spark, output_folder(spark, base, "monthly"))


def refresh_all_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Bring every clean table and result set up to date with the changed order headers; totals of the changed months.

    The results lie apart from those of ``refresh_all`` and are read with ``monthly_tables(spark, base).output(name)``.
    """
    read = {f"{name}.parquet" for name in ("raw_orders", "raw_order_items", "raw_customers", "menu", "spice_levels", "event_calendar", "order_changes")}
    files = {f: list(v) for f, v in sorted(input_files(spark, base).items()) if read & set(f.split("/"))}
    headers = {f for f in files if {"raw_orders.parquet", "order_changes.parquet"} & set(f.split("/"))}
    stages = [(stage, {job.__name__: lambda tables, job=job: job(spark, Prepared.of(base, tables)) for job in jobs}) for stage, jobs in refresh_jobs()]
    return monthly_tables(spark, base).refresh(load_raw(spark, base), read_table(spark, base, "order_changes"), files, headers, stages)


def pos_refresh_all(spark: SparkSession, base: str) -> DataFrame:
    """Import a till export, clean it and write every report and the dashboard payload; one row per output, with a notice where it was skipped.

    Staffing and event scenarios compare a storefront with events, so they are skipped unless both have orders.
    """
    source = Prepared.of(base, pos_clean_tables(spark, base))
    scenarios = [labor_rate_sensitivity, attendance_scenarios, weekday_breakeven, claim_tests, scenario_plan]
    always = [clean_orders, clean_order_items, clean_customers, clean_events, *report_jobs()]
    sold = {r["channel"] for r in source.tables.orders.select("channel").distinct().collect()}
    missing = [channel for channel in ("Storefront", "Vendor Event") if channel not in sold]
    stage = [(job.__name__, lambda job=job: job(spark, source)) for job in always + ([] if missing else scenarios)]
    written = refresh.run_stages(spark, [("reports", stage)], output_folder(spark, base, "pos_refresh"))
    parts = dashboard_parts(spark, source)
    exports.write_payload({name: df for name, df in parts.items() if not (missing and name == "sensitivity")}, output_folder(spark, base, "pos_dashboard"))
    notice = f"skipped: there are no orders of {' and '.join(missing)}"
    skipped = spark.createDataFrame([(job.__name__, "skipped", None, notice) for job in scenarios if missing], "output_name string, status string, rows bigint, notice string")
    return written.select("output_name", F.lit("written").alias("status"), "rows", F.lit(None).cast("string").alias("notice")).unionByName(skipped)


# ---------------------------------------------------------------- streaming

def streaming_channel_day_sales(spark: SparkSession, base: str) -> DataFrame:
    """Channel x day sales maintained from order headers and lines read as streams.

    Runs the stream over everything available now (resuming from its checkpoint
    when run again) and returns the maintained result.
    """
    read = {f: v for f, v in input_files(spark, base).items() if "/raw_order" in f}
    folder, remember = stream_state(spark, output_folder(spark, base, "stream"), read)
    s = ChannelDaySalesStream(spark, folder, read_table(spark, base, "menu"),
                              read_table(spark, base, "spice_levels"), read_table(spark, base, "event_calendar"))
    q = s.start(f"{base.rstrip('/')}/raw_orders.parquet", f"{base.rstrip('/')}/raw_order_items.parquet")
    q.awaitTermination()
    remember()
    return s.result()
