"""Staffing and event scenarios: building blocks, wage and attendance grids, what-if,
baseline contribution and the improvement plan.

Everything starts from two small aggregates of the clean orders: one row per
storefront trading day and one row per sold event. Grids are cross joins of those
aggregates with a literal parameter table, never driver loops.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.config import ATTENDANCE_GRID, DEFAULT_COSTS, VERDICT_REVIEW, WAGE_GRID, CostAssumptions
from tillsight.functions.numeric import dbl, round_int
from tillsight.plans.reports import event_figures, verdict


def storefront_days(orders: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """One row per storefront trading day: orders, gross profit and late-night profit."""
    late = F.col("hour") >= costs.late_night_from_hour
    return (orders.filter(F.col("channel") == "Storefront")
            .groupBy("order_date", "day_of_week_num", "day_of_week")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("gross_profit").cast("decimal(28,2)").alias("gross_profit"),
                 F.coalesce(F.sum(F.when(late, F.col("gross_profit"))), F.lit(0)).cast("decimal(28,2)").alias("late_gp"),
                 F.count_if(late).alias("_late_orders")))


def storefront_day_profit(orders: DataFrame) -> DataFrame:
    """Gross profit of each storefront trading day."""
    return storefront_days(orders).drop("_late_orders")


def event_blocks(orders: DataFrame, events: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Sold events at the base wage: gross profit, fee, staff and costs."""
    return event_figures(orders, events, costs.hourly_wage, costs)


def building_blocks(orders: DataFrame, events: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """One row of storefront day figures and sold-event totals that the scenarios start from."""
    d = storefront_days(orders, costs)
    tw = F.col("day_of_week_num").isin(1, 2)
    sf = d.agg(
        F.count(F.lit(1)).alias("storefront_days"),
        F.sum("gross_profit").cast("decimal(28,2)").alias("storefront_gp"),
        F.count_if(tw).alias("tue_wed_days"),
        F.coalesce(F.sum(F.when(tw, F.col("gross_profit"))), F.lit(0)).cast("decimal(28,2)").alias("tue_wed_gp"),
        F.avg(F.when(tw, dbl("gross_profit"))).alias("tue_wed_mean_gp"),
        F.count_if(F.col("day_of_week_num") == 3).alias("thursday_days"),
        F.count_if(F.col("day_of_week_num").isin(4, 5)).alias("fri_sat_nights"),
        F.coalesce(F.sum("late_gp"), F.lit(0)).cast("decimal(28,2)").alias("late_gp"),
        F.count_if(F.col("_late_orders") > 0).alias("late_nights"))
    ev = event_blocks(orders, events, costs).agg(
        F.sum("staff_cost").alias("event_staff_cost"),
        F.sum("booth_fee").cast("bigint").alias("event_booth_fees"),
        F.sum("net_profit").alias("event_net_profit"))
    return sf.crossJoin(ev).select(
        *[F.col(c).cast("bigint").alias(c) for c in ["storefront_days"]], "storefront_gp",
        F.col("tue_wed_days").cast("bigint").alias("tue_wed_days"), "tue_wed_gp", "tue_wed_mean_gp",
        F.col("thursday_days").cast("bigint").alias("thursday_days"),
        F.col("fri_sat_nights").cast("bigint").alias("fri_sat_nights"), "late_gp",
        F.col("late_nights").cast("bigint").alias("late_nights"),
        "event_staff_cost", "event_booth_fees", "event_net_profit")


def _expand(df: DataFrame, name: str, values: list) -> DataFrame:
    """Repeat every row once per parameter value (a fixed, small grid), as column ``name``."""
    return df.select("*", F.explode(F.array(*[F.lit(float(v)) for v in values])).alias(name))


def _events_at(ev: DataFrame, wage: F.Column, change: F.Column, costs: CostAssumptions) -> dict[str, F.Column]:
    staff = F.col("staff_count") * F.col("event_days") * F.lit(costs.event_hours_per_staff_day) * wage
    net = dbl("gross_profit") * (F.lit(1.0) + change / F.lit(100.0)) - F.col("booth_fee") - staff
    return {"staff": staff, "net": net, "roi": F.try_divide(net, F.col("booth_fee") + staff)}


def labor_rate_sensitivity(orders: DataFrame, events: DataFrame, wages: list[int] | None = None,
                           costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Savings, storefront contribution and event returns across hourly wages."""
    wages = WAGE_GRID if wages is None else wages
    b = building_blocks(orders, events, costs)
    ev = event_blocks(orders, events, costs).select("gross_profit", "booth_fee", "staff_count", "event_days")
    x = _events_at(ev, F.col("hourly_wage"), F.lit(0.0), costs)
    per_wage = (_expand(ev, "hourly_wage", wages).select("hourly_wage", x["roi"].alias("roi"))
                .groupBy("hourly_wage")
                .agg(F.count_if(F.col("roi") < costs.roi_keep).alias("events_needing_review"),
                     F.min("roi").alias("_lo"), F.max("roi").alias("_hi")))
    w = F.col("hourly_wage")
    sf_hours = F.lit(costs.storefront_crew) * (F.lit(costs.storefront_hours_per_day) * F.col("storefront_days")
                                               + F.lit(costs.storefront_extra_hours_fri_sat) * F.col("fri_sat_nights"))
    late_hours = costs.storefront_crew * costs.storefront_extra_hours_fri_sat
    day_cost = costs.storefront_crew * costs.storefront_hours_per_day
    return (_expand(b, "hourly_wage", wages).join(per_wage, "hourly_wage", "left")
            .select(w.cast("int").alias("hourly_wage"),
                    round_int(F.col("tue_wed_days") * F.lit(costs.storefront_hours_per_day) * w).alias("tue_wed_savings"),
                    round_int(F.col("thursday_days") * F.lit(costs.storefront_hours_per_day) * w).alias("thursday_extra_savings"),
                    (F.col("tue_wed_mean_gp") < F.lit(day_cost) * w).alias("tue_wed_below_crew_cost"),
                    round_int(F.lit(late_hours) * w * F.col("late_nights") - dbl("late_gp")).alias("late_night_shortfall"),
                    round_int(dbl("storefront_gp") - sf_hours * w).alias("storefront_contribution"),
                    F.coalesce(F.col("events_needing_review"), F.lit(0)).cast("bigint").alias("events_needing_review"),
                    round_int(F.lit(100.0) * F.col("_lo")).alias("lowest_event_roi_pct"),
                    round_int(F.lit(100.0) * F.col("_hi")).alias("highest_event_roi_pct")))


def attendance_nets(orders: DataFrame, events: DataFrame, changes: list[int] | None = None,
                    costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Unrounded net profit and roi of each sold event per attendance change (profit scales, costs fixed)."""
    changes = ATTENDANCE_GRID if changes is None else changes
    ev = event_blocks(orders, events, costs)
    x = _events_at(ev, F.lit(costs.hourly_wage), F.col("attendance_change_pct"), costs)
    return _expand(ev, "attendance_change_pct", changes).select(
        F.col("attendance_change_pct").cast("int").alias("attendance_change_pct"), "event_name",
        x["net"].alias("net"), x["roi"].alias("roi"))


def attendance_scenarios(orders: DataFrame, events: DataFrame, changes: list[int] | None = None,
                         costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Each sold event's net profit, return and verdict if attendance changed by a percentage."""
    n = attendance_nets(orders, events, changes, costs)
    return n.select("attendance_change_pct", "event_name", round_int(F.col("net")).alias("net_profit"),
                    round_int(F.lit(100.0) * F.col("roi")).alias("roi_pct"),
                    verdict(F.col("roi"), costs).alias("verdict"))


def attendance_summary(scenarios: DataFrame) -> DataFrame:
    """Per attendance change: events losing money (rounded net < 0) and events needing review."""
    return (scenarios.groupBy("attendance_change_pct")
            .agg(F.count_if(F.col("net_profit") < 0).alias("events_losing_money"),
                 F.count_if(F.col("verdict") == VERDICT_REVIEW).alias("events_needing_review")))


def what_if_wage_attendance(orders: DataFrame, events: DataFrame, pairs: list[tuple[float, float]],
                            costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Savings, storefront contribution, late shortfall and event counts for chosen (wage, change) pairs."""
    pair_col = F.explode(F.array(*[F.struct(F.lit(float(w)).alias("wage"), F.lit(float(a)).alias("attendance_change_pct"))
                                   for w, a in pairs])).alias("_p")

    def expand(df: DataFrame) -> DataFrame:
        return df.select("*", pair_col).select(*df.columns, "_p.wage", "_p.attendance_change_pct")
    b = building_blocks(orders, events, costs)
    ev = event_blocks(orders, events, costs).select("gross_profit", "booth_fee", "staff_count", "event_days")
    x = _events_at(ev, F.col("wage"), F.col("attendance_change_pct"), costs)
    counts = (expand(ev).select("wage", "attendance_change_pct", x["net"].alias("net"), x["roi"].alias("roi"))
              .groupBy("wage", "attendance_change_pct")
              .agg(F.count_if(F.col("roi") < costs.roi_keep).alias("events_needing_review"),
                   F.count_if(F.col("net") < 0).alias("events_losing_money")))
    w = F.col("wage")
    sf_hours = F.lit(costs.storefront_crew) * (F.lit(costs.storefront_hours_per_day) * F.col("storefront_days")
                                               + F.lit(costs.storefront_extra_hours_fri_sat) * F.col("fri_sat_nights"))
    late_hours = costs.storefront_crew * costs.storefront_extra_hours_fri_sat
    return (expand(b).join(counts, ["wage", "attendance_change_pct"], "left")
            .select("wage", "attendance_change_pct",
                    (F.col("tue_wed_days") * F.lit(costs.storefront_hours_per_day) * w).cast("double").alias("tue_wed_savings"),
                    (dbl("storefront_gp") - sf_hours * w).alias("storefront_contribution"),
                    (F.lit(late_hours) * w * F.col("late_nights") - dbl("late_gp")).alias("late_night_shortfall"),
                    F.coalesce(F.col("events_needing_review"), F.lit(0)).cast("bigint").alias("events_needing_review"),
                    F.coalesce(F.col("events_losing_money"), F.lit(0)).cast("bigint").alias("events_losing_money")))


def baseline_contribution(orders: DataFrame, events: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Whole-business contribution after direct labor and booth costs (sold events only)."""
    b = building_blocks(orders, events, costs)
    gp = orders.agg(F.sum("gross_profit").cast("decimal(28,2)").alias("gross_profit"),
                    F.countDistinct(F.when(F.col("channel") == "Night Market", F.col("order_date"))).alias("_nm_days"))
    wage = costs.hourly_wage
    sf_labor = (F.lit(costs.storefront_crew) * (F.lit(costs.storefront_hours_per_day) * F.col("storefront_days")
                + F.lit(costs.storefront_extra_hours_fri_sat) * F.col("fri_sat_nights")) * F.lit(wage)).cast("double")
    ev_costs = (F.coalesce(F.col("event_staff_cost"), F.lit(0.0)) + F.coalesce(F.col("event_booth_fees"), F.lit(0))).cast("double")
    nm = (F.lit(costs.night_market_crew * costs.night_market_hours * wage + costs.night_market_booth_fee)
          * F.col("_nm_days")).cast("double")
    j = gp.crossJoin(b).select("gross_profit", sf_labor.alias("storefront_labor"), ev_costs.alias("event_costs"),
                               nm.alias("night_market_costs"))
    return j.select("*", (dbl("gross_profit") - F.coalesce(F.col("storefront_labor"), F.lit(0.0))
                          - F.col("event_costs") - F.col("night_market_costs")).alias("baseline_contribution"))


def scenario_plan(orders: DataFrame, items: DataFrame, events: DataFrame,
                  costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Five improvement levers under worst, typical and best cases, their total and % of baseline."""
    wage = costs.hourly_wage
    b = building_blocks(orders, events, costs)
    ev = event_blocks(orders, events, costs)
    strong = F.col("roi") >= costs.roi_priority
    top3 = F.row_number().over(Window.partitionBy(strong).orderBy(F.desc("net_profit")))
    evr = ev.select("net_profit", strong.alias("_strong"), top3.alias("_pos"))
    e = evr.agg(
        F.coalesce(F.sum(F.when(~F.col("_strong"), F.col("net_profit"))), F.lit(0.0)).alias("_weak_net"),
        F.count_if(~F.col("_strong")).alias("_weak_n"),
        F.median(F.when(F.col("_strong"), F.col("net_profit"))).alias("_med"),
        F.median(F.when(F.col("_strong") & (F.col("_pos") <= 3), F.col("net_profit"))).alias("_med3"))
    drinks = F.col("category") == "Drinks"
    wings = (F.col("category") == "Wings") | (F.col("item_name") == "Wing Combo")
    it = items.agg(
        F.try_divide(F.sum(F.when(drinks, dbl("line_profit"))), F.sum(F.when(drinks, F.col("quantity"))).cast("double")).alias("_drink_unit"),
        F.sum(F.when(wings, F.col("quantity"))).cast("double").alias("_wing_units"),
        F.sum(F.when(wings, dbl("line_profit"))).alias("_wing_profit"))
    n = orders.agg(F.count(F.lit(1)).cast("double").alias("_orders"))
    base = baseline_contribution(orders, events, costs).select("baseline_contribution")
    one = b.crossJoin(e).crossJoin(it).crossJoin(n).crossJoin(base)

    weak_net, has_weak = F.col("_weak_net"), F.col("_weak_n") > 0
    ev_lever = [-weak_net + F.lit(0.0),
                F.when(has_weak, F.lit(2.0) * F.col("_med") - weak_net).otherwise(F.lit(0.0)),
                F.when(has_weak, F.lit(2.0) * F.col("_med3") - weak_net).otherwise(F.lit(0.0))]
    full = F.col("tue_wed_days") * F.lit(costs.storefront_hours_per_day * wage)
    tw = dbl("tue_wed_gp")
    staff = [full - F.lit(0.10) * tw, full - F.lit(0.03) * tw, full + F.lit(0.0)]
    drink = [F.lit(0.0), F.col("_orders") * F.lit(0.04) * F.col("_drink_unit"),
             F.col("_orders") * F.lit(0.07) * F.col("_drink_unit")]
    u = F.col("_wing_units")
    p = F.try_divide(F.col("_wing_profit"), u)

    def wing_gain(v: float):
        return u * F.lit(1.0 - v) * (p + F.lit(1.0)) - u * p
    wing = [wing_gain(0.15), wing_gain(0.05), wing_gain(0.0)]
    late_full = F.col("late_nights") * F.lit(costs.storefront_extra_hours_fri_sat * wage)
    lg = dbl("late_gp")
    late = [late_full - F.lit(0.10) * lg, late_full - F.lit(0.03) * lg, late_full + F.lit(0.0)]
    levers = [("events", ev_lever), ("staff", staff), ("drinks", drink), ("wings", wing), ("late", late)]

    cases = ["worst_case", "typical_case", "best_case"]
    rows = [F.struct(F.lit(name).alias("lever"), *[v.cast("double").alias(c) for v, c in zip(vals, cases)])
            for name, vals in levers]
    totals = [F.round(reduce(lambda a, b_: a + b_, [vals[i] for _, vals in levers]), 0) for i in range(3)]
    rows.append(F.struct(F.lit("TOTAL").alias("lever"), *[t.alias(c) for t, c in zip(totals, cases)]))
    rows.append(F.struct(F.lit("PCT_OF_BASELINE").alias("lever"),
                         *[F.round(F.lit(100.0) * F.try_divide(t, F.col("baseline_contribution")), 1).alias(c)
                           for t, c in zip(totals, cases)]))
    out = one.select(F.inline(F.array(*rows)))
    keep = F.col("lever").isin("TOTAL", "PCT_OF_BASELINE")
    return out.select("lever", *[F.when(keep, F.col(c)).otherwise(F.round(F.col(c), 0)).alias(c) for c in cases])


def storefront_weekday_economics(days: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Mean storefront daily profit per weekday against the crew day, with mid-week and Thursday savings."""
    crew_day = costs.storefront_crew * costs.storefront_hours_per_day * costs.hourly_wage
    one_fewer = costs.storefront_hours_per_day * costs.hourly_wage
    per = days.groupBy("day_of_week_num").agg(F.count(F.lit(1)).alias("days"), F.avg(dbl("gross_profit")).alias("mean_gp"))
    s = days.agg(F.count_if(F.col("day_of_week_num").isin(1, 2)).alias("_mid"),
                 F.count_if(F.col("day_of_week_num") == 3).alias("_thu"))
    return per.crossJoin(s).select(
        F.col("day_of_week_num").cast("int").alias("day_of_week_num"), "days", "mean_gp",
        (F.col("mean_gp") - F.lit(crew_day)).alias("gap_to_crew_cost"),
        F.round(F.lit(one_fewer) * F.col("_mid"), 0).cast("bigint").alias("midweek_savings"),
        F.round(F.lit(one_fewer) * F.col("_thu"), 0).cast("bigint").alias("thursday_extra"))


def late_night_economics(orders: DataFrame, costs: CostAssumptions = DEFAULT_COSTS) -> DataFrame:
    """Storefront late-night profit, nights open late, late crew labor and the shortfall."""
    late = orders.filter((F.col("channel") == "Storefront") & (F.col("hour") >= costs.late_night_from_hour))
    per_night = costs.storefront_crew * costs.storefront_extra_hours_fri_sat * costs.hourly_wage
    g = late.agg(F.coalesce(F.sum("gross_profit"), F.lit(0)).cast("decimal(28,2)").alias("late_gp"),
                 F.countDistinct("order_date").alias("late_nights"))
    return g.select("late_gp", "late_nights", (F.lit(per_night) * F.col("late_nights")).alias("late_labor"),
                    (F.lit(per_night) * F.col("late_nights") - dbl("late_gp")).alias("shortfall"))
