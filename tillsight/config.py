"""Business constants: official label spellings, cost assumptions and fixed domains.

These values define the metrics, so every job reads them from here rather than
repeating literals.
"""

from __future__ import annotations

from dataclasses import dataclass

# Official spellings of the order labels, in display order.
CHANNELS = ["Storefront", "Night Market", "Vendor Event"]
PAYMENT_METHODS = ["Card", "Cash", "Apple Pay", "Online"]
ORDER_TYPES = ["Dine-in", "Takeout", "Delivery App"]

# Spice levels by heat rank 0..5 (level_id is heat rank + 1 in the standard table).
SPICE_LEVELS = ["No Heat", "Mild", "Medium", "Hot", "Extra Hot", "Reaper"]

# Weekday names, Monday = 0.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Dayparts by hour of day (inclusive upper bounds): <=10 Early, 11-13 Lunch,
# 14-16 Afternoon, 17-20 Dinner, 21-23 Late Night.
DAYPARTS = [(10, "Early"), (13, "Lunch"), (16, "Afternoon"), (20, "Dinner"), (23, "Late Night")]

# Hours a dashboard always shows, even when empty.
DASHBOARD_HOURS = list(range(11, 24))

# ZIP codes that belong to Ventura County; any other valid five-digit ZIP is Los Angeles.
VENTURA_ZIPS = ["93001", "93003", "93004", "93010", "93012", "93030", "93033", "93035", "93036",
                "93060", "93065", "93063", "91360", "91362", "91320", "93021", "93015"]

# Prep times outside (0, PREP_MAX] minutes are impossible and become NULL.
PREP_MAX_MINUTES = 120.0
PREP_SLOW_MINUTES = 15.0

# Hourly order volume buckets for kitchen load: (upper bound inclusive, order, label).
VOLUME_BUCKETS = [(10, 1, "1-10 orders/hr"), (20, 2, "11-20"), (40, 3, "21-40"), (60, 4, "41-60")]
VOLUME_TOP_BUCKET = (5, "61+")


@dataclass(frozen=True)
class CostAssumptions:
    """Direct labor and booth cost rules used by scorecards and scenarios."""

    hourly_wage: float = 22.0
    storefront_crew: int = 3
    storefront_hours_per_day: float = 10.0
    storefront_extra_hours_fri_sat: float = 2.5
    night_market_crew: int = 3
    night_market_hours: float = 6.0
    night_market_booth_fee: float = 85.0
    event_hours_per_staff_day: float = 10.0
    late_night_from_hour: int = 21
    # Event verdict thresholds on return on investment (net / cost).
    roi_priority: float = 3.0
    roi_keep: float = 1.0


DEFAULT_COSTS = CostAssumptions()

# Grids of the sensitivity analysis.
WAGE_GRID = [16, 18, 20, 22, 24, 26, 28]
ATTENDANCE_GRID = [-30, -20, -10, 0, 10, 20]

# Bootstrap settings: with so many draws the ends of an interval are off by about 0.02 standard errors.
BOOTSTRAP_DRAWS = 20_000
BOOTSTRAP_DIFF_DRAWS = 20_000
BOOTSTRAP_SEED = 42

# Verdict labels.
VERDICT_PRIORITY = "KEEP - priority"
VERDICT_KEEP = "KEEP"
VERDICT_REVIEW = "REVIEW / DROP"
