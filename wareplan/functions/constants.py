"""Planning constants: the network, its activities and product categories.

These are the default parameter values of the planning jobs; every job
takes them as arguments so a caller can plan another network or window.
"""

from __future__ import annotations

import datetime as dt

# Sites of the planned network, as text ids.
PLANNED_SITES = ["1", "15", "17", "28", "5", "ECR", "42", "335"]
# Sites the labor extract covers (the planned network without 42 and 335).
LABOR_SITES = ["1", "15", "17", "28", "5", "ECR"]
# Sites the demand load leaves out.
DEMAND_EXCLUDED_SITES = ["C", "60", "215", "242"]

# The seven planned activities, in display order, with the flow each belongs to.
ACTIVITY_FLOWS = [
    ("shipping", "outbound"),
    ("ecomm", "outbound"),
    ("cg_receiving", "inbound"),
    ("uph_receiving", "inbound"),
    ("dom_line_clearing", "line_clearing"),
    ("uph_line_clearing", "line_clearing"),
    ("transfer_out", "transfer"),
]
ACTIVITIES = [a for a, _ in ACTIVITY_FLOWS]
FLOWS = ["outbound", "inbound", "line_clearing", "transfer"]

# Product divisions and the category each belongs to (CG casegoods, UPH upholstery).
DIVISION_CATEGORIES = [
    ("DOM_CG", "CG"),
    ("IMP_CG", "CG"),
    ("DOM_BED", "CG"),
    ("IMP_BED", "CG"),
    ("UPH", "UPH"),
    ("IMP_UPH", "UPH"),
]

# Planning clock and windows.
AS_OF = dt.date(2026, 3, 21)
LABOR_START = dt.date(2026, 1, 24)
LABOR_END = dt.date(2026, 3, 22)
INVOICE_MIN_YEAR = 2020
WEEKS_BACK = 6
WEEKS_AHEAD = 24

# What-if space: weekly hours and forecast adjustment in whole percent.
SCENARIO_HOURS = [40, 45, 50, 55]
SCENARIO_ADJ_PCT = [-20, -15, -10, -5, 0, 5, 10, 15, 20]
CAPACITY_HOURS = [40, 45, 50, 55]

# Receipts: cubic feet per container and per truck in and out.
CUBES_PER_CONTAINER = 2400.0
CUBES_PER_TRUCK_IN = 3200.0
CUBES_PER_TRUCK_OUT = 3300.0

# Staffing measures.
DEFAULT_PPH = 15.0
DEFAULT_ABSENTEEISM = 0.10
TURNOVER_RATE = 0.05
TERMINATION_WEEKS_60_DAYS = 8.57
OT_LIMIT = 0.05
SITE_OT_GOAL = 0.0833

# Forecast-accuracy blend weights by category.
CATEGORY_WEIGHTS = {"CG": 0.61, "UPH": 0.39}
