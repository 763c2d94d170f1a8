"""The game's standard sources and parameters, kept out of the generic operators."""

from __future__ import annotations

from ..functions.numbers import plain_decimal
from ..operators.features import Source, weekly_intervals
from ..sources.tables import Tables

CHURN_WINDOW = ("2019-09-01", "2019-10-01")  # [start, end) of the churn window
AGE_AS_OF = "2019-12-01"                     # fixed date ages are measured at
LOG_SPAN = ("2019-06-01", "2019-11-30")      # first and last day the daily logs cover
SEED = 42
WEEKS = weekly_intervals(7, 4)               # (1,7), (8,14), (15,21), (22,28)

# Dynamic sources of the wide dataset and the metrics averaged from each, in output order.
DAILY_SOURCES = [
    ("logins", "daily_logins", ("disconnect_amt", "session_amt")),
    ("reports", "daily_reports", ("reports_amt",)),
    ("abusers", "daily_abusers", ("sess_with_abusers_amt",)),
    ("shop", "daily_shop", ("silver_spent", "gold_spent")),
    ("payments", "payment_days", ("pay_amt", "trans_amt")),
]

PROFILE_COLUMNS = ["age", "gender", "days_between_reg_fl", "days_between_fl_df", "has_return_date",
                   "has_phone_number", "core_type_nm"]


def daily_sources(t: Tables) -> list[Source]:
    """The standard dynamic sources; ``silver_spent`` is stored as text and parsed here."""
    out = []
    for name, table, metrics in DAILY_SOURCES:
        cast = {"silver_spent": plain_decimal} if "silver_spent" in metrics else None
        out.append(Source(name, t.get(table), metrics, cast))
    return out
