"""SQL predicates for attendance statuses and expressions for attendance rates.

Attendance flags are nullable booleans. A row counts towards a status only when its predicate is
true, so a row with a null ``is_present`` matches no status but is still in the denominator.
"""

from __future__ import annotations

PRESENT = "is_present"
TARDY = "(is_present AND is_tardy)"
ON_TIME = "(is_present AND is_tardy IS NOT TRUE)"
ABSENT = "(NOT is_present)"
UNRECONCILED = "(NOT is_present AND is_unreconciled_absence)"
EXCUSED = "(NOT is_present AND is_excused)"
UNEXCUSED = "(NOT is_present AND NOT is_excused)"

# The statuses to count. Names and order match the snapshot's columns.
DAY_STATUSES = {"present": PRESENT, "tardy": TARDY}
PERIOD_STATUSES = {
    "present": PRESENT,
    "present_tardy": TARDY,
    "present_not_tardy": ON_TIME,
    "absent": ABSENT,
    "absent_unreconciled": UNRECONCILED,
    "absent_excused": EXCUSED,
    "absent_unexcused": UNEXCUSED,
}
RATED_PERIOD_STATUSES = (
    "present",
    "present_tardy",
    "absent",
    "absent_excused",
    "absent_unexcused",
)


def percent(numerator: str, denominator: str) -> str:
    """Build a percentage, rounded half-up to one decimal, or null if ``denominator`` is 0.

    Integer arithmetic rounds ties exactly: 23 of 80 is 28.8, whereas doubles would give 28.7.
    """
    return f"(((2000 * ({numerator}) + ({denominator})) DIV nullif(2 * ({denominator}), 0)) / 10D)"


def percent_of_rows(status: str, among: str = "true") -> str:
    """Build an aggregate for the percentage of rows matching ``among`` that have ``status``."""
    return percent(f"count_if({among} AND {status})", f"count_if({among})")
