"""Resolve period marks to their latest version after corrections.

A mark is keyed by student, site, date and class period. A correction is another row with the same
key and a later ``as_of``. Rows with the same ``as_of`` may still conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.sources.schemas import ENROLLED_DAY, MARK_KEY, PERIODS, STUDENT_DAY
from rollbook.sources.sizing import estimate_task_count

HAS_MARK_KEY = all_not_null(*MARK_KEY)

# Encode the four flags as a base-3 integer (81 values) ordered by precedence: true > false > null.
_FLAG_WEIGHTS = {
    "is_present": 27,
    "is_tardy": 9,
    "is_excused": 3,
    "is_unreconciled_absence": 1,
}
_ENCODED_FLAGS = " + ".join(
    f"{weight} * coalesce(int({flag}) + 1, 0)" for flag, weight in _FLAG_WEIGHTS.items()
)

# The arrival date in days since the epoch. A null date sorts before all others.
_ARRIVAL_DAY = "coalesce(bigint(unix_date(as_of)), -4294967296)"

# The sort key for versions of a mark. The key modulo 81 gives the encoded flags.
_VERSION_KEY = f"(81 * {_ARRIVAL_DAY} + {_ENCODED_FLAGS})"

# Must be a power of two so that a period's low bits give its position in the bitmask.
_PACK_SIZE = 16


def get_latest_marks(periods: DataFrame) -> DataFrame:
    """Deduplicate to the latest full row per mark, breaking ties by column values.

    The ordering is total, so the result does not depend on how rows are split across loads. Rows
    are compared by a numeric key, with academic year as the final tiebreaker, because a numeric
    maximum uses hash aggregation while a struct maximum would sort the whole table.
    """
    sort_key = f"{_VERSION_KEY} * {10**20}BD + coalesce(academic_year + {10**19}BD, 0)"
    latest_df = (
        periods.filter(HAS_MARK_KEY)
        .groupBy(MARK_KEY)
        .agg(
            *aliased_columns(
                standing=f"max({_VERSION_KEY})",
                academic_year=f"max_by(academic_year, {sort_key})",
            )
        )
    )
    return _decode_version_key(latest_df).selectExpr(*PERIODS.names)


def pack_marks(periods: DataFrame) -> DataFrame:
    """Pack periods with the same student, site, date, ``as_of`` and flags into a bitmask.

    A student-day usually shuffles as one narrow row. Duplicates, the academic year label and rows
    with an incomplete key are dropped, since they do not affect a mark's resolved status.
    """
    return (
        periods.filter(HAS_MARK_KEY)
        .groupBy(
            *ENROLLED_DAY,
            *aliased_columns(
                standing=_VERSION_KEY, start=f"period_order & -{_PACK_SIZE}"
            ),
        )
        .agg(
            *aliased_columns(
                places=f"bit_or(shiftleft(1, int(period_order & {_PACK_SIZE - 1})))"
            )
        )
    )


def unpack_marks(packed_df: DataFrame) -> DataFrame:
    """Expand :func:`pack_marks` output into distinct period rows, preserving partitioning."""
    return (
        _decode_version_key(packed_df)
        .selectExpr("*", f"explode(sequence(0, {_PACK_SIZE - 1})) AS place")
        .filter("bit_get(places, place) = 1")
        .selectExpr(
            "* EXCEPT (standing, start, places, place)", "start + place AS period_order"
        )
    )


def aggregate_marks(periods: DataFrame, **agg_exprs: str) -> DataFrame:
    """Aggregate to one row per mark using :func:`any_latest` and :func:`all_latest` expressions."""
    return (
        periods.filter(HAS_MARK_KEY)
        .groupBy(MARK_KEY)
        .agg(*aliased_columns(**agg_exprs))
    )


def filter_days_with_status(periods: DataFrame, status: str) -> DataFrame:
    """Return the unpacked marks for student-days where any row matches ``status``.

    Absences are only a few percent of all marks, so this avoids resolving most of the rest. The
    filter runs before unpacking, and the result is partitioned by student and date.
    """
    packed_df = _decode_version_key(
        pack_marks(periods).repartition(estimate_task_count(periods), *STUDENT_DAY)
    )
    has_status = f"max({status}) OVER (PARTITION BY {', '.join(STUDENT_DAY)})"
    matched_df = packed_df.withColumns(column_map(is_wanted=has_status)).filter(
        "is_wanted"
    )
    return unpack_marks(matched_df.drop("is_wanted"))


def max_latest(score: str) -> str:
    """Build an aggregate for a mark's maximum ``score`` (0 to 3) at its latest ``as_of``.

    Encoding the arrival date and score in one integer keeps the aggregation hash-based; a struct
    maximum would sort the whole table.
    """
    return f"pmod(max(4 * {_ARRIVAL_DAY} + {score}), 4)"


def any_latest(predicate: str) -> str:
    """Build an aggregate testing if any row at a mark's latest ``as_of`` matches ``predicate``."""
    return f"({max_latest(f'if({predicate}, 1, 0)')} = 1)"


def all_latest(predicate: str) -> str:
    """Build an aggregate testing if all rows at a mark's latest ``as_of`` match ``predicate``."""
    return f"(NOT {any_latest(f'({predicate}) IS NOT TRUE')})"


def latest_value(among: str = "true") -> str:
    """Build an aggregate for the encoded flags of a mark's latest row matching ``among``."""
    return f"pmod(max(if({among}, {_VERSION_KEY}, NULL)), 81)"


def earliest_value() -> str:
    """Build an aggregate like :func:`latest_value`, but for the mark's earliest ``as_of``."""
    return f"pmod(max({_ENCODED_FLAGS} - 81 * {_ARRIVAL_DAY}), 81)"


def is_absent_value(encoded_flags: str) -> str:
    """Return a SQL predicate testing whether ``encoded_flags`` represents an absence."""
    return f"({encoded_flags} DIV {_FLAG_WEIGHTS['is_present']} = 1)"


def normalize_value(encoded_flags: str) -> str:
    """Build an expression that normalizes encoded flags so equivalent marks compare equal.

    Null flags are treated as false. The tardy flag applies only when present and the excuse flags
    only when absent. The result is null if attendance was not recorded.
    """
    present, tardy, excused, unreconciled = (
        f"int({encoded_flags} DIV {weight} % 3 = 2)"
        for weight in _FLAG_WEIGHTS.values()
    )
    return (
        f"CASE WHEN {present} = 1 THEN {tardy}"
        f" WHEN {is_absent_value(encoded_flags)} THEN 2 + {excused} + 2 * {unreconciled} END"
    )


def _decode_version_key(df: DataFrame) -> DataFrame:
    """Decode the version key in ``standing`` into ``as_of`` and the flag columns."""
    arrival_day = "try_cast((standing - pmod(standing, 81)) DIV 81 AS INT)"
    flag_exprs = {
        flag: f"boolean(nullif(pmod(standing, 81) DIV {weight} % 3, 0) - 1)"
        for flag, weight in _FLAG_WEIGHTS.items()
    }
    return df.withColumns(
        column_map(as_of=f"date_from_unix_date({arrival_day})", **flag_exprs)
    )
