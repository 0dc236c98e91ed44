"""Build daily attendance facts: enrolment, presence and tardiness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.dates import ALL_DATES, DateRange, get_as_of_date
from rollbook.functions.expressions import column_map, literal, aliased_columns, is_in
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.feeds import filter_records_by_date
from rollbook.sources.inputs import Inputs
from rollbook.sources.schemas import DAY_FACTS, FEED_KEY, SITE_DAY
from rollbook.sources.sizing import hint_sort_merge, estimate_task_count

# All school types except middle school, including unknown types, use the high-school calendar.
_IS_EXPEDITIONS = (
    "if(school_type = 'middle_school', is_ms_expeditions, is_hs_expeditions)"
)

# Dates are packed into 64-day bitmasks. These give a date's bucket start and its bit in the mask.
DATE_BUCKET = "unix_date(school_date) & -64"
DAY_BIT = "shiftleft(1L, unix_date(school_date) & 63)"
_FLAG_VALUES = ("true", "false", "null")


def filter_roster(
    roster: DataFrame, dates: DateRange = ALL_DATES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the roster rows in ``dates`` whose state exactly matches one of ``policy.states``."""
    return roster.filter(f"{is_in('state', policy.states)} AND {dates.covers()}")


def get_enrolments(
    roster: DataFrame,
    calendar: SchoolCalendar,
    dates: DateRange = ALL_DATES,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Join roster rows to each distinct open calendar row and add ``is_expeditions``."""
    return (
        filter_roster(roster, dates, policy)
        .join(calendar.lookup(calendar.sessions(dates), dates), SITE_DAY)
        .selectExpr(*roster.columns, f"{_IS_EXPEDITIONS} AS is_expeditions")
    )


def derive_reported_presence(
    feeds: DataFrame, dates: DateRange = ALL_DATES, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Derive each dated feed record's ``is_present`` from its state's rule; null if unmeasured."""
    when_clauses = " ".join(
        f"WHEN {literal(state)} THEN {rule}"
        for state, rule in policy.presence_rules.items()
    )
    is_present = f"CASE state {when_clauses} END AS is_present"
    return filter_records_by_date(feeds, dates).selectExpr(
        "state", "sis_student_id", "school_date", is_present
    )


def join_feed_reports(
    enrolments: DataFrame, reports: DataFrame, join_keys: Sequence[str] = FEED_KEY
) -> DataFrame:
    """Left-join enrolments to feed ``reports``, by default on state student id and date.

    Enrolments with a null ``sis_student_id`` never match, so they are salted by student to avoid
    skew. The salt is never constant, so both sides use plain shuffles whose hot keys can be split.
    """

    def add_salt(df: DataFrame, null_key_salt: str) -> DataFrame:
        return df.selectExpr(
            "*", f"if(sis_student_id IS NULL, {null_key_salt}, hash(state)) AS salt"
        )

    salted_enrolments = add_salt(enrolments, "hash(student_id)")
    salted_reports = add_salt(reports, "NULL")
    return salted_enrolments.join(
        hint_sort_merge(salted_reports), [*join_keys, "salt"], "left"
    ).drop("salt")


def get_first_period_marks(
    periods: DataFrame, calendar: SchoolCalendar, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return the period 1 tardy flags at open sites, with no fallback to other periods."""
    return (
        periods.filter(
            f"period_order = 1 AND student_id IS NOT NULL AND {dates.covers()}"
        )
        .join(calendar.lookup(calendar.open_days(dates), dates), SITE_DAY, "left_semi")
        .selectExpr("school_date", "student_id", "site_id", "is_tardy")
    )


def build_day_facts(
    inputs: Inputs, dates: DateRange = ALL_DATES, processing_date: date | None = None
) -> DataFrame:
    """Build the distinct day facts, including ``state``, for every enrolment in ``dates``.

    Presence is null without a feed record. Tardiness is null without a first-period mark, which
    may come from any open site. Identical source rows are deduplicated, while conflicting rows each
    produce a fact. ``as_of`` is the day before ``processing_date``, which defaults to today.

    Each join input is pre-aggregated into date bitmasks, one row per key and date bucket. This
    avoids shuffling duplicates to a single task and gives each enrolment at most one match per
    join. A state student id shared by many students can still skew the first join; adaptive query
    execution splits that key. Facts are unpacked after the final shuffle, partitioned by student.
    """
    calendar, policy = inputs.calendar, inputs.policy
    state_id_cols = ["sis_student_id", "state"]
    presence_masks = _pack_flag(
        derive_reported_presence(inputs.feeds, dates, policy),
        state_id_cols,
        "is_present",
    )
    first_period_marks = get_first_period_marks(inputs.periods, calendar, dates)
    tardy_masks = _pack_flag(first_period_marks, ["student_id"], "is_tardy")
    constant_cols = column_map(
        as_of=literal(get_as_of_date(processing_date)),
        is_unreconciled_absence="boolean(NULL)",
        is_excused="boolean(NULL)",
    )
    enrolments = get_enrolments(inputs.roster, calendar, dates, policy)
    group_cols = enrolments.drop("school_type", "school_date", "sis_student_id").columns
    enrolment_masks = enrolments.groupBy(
        *group_cols, "sis_student_id", *aliased_columns(run=DATE_BUCKET)
    ).agg(*aliased_columns(days=f"bit_or({DAY_BIT})"))
    return (
        join_feed_reports(enrolment_masks, presence_masks, [*state_id_cols, "run"])
        .join(hint_sort_merge(tardy_masks), ["student_id", "run"], "left")
        .repartition(
            estimate_task_count(filter_roster(inputs.roster, dates, policy)),
            "student_id",
        )
        .groupBy(*group_cols, "run")
        .agg(
            *aliased_columns(
                days="bit_or(days)",
                **_day_masks_by_flag("is_present"),
                **_day_masks_by_flag("is_tardy"),
            )
        )
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(days, place) = 1")
        .transform(_unpack_flag, "is_present")
        .transform(_unpack_flag, "is_tardy")
        .withColumns(
            constant_cols | column_map(school_date="date_from_unix_date(run + place)")
        )
        .selectExpr("state", *DAY_FACTS.names)
    )


def _pack_flag(df: DataFrame, key_cols: Sequence[str], flag: str) -> DataFrame:
    """Aggregate rows by key and date bucket into one date bitmask per value of ``flag``."""
    mask_exprs = {
        f"{flag}_{v}": f"bit_or(if({flag} <=> {v}, {DAY_BIT}, 0))" for v in _FLAG_VALUES
    }
    return df.groupBy(*key_cols, *aliased_columns(run=DATE_BUCKET)).agg(
        *aliased_columns(**mask_exprs)
    )


def _day_masks_by_flag(flag: str) -> dict[str, str]:
    """Return bitmask aggregates of enrolled ``days`` per flag value; unreported days count as null."""
    true_mask, false_mask, null_mask = (
        f"coalesce({flag}_{value}, 0)" for value in _FLAG_VALUES
    )
    masks = zip(
        _FLAG_VALUES,
        (true_mask, false_mask, f"({null_mask} | ~({true_mask} | {false_mask}))"),
    )
    return {f"{flag}_{value}": f"bit_or(days & {mask})" for value, mask in masks}


def _unpack_flag(days: DataFrame, flag: str) -> DataFrame:
    """Explode each day into one row per flag value whose bitmask has bit ``place`` set."""
    mask_structs = ", ".join(
        f"struct(boolean({v}) AS value, {flag}_{v} AS bits)" for v in _FLAG_VALUES
    )
    return (
        days.selectExpr("*", f"inline(array({mask_structs})) AS ({flag}, bits)")
        .filter("bit_get(bits, place) = 1")
        .drop("bits")
    )
