"""Detect class periods whose marks appear defaulted, copied or bulk-edited rather than observed.

A roll is the set of marks for one site, date and period. Each anomaly signal counts events out of
trials and is compared with a baseline rate from the same site and period on all other dates. The
anomaly score is the binomial log-likelihood ratio, so a large roll needs a smaller deviation than a
small one, and a score of ``s`` has probability at most ``exp(-s)`` under the baseline rate.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import ABSENT, PRESENT, TARDY
from rollbook.functions.expressions import column_map, all_not_null, aliased_columns
from rollbook.operators.day_facts import filter_roster, derive_reported_presence
from rollbook.operators.marks import (
    HAS_MARK_KEY,
    earliest_value,
    max_latest,
    aggregate_marks,
    latest_value,
    normalize_value,
    pack_marks,
    is_absent_value,
    unpack_marks,
)
from rollbook.operators.ordering import add_row_numbers
from rollbook.sources.schemas import ENROLLED_DAY, FEED_KEY, SITE_DAY
from rollbook.sources.sizing import materialize_for_join, estimate_task_count, semi_join

_ROLL_KEY = [*SITE_DAY, "period_order"]

# Signal name -> (event count column, trial count column). Rates above the baseline are suspicious.
_SIGNALS = {
    "all_on_time": ("num_on_time", "num_marks"),
    "against_feed": ("num_against_feed", "num_feed_absent"),
    "unchanged": ("num_unchanged", "num_compared"),
    "tardy_again": ("num_tardy_again", "num_tardy_before"),
    "as_yesterday": ("num_as_yesterday", "num_marked_yesterday"),
    "amiss_again": ("num_amiss_again", "num_amiss_yesterday"),
    "edited": ("num_edited", "num_marks"),
    "absences_edited": ("num_absences_edited", "num_first_absent"),
}


class _Pattern(NamedTuple):
    ways: list[
        tuple[str, ...]
    ]  # Signal groups; the pattern's score is the highest group total
    exceptions: (
        str  # SQL for the number of marks in a roll that the pattern does not explain
    )


_PATTERNS = {
    "defaulted": _Pattern([("all_on_time", "against_feed")], "num_marks - num_on_time"),
    "copied": _Pattern(
        [("unchanged", "tardy_again"), ("as_yesterday", "amiss_again")],
        "num_marks - greatest(num_unchanged, num_as_yesterday)",
    ),
    "bulk_edited": _Pattern(
        [("edited",), ("absences_edited",)],
        "least(num_marks - num_edited, num_first_absent + num_edited - 2 * num_absences_edited)",
    ),
}
# A pattern is a candidate label if it reaches this fraction of the roll's highest score.
_CANDIDATE_SCORE_RATIO = 0.2


def rank_rolls(
    periods: DataFrame,
    roster: DataFrame,
    feeds: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Return each roll's signal counts, pattern scores and ``review_rank`` by highest score.

    ``defaulted``
        Unusually many students are on time, including some the state feed reports as absent.
    ``copied``
        Unusually few marks differ from the students' previous period, or from the same period on
        their previous school day, including who was tardy or absent.
    ``bulk_edited``
        Unusually many marks or absences were changed on a later day, even if only their excused
        status changed. Redelivering an unchanged mark or filling in a blank is not an edit.

    Overwriting a roll with a default or a copy also counts as editing it, so ``pattern`` is
    whichever high-scoring pattern explains the most marks.
    """
    return _add_review_rank(_score_rolls(periods, roster, feeds, policy))


def rank_resubmissions(
    resubmissions: DataFrame,
    periods: DataFrame,
    roster: DataFrame,
    feeds: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Rank rolls resubmitted by offices and pending review, as in :func:`rank_rolls`.

    Each roll is scored as if already merged into ``periods``. A restated roll is therefore compared
    with the teacher's original marks, and a backfilled roll with the surrounding days. Rows with an
    incomplete key are ignored, and rolls with no recorded marks are omitted.
    """
    scored = _score_rolls(periods.unionByName(resubmissions), roster, feeds, policy)
    return _add_review_rank(
        semi_join(scored, resubmissions.filter(HAS_MARK_KEY), _ROLL_KEY)
    )


def _score_rolls(
    periods: DataFrame, roster: DataFrame, feeds: DataFrame, policy: Policy
) -> DataFrame:
    score_exprs = {
        f"{pattern}_score": _max_pattern_score(groups)
        for pattern, (groups, _) in _PATTERNS.items()
    }
    return (
        _aggregate_roll_evidence(periods, _find_feed_absences(roster, feeds, policy))
        .withColumns(
            column_map(
                **{f"usual_{signal}": _baseline_rate(signal) for signal in _SIGNALS}
            )
        )
        .withColumns(column_map(**score_exprs))
        .drop(*(f"usual_{signal}" for signal in _SIGNALS))
        .withColumns(column_map(score=f"greatest({', '.join(score_exprs)})"))
        .withColumns(
            column_map(pattern=f"if(score = 0, 'none', {_best_fit_pattern()})")
        )
    )


def _add_review_rank(rolls: DataFrame) -> DataFrame:
    ranked = add_row_numbers(
        rolls, [desc("score"), *map(asc, _ROLL_KEY)], "review_rank"
    )
    leading_cols = [
        "review_rank",
        *_ROLL_KEY,
        "pattern",
        "score",
        *(f"{p}_score" for p in _PATTERNS),
    ]
    return ranked.selectExpr(
        *leading_cols, *(name for name in rolls.columns if name not in leading_cols)
    )


def _find_feed_absences(
    roster: DataFrame, feeds: DataFrame, policy: Policy
) -> DataFrame:
    """Return the student-site-days that every matching feed record reports as absent."""
    absences = (
        derive_reported_presence(feeds, policy=policy)
        .groupBy(FEED_KEY)
        .agg(*aliased_columns(is_feed_absent="NOT max(is_present)"))
        .filter("is_feed_absent")
    )
    return (
        filter_roster(roster, policy=policy)
        .filter(all_not_null(*ENROLLED_DAY))
        .join(materialize_for_join(absences), FEED_KEY)
        .select(*ENROLLED_DAY, "is_feed_absent")
        .distinct()
    )


def _aggregate_roll_evidence(periods: DataFrame, feed_absences: DataFrame) -> DataFrame:
    """Aggregate the event and trial counts for each roll's signals.

    Packed marks are shuffled once by student and site, and that partitioning is reused to resolve
    and compare them. Feed absences share the shuffle as packed rows with no periods.
    """
    mark_priority = f"CASE WHEN {TARDY} THEN 3 WHEN {PRESENT} THEN 2 WHEN {ABSENT} THEN 1 ELSE 0 END"
    resolved_mark = f"elt(int(nullif({max_latest(mark_priority)}, 0)), 'A', 'P', 'T')"
    day_partition = f"PARTITION BY {', '.join(ENROLLED_DAY)}"
    prev_period_mark = f"lag(mark) OVER ({day_partition} ORDER BY period_order)"
    period_partition = "PARTITION BY student_id, site_id, period_order"
    prev_day_mark = f"lag(mark) OVER ({period_partition} ORDER BY school_date)"
    edit_exprs = {
        "is_edited": f"{normalize_value(earliest_value())} != {normalize_value(latest_value())}",
        "was_absent": is_absent_value(earliest_value()),
    }
    packed_marks = (
        pack_marks(periods)
        .unionByName(feed_absences, allowMissingColumns=True)
        .repartition(estimate_task_count(periods), "student_id", "site_id")
        .withColumns(
            column_map(is_feed_absent=f"max(is_feed_absent) OVER ({day_partition})")
        )
    )
    return (
        aggregate_marks(
            unpack_marks(packed_marks),
            mark=resolved_mark,
            is_feed_absent="max(is_feed_absent)",
            **edit_exprs,
        )
        .filter("mark IS NOT NULL")
        .withColumns(column_map(yesterday=prev_day_mark))
        .withColumns(column_map(previous=prev_period_mark))
        .groupBy(_ROLL_KEY)
        .agg(
            *aliased_columns(
                num_marks="count(*)",
                num_on_time="count_if(mark = 'P')",
                num_feed_absent="count_if(is_feed_absent)",
                num_against_feed="count_if(is_feed_absent AND mark != 'A')",
                num_compared="count(previous)",
                num_unchanged="count_if(mark = previous)",
                num_tardy_before="count_if(previous = 'T')",
                num_tardy_again="count_if(previous = 'T' AND mark = 'T')",
                num_marked_yesterday="count(yesterday)",
                num_as_yesterday="count_if(mark = yesterday)",
                num_amiss_yesterday="count_if(yesterday != 'P')",
                num_amiss_again="count_if(yesterday != 'P' AND mark = yesterday)",
                num_edited="count_if(is_edited)",
                num_first_absent="count_if(was_absent)",
                num_absences_edited="count_if(was_absent AND is_edited)",
            )
        )
    )


def _baseline_rate(sign: str) -> str:
    """Return SQL for a signal's rate in the same site and period on all other dates.

    Laplace smoothing keeps the rate strictly between 0 and 1.
    """
    events, trials = _SIGNALS[sign]
    window = "OVER (PARTITION BY site_id, period_order)"
    return f"(sum({events}) {window} - {events} + 1) / (sum({trials}) {window} - {trials} + 2)"


def _best_fit_pattern() -> str:
    candidates = (
        f"if({name}_score >= {_CANDIDATE_SCORE_RATIO} * score,"
        f" struct({num_unexplained} AS exceptions, -{name}_score AS weakness, '{name}' AS name), NULL)"
        for name, (_, num_unexplained) in _PATTERNS.items()
    )
    return f"least({', '.join(candidates)}).name"


def _max_pattern_score(signal_groups: list[tuple[str, ...]]) -> str:
    group_scores = (
        " + ".join(map(_signal_anomaly_score, signals)) for signals in signal_groups
    )
    return f"greatest(0D, {', '.join(group_scores)})"


def _signal_anomaly_score(sign: str) -> str:
    events, trials = _SIGNALS[sign]
    expected = f"({trials} * usual_{sign})"
    non_events = f"({trials} - {events})"
    log_likelihood_ratio = (
        f"{events} * ln({events} / {expected})"
        f" + if({non_events} = 0, 0, {non_events} * ln({non_events} / ({trials} - {expected})))"
    )
    return f"if({events} > {expected}, greatest(0, {log_likelihood_ratio}), 0)"
