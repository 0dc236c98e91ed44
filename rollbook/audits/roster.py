"""Audit the roster for feed mismatches, overlapping enrolments and duplicate student identities."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.expressions import (
    column_map,
    all_not_null,
    literal,
    aliased_columns,
    is_in,
)
from rollbook.operators.components import connected_components
from rollbook.operators.day_facts import filter_roster, derive_reported_presence
from rollbook.sources.calendar import SchoolCalendar
from rollbook.sources.schemas import ENROLLED_DAY, FEED_KEY, SITE_DAY, STUDENT_DAY
from rollbook.sources.sizing import (
    materialize_for_join,
    hint_sort_merge,
    hint_join_by_size,
    semi_join,
)
from rollbook.sources.storage import materialize, materialize_with_metrics


def find_feed_mismatches(
    roster: DataFrame,
    feeds: DataFrame,
    calendar: SchoolCalendar,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find feed keys that are missing, unexpected, shared by students or both present and absent.

    Comparing the min and max student id detects shared keys, so one aggregation handles nearly all
    keys. The distinct student count runs only on the state ids found to be shared.
    """
    expected = (
        filter_roster(roster, policy=policy)
        .join(calendar.lookup(calendar.open_days()), SITE_DAY, "left_semi")
        .selectExpr(*FEED_KEY, "student_id", "true AS is_expected")
    )
    mismatch_type = """CASE
        WHEN num_feed_rows = 0 THEN 'no_feed_row'
        WHEN is_expected IS NULL THEN 'not_expected'
        WHEN is_shared THEN 'shared_id'
        WHEN is_contradictory THEN 'conflict'
    END"""
    mismatches = materialize(
        expected.unionByName(
            derive_reported_presence(feeds, policy=policy), allowMissingColumns=True
        )
        .filter("sis_student_id IS NOT NULL")
        .groupBy(FEED_KEY)
        .agg(
            *aliased_columns(
                has_student="min(student_id) IS NOT NULL",
                is_shared="(min(student_id) != max(student_id)) IS TRUE",
                num_feed_rows="count_if(is_expected IS NULL)",
                is_contradictory="bit_or(shiftleft(1, int(is_present))) = 3",
                is_expected="max(is_expected)",
            )
        )
        .withColumns(column_map(problem=mismatch_type))
        .filter("problem IS NOT NULL")
    )
    shared_keys = mismatches.filter("is_shared")
    student_counts = (
        semi_join(expected, shared_keys, ["state", "sis_student_id"])
        .groupBy(FEED_KEY)
        .agg(*aliased_columns(num_students="count(DISTINCT student_id)"))
    )
    return (
        mismatches.filter("NOT is_shared")
        .withColumns(column_map(num_students="bigint(has_student)"))
        .unionByName(shared_keys.join(hint_sort_merge(student_counts), FEED_KEY))
        .selectExpr(
            "state",
            "sis_student_id",
            "school_date",
            "problem",
            "num_students",
            "num_feed_rows",
        )
    )


def find_overlapping_enrolments(
    roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find pairs of sites at which a student is enrolled on the same dates.

    Single-site days are filtered out first, and days with the same set of sites are aggregated.
    Pairs are then generated once per student and site combination, not per roster row or per day.
    """
    state_index = f"nullif(array_position(array({', '.join(map(literal, policy.states))}), state), 0)"
    enrolments = roster.filter(all_not_null(*ENROLLED_DAY))
    multi_site_days = (
        enrolments.groupBy(STUDENT_DAY)
        .agg(*aliased_columns(is_shared="min(site_id) != max(site_id)"))
        .filter("is_shared")
    )
    site_combinations = (
        semi_join(enrolments, multi_site_days, STUDENT_DAY)
        .groupBy(ENROLLED_DAY)
        .agg(
            *aliased_columns(
                first_state=f"min({state_index})", last_state=f"max({state_index})"
            )
        )
        .groupBy(STUDENT_DAY)
        .agg(
            *aliased_columns(
                sites="sort_array(collect_list(struct(site_id, first_state, last_state)))"
            )
        )
        .groupBy("student_id", "sites")
        .agg(
            *aliased_columns(
                days="count(*)",
                first_date="min(school_date)",
                last_date="max(school_date)",
            )
        )
    )
    is_cross_state = (
        "(a.first_state != b.last_state OR a.last_state != b.first_state) IS TRUE"
    )
    return (
        site_combinations.selectExpr("*", "posexplode(sites) AS (index, a)")
        .selectExpr("*", "explode(slice(sites, index + 2, size(sites))) AS b")
        .groupBy("student_id", *aliased_columns(site_a="a.site_id", site_b="b.site_id"))
        .agg(
            *aliased_columns(
                num_days="sum(days)",
                first_date="min(first_date)",
                last_date="max(last_date)",
                is_cross_state=f"bool_or({is_cross_state})",
            )
        )
    )


def build_identity_clusters(
    roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return every student with their cluster's id (its minimum student id) and size.

    Students are linked if they ever had the same id in a state's system. Each is connected only to
    the minimum student id for that state id, so a widely shared id yields a star, not a clique.
    """
    state_id_key = ["state", "sis_student_id"]
    id_mappings = materialize(
        roster.filter("student_id IS NOT NULL")
        .select("student_id", *state_id_key)
        .distinct()
    )
    shared_ids = (
        id_mappings.filter(
            f"{is_in('state', policy.states)} AND sis_student_id IS NOT NULL"
        )
        .groupBy(state_id_key)
        .agg(*aliased_columns(a="min(student_id)", num_holders="count(*)"))
        .filter("num_holders > 1")
    )
    edges = id_mappings.join(materialize_for_join(shared_ids), state_id_key).selectExpr(
        "a", "student_id AS b"
    )
    members = materialize(connected_components(edges))
    clusters = members.groupBy("component").agg(
        *aliased_columns(least_id="min(node)", size="count(*)")
    )
    linked_ids = members.join(
        materialize_for_join(clusters), "component"
    ).withColumnRenamed("node", "student_id")
    return (
        id_mappings.unionByName(linked_ids, allowMissingColumns=True)
        .groupBy("student_id")
        .agg(
            *aliased_columns(
                cluster_id="coalesce(min(least_id), student_id)",
                cluster_size="coalesce(min(size), 1)",
            )
        )
    )


def resolve_person_ids(roster: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Resolve each linked student id to a canonical ``person_id``.

    A shared state id may mean that one student got a new student id, or that another student used
    the same state id. Id B therefore succeeds id A only if B first appears after A's last
    appearance, under the same state id, with no other id ending or starting in between. Concurrent
    ids never resolve to the same person. ``shares_state_id`` is true when the ``cluster_id`` also
    contains other persons.
    """
    linked_ids, num_linked = materialize_with_metrics(
        build_identity_clusters(roster, policy).filter("cluster_size > 1"), "count(*)"
    )
    linked_roster = roster.join(
        hint_join_by_size(linked_ids, num_linked), "student_id", "left_semi"
    )
    successor_pairs = _find_successor_pairs(linked_roster, policy)
    components = connected_components(successor_pairs).withColumnRenamed(
        "node", "student_id"
    )
    members = materialize(
        linked_ids.join(components, "student_id", "left").withColumns(
            column_map(component="coalesce(component, student_id)")
        )
    )
    persons = members.groupBy("component").agg(
        *aliased_columns(person_id="min(student_id)", num_ids="count(*)")
    )
    return members.join(hint_join_by_size(persons, num_linked), "component").selectExpr(
        "student_id",
        "person_id",
        "cluster_id",
        "num_ids",
        "num_ids < cluster_size shares_state_id",
    )


def _find_successor_pairs(roster: DataFrame, policy: Policy) -> DataFrame:
    """Return one-to-one pairs of a student id ``a`` and its successor ``b``."""
    student_window = "OVER (PARTITION BY student_id)"
    events = (
        roster.filter("school_date IS NOT NULL")
        .groupBy("student_id", "state", "sis_student_id")
        .agg(*aliased_columns(since="min(school_date)", until="max(school_date)"))
        .withColumns(
            column_map(
                first=f"min(since) {student_window}",
                last=f"max(until) {student_window}",
            )
        )
        .filter(f"{is_in('state', policy.states)} AND sis_student_id IS NOT NULL")
        .selectExpr(
            "*",
            "stack(2, since, first, false, until, last, true) AS (day, bound, leaves)",
        )
        .filter("day = bound")
        .groupBy("state", "sis_student_id", "day", "leaves")
        .agg(*aliased_columns(only_id="if(count(*) = 1, min(student_id), NULL)"))
    )
    event_window = "OVER (PARTITION BY state, sis_student_id ORDER BY day, leaves)"
    pairs = events.select(
        *aliased_columns(
            a="if(leaves, only_id, NULL)",
            b=f"lead(if(leaves, NULL, only_id)) {event_window}",
        )
    ).filter(all_not_null("a", "b"))
    return (
        pairs.groupBy("a")
        .agg(*aliased_columns(b="min(b)"))
        .groupBy("b")
        .agg(*aliased_columns(a="min(a)"))
    )
