"""Tests for model accuracy on holdout data, label leakage and agreement with exact solutions."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from rollbook.definitions import get_definition
from rollbook.functions.dates import DateRange
from rollbook.functions.expressions import column_map
from rollbook.models import effects, forecast, imputation, queries, risk, segments
from rollbook.sources import schemas
from rollbook.sources.inputs import HISTORY, PERIODS, read_calendar
from tests.support import (
    assert_same_rows,
    database,
    days_between,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.worked_example import record

KNOWN_DAYS_SQL = (
    f"(SELECT * FROM ({get_definition('student_days')}) WHERE is_present IS NOT NULL)"
)
SPLIT_DATE = date(2022, 2, 8)


@pytest.fixture(scope="module")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def mean_squared_error(predicted, actual) -> float:
    return float(((predicted - actual.astype(float)) ** 2).mean())


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def flip_presence(history, condition: str):
    return history.withColumns(column_map(is_present=f"is_present != ({condition})"))


def test_chronic_risk_ranks_and_predicts_holdout_students(spark, sample_dir):
    result = queries.chronic_absence_model(spark, sample_dir)
    expected = database(sample_dir).sql(
        f"""SELECT student_id, student_id % 5 = 0, avg((NOT is_present)::INT) FILTER (is_early),
            10 * count(*) FILTER (NOT is_early AND NOT is_present) >= count(*) FILTER (NOT is_early)
        FROM (SELECT *, school_date < '2021-12-01' AS is_early FROM {KNOWN_DAYS_SQL})
        WHERE academic_year = 2022 GROUP BY 1
        HAVING count(*) FILTER (is_early) >= 10 AND count(*) FILTER (NOT is_early) >= 10"""
    )
    assert_same_rows(collect_sorted_rows(result.drop("risk")), expected.fetchall())

    scored = result.toPandas()
    holdout = scored[scored.is_test]
    base_rate = scored[~scored.is_test].is_chronic_later.mean()
    labels = holdout.is_chronic_later
    assert scored.risk.between(0, 1).all()
    assert mean_squared_error(holdout.risk, labels) < 0.9 * mean_squared_error(
        base_rate, labels
    )
    baseline_auc = area_under_curve(holdout.early_absent_share, labels)
    assert area_under_curve(holdout.risk, labels) > baseline_auc - 0.05


def test_chronic_risk_does_not_leak_holdout_labels(spark, messy_dir):
    history = HISTORY.read(spark, messy_dir)
    periods = PERIODS.read(spark, messy_dir)
    date_ranges = DateRange(date(2021, 7, 1), date(2022, 2, 20)), DateRange(
        first=date(2022, 2, 21)
    )
    flipped_history = flip_presence(
        history, f"student_id % 5 = 0 AND {date_ranges[1].covers()}"
    )
    risks = [
        collect_sorted_rows(
            risk.predict_chronic_absence_risk(df, periods, *date_ranges, min_days=1),
            "student_id",
            "risk",
        )
        for df in (history, flipped_history)
    ]
    assert len({value for _, value in risks[0]}) > 1
    assert_same_rows(*risks)


def test_next_day_risk_outperforms_base_rate(spark, sample_dir):
    result = queries.next_day_absence_model(spark, sample_dir)
    db = database(sample_dir)
    expected = db.sql(
        f"""SELECT student_id, school_date, NOT is_present FROM {KNOWN_DAYS_SQL}
        QUALIFY school_date >= '2022-01-03'
            AND school_date > min(school_date) OVER (PARTITION BY student_id)"""
    )
    assert_same_rows(collect_sorted_rows(result.drop("risk")), expected.fetchall())

    [(base_rate,)] = db.sql(
        f"SELECT avg((NOT is_present)::INT) FROM {KNOWN_DAYS_SQL} WHERE school_date < '2022-01-03'"
    ).fetchall()
    scored = result.toPandas()
    assert scored.risk.between(0, 1).all()
    labels = scored.is_absent
    assert mean_squared_error(scored.risk, labels) < 0.92 * mean_squared_error(
        base_rate, labels
    )


def test_next_day_risk_does_not_leak_same_day_or_future_data(spark, messy_dir):
    history = HISTORY.read(spark, messy_dir)
    risks = [
        collect_sorted_rows(
            risk.predict_next_day_risk(df, SPLIT_DATE)
            .where(f"school_date = '{SPLIT_DATE}'")
            .drop("is_absent")
        )
        for df in (history, flip_presence(history, f"school_date >= '{SPLIT_DATE}'"))
    ]
    assert risks[0]
    assert_same_rows(*risks)


def test_imputed_presence_is_accurate_on_holdout_days(spark, sample_dir):
    result = queries.unknown_presence_imputation(spark, sample_dir)
    expected = database(sample_dir).sql(
        f"""SELECT student_id, school_date, is_present FROM ({get_definition("student_days")})
        SEMI JOIN (FROM period_attendance WHERE is_present IS NOT NULL)
            USING (student_id, school_date)"""
    )
    assert_same_rows(
        collect_sorted_rows(result.drop("present_probability")), expected.fetchall()
    )

    scored = result.toPandas()
    assert scored.present_probability.between(0, 1).all()
    labelled = scored.dropna()
    is_training = labelled.school_date < queries.SPRING_TERM
    holdout = labelled[~is_training]
    base_rate = labelled[is_training].stored_present.mean()
    mse = mean_squared_error(holdout.present_probability, holdout.stored_present)
    assert mse < 0.3 * mean_squared_error(base_rate, holdout.stored_present)


def test_imputation_and_forecast_do_not_leak_future_history(spark, messy_dir):
    history = HISTORY.read(spark, messy_dir)
    periods = PERIODS.read(spark, messy_dir)
    calendar = read_calendar(spark, messy_dir)

    def collect_predictions(history_df):
        imputed = imputation.estimate_presence_probability(
            history_df, periods, SPLIT_DATE
        ).drop("stored_present")
        forecasts = forecast.forecast_site_days(history_df, calendar, SPLIT_DATE).drop(
            "actual_share"
        )
        return collect_sorted_rows(imputed), collect_sorted_rows(forecasts)

    flipped_history = flip_presence(history, f"school_date >= '{SPLIT_DATE}'")
    for before, after in zip(
        collect_predictions(history), collect_predictions(flipped_history)
    ):
        assert before and all(0 <= row[-1] <= 1 for row in before)
        assert_same_rows(before, after)


def test_forecast_outperforms_site_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.site_attendance_forecast(spark, data_dir)
    expected = database(data_dir).sql(
        """SELECT site_id, school_date, avg(is_present::INT) AS share,
            avg(share) FILTER (school_date < '2022-01-24') OVER (PARTITION BY site_id) AS baseline
        FROM attendance_history WHERE is_present IS NOT NULL GROUP BY 1, 2
        QUALIFY school_date >= '2022-01-24' AND baseline IS NOT NULL"""
    )
    assert_same_rows(
        collect_sorted_rows(result.drop("forecast_share")), expected.fetchall()
    )
    site_days = result.toPandas()
    actual = site_days.actual_share
    assert mean_squared_error(site_days.forecast_share, actual) < mean_squared_error(
        site_days.baseline_share, actual
    )


def test_segments_are_compact_and_assign_students_to_nearest_centroid(
    spark, sample_dir
):
    students = (
        queries.attendance_segments(spark, sample_dir)
        .toPandas()
        .set_index("student_id")
    )
    points = students.drop(columns="segment").to_numpy()
    assignments = students.segment.to_numpy() - 1
    centroids = students.groupby("segment").mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), assignments]
    assert set(assignments) == set(range(5))
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.005
    assert (assigned_distances**2).sum() <= 0.35 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("profiles", [1, 3, 5])
def test_rare_or_similar_profiles_get_separate_segments(spark, profiles):
    periods = spark.range(300 * 1000).selectExpr(
        "id DIV 1000 AS student_id",
        "2022L AS academic_year",
        "true AS is_present",
        f"student_id < {profiles} AND id % 1000 < student_id AS is_tardy",
        "false AS is_excused",
    )
    result = (
        segments.segment_students(periods, 2022)
        .select("tardy_share", "segment")
        .distinct()
    )
    assert collect_sorted_rows(result) == [
        (index / 1000, index + 1) for index in range(profiles)
    ]


def test_effects_match_closed_form_solution_on_skewed_data(spark, messy_dir):
    always_absent = {
        "student_id": 500,
        "site_id": 2,
        "school_date": SPLIT_DATE,
        "is_present": False,
    }
    history = HISTORY.read(spark, messy_dir).unionByName(
        make_df(spark, schemas.DAY_FACTS, [always_absent] * 5000)
    )
    history_pdf = history.dropna(subset=["student_id", "is_present"]).toPandas()
    student_dummies = pd.get_dummies(history_pdf.student_id)
    site_day_dummies = pd.get_dummies(
        history_pdf.site_id.astype(str) + history_pdf.school_date.astype(str)
    )
    design = np.hstack([student_dummies, site_day_dummies]).astype(float)
    y = history_pdf.is_present.to_numpy(float)
    normal_matrix = design.T @ design + 20 * np.eye(design.shape[1])
    expected = y.mean() + np.linalg.solve(normal_matrix, design.T @ (y - y.mean()))

    result = (
        effects.estimate_adjusted_presence(history).toPandas().sort_values("student_id")
    )
    assert list(result.student_id) == list(student_dummies.columns)
    assert list(result.num_rows) == list(student_dummies.sum())
    assert np.allclose(
        result.present_share, history_pdf.groupby("student_id").is_present.mean()
    )
    assert np.allclose(
        result.adjusted_share, expected[: student_dummies.shape[1]], rtol=5e-4, atol=0
    )


def test_tampered_rolls_rank_first_with_expected_pattern(spark, tmp_path):
    # Synthetic class with falsified marks on four days and duplicate submissions on a fifth.
    rng = random.Random(0)
    days = days_between(date(2022, 1, 1), date(2022, 1, 30))
    tables = {"period_attendance": [], "student_roster": [], "sis_feed_ca": []}
    late_update = {"as_of": date(2022, 2, 1)}
    previous_codes = {}
    for day, student_id in (
        (day, student_id) for day in days for student_id in range(150)
    ):
        key = {"school_date": day, "student_id": student_id, "site_id": 5}
        attended = rng.random() < 0.9
        codes = [
            rng.choices("PTA", [80, 15, 5])[0] if attended else "A" for _ in range(3)
        ]
        if day == days[3]:
            codes[0] = "P"
        if day == days[10]:
            codes[2] = codes[1]
        if day == days[15]:
            codes[1] = previous_codes[student_id][1]
        previous_codes[student_id] = codes
        for period, code in enumerate(codes, start=1):
            mark = dict(
                key, period_order=period, is_present=code != "A", is_tardy=code == "T"
            )
            tables["period_attendance"].append(mark | {"as_of": day})
            if code == "A" and ((day, period) == (days[20], 2) or rng.random() < 0.1):
                tables["period_attendance"].append(
                    mark | late_update | {"is_excused": True}
                )
            elif day == days[25]:
                tables["period_attendance"].append(mark | late_update)
        tables["student_roster"].append(
            key | {"state": "CA", "sis_student_id": student_id}
        )
        tables["sis_feed_ca"].append(record(student_id, float(attended), str(day)))

    ranked = queries.suspicious_marking_detection(spark, write_tables(tmp_path, tables))
    rolls = collect_sorted_rows(
        ranked, "review_rank", "school_date", "period_order", "pattern", "score"
    )
    assert [roll[0] for roll in rolls] == list(range(1, 3 * len(days) + 1))
    assert {roll[1:4] for roll in rolls[:4]} == {
        (days[3], 1, "defaulted"),
        (days[10], 3, "copied"),
        (days[15], 2, "copied"),
        (days[20], 2, "bulk_edited"),
    }
    assert rolls[3][4] > 3 * rolls[4][4]
    duplicated_rolls = ranked.where(f"school_date = '{days[25]}'")
    assert all(
        row.num_edited == row.num_absences_edited < 10
        for row in duplicated_rolls.collect()
    )


def test_resubmitted_rolls_are_classified_by_tampering_pattern(spark, tmp_path):
    # Synthetic class with seven resubmitted rolls, five of which are falsified.
    rng = random.Random(0)
    days = days_between(date(2022, 1, 1), date(2022, 1, 30))
    actual_codes = [rng.choices("PTA", [80, 10, 10], k=150) for _ in days]

    def make_roll(day_index, codes, **columns):
        key = {
            "school_date": days[day_index],
            "site_id": 5,
            "period_order": 1,
            **columns,
        }
        return [
            key
            | {
                "student_id": student_id,
                "is_present": code != "A",
                "is_tardy": code == "T",
            }
            for student_id, code in enumerate(codes)
        ]

    stored = [
        row
        for n in range(30)
        if n not in (4, 8)
        for row in make_roll(n, actual_codes[n], as_of=days[n])
    ]
    stored += [
        row | {"is_present": None}
        for row in make_roll(8, actual_codes[8], as_of=days[8])
    ]
    resubmissions = [
        *make_roll(4, actual_codes[3]),
        *make_roll(8, actual_codes[8]),
        *make_roll(12, actual_codes[12], is_excused=False) * 2,
        *make_roll(16, "P" * 150),
        *make_roll(20, actual_codes[19]),
        *make_roll(24, actual_codes[24], is_excused=True),
        *make_roll(28, "".join(actual_codes[28]).replace("A", "T")),
        make_roll(2, "A")[0] | {"student_id": None},
    ]
    tables = {
        "period_attendance": stored,
        "period_resubmissions": [
            row | {"as_of": date(2022, 2, 1)} for row in resubmissions
        ],
    }
    ranked = queries.resubmitted_roll_review(spark, write_tables(tmp_path, tables))
    rolls = collect_sorted_rows(
        ranked, "review_rank", "school_date", "pattern", "score", "num_edited"
    )
    assert {roll[1:3] for roll in rolls[:5]} == {
        (days[4], "copied"),
        (days[16], "defaulted"),
        (days[20], "copied"),
        (days[24], "bulk_edited"),
        (days[28], "bulk_edited"),
    }
    assert {(roll[1], roll[4]) for roll in rolls[5:]} == {(days[8], 0), (days[12], 0)}
    assert rolls[4][3] > 3 * rolls[5][3]
