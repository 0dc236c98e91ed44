"""Tests for SQL expression helpers: percentages, academic years, date parsing and literals."""

from __future__ import annotations

import random
import re
from contextlib import suppress
from datetime import date, datetime, timedelta

import pytest

from rollbook.config import Policy
from rollbook.functions.attendance import percent
from rollbook.functions.dates import (
    DateRange,
    academic_year,
    academic_year_of,
    get_as_of_date,
    build_date_prefilter,
    parse_feed_date,
)
from rollbook.functions.expressions import literal, is_in
from rollbook.sources.schemas import DATE, STRING, schema
from tests.support import days_between, make_df

EXPECTED_DATE = date(2022, 2, 9)
PARSEABLE_DATES = [
    "2022-02-09",
    "  2022-02-09 ",
    "2022-02-09 25:61",
    "2022-02-09T",
    "2022-02-09 first line\nsecond line",
    "2/9/2022",
    "02/9/2022",
    "2/09/2022",
    " 02/09/2022  ",
    "09-Feb-2022",
    "09-FEB-2022",
    "09-fEb-2022",
]
# Intentionally malformed; none of these values come from a real feed.
UNPARSEABLE_DATES = [
    None,
    "",
    "2022",
    "2022-02",
    "2022-2-9",
    "+2022-02-09",
    "2022-02-09t",
    "2022-02-09\n",
    "\t2022-02-09",
    "\N{NO-BREAK SPACE}2022-02-09",
    "２０２２-02-09",
    "2022-02-29",
    "0000-01-01",
    "13/1/2022",
    "2/30/2022",
    "2/9/22",
    "2/9/2022 10:00",
    "9-Feb-2022",
    "31-Sep-2021",
    "09-Fev-2022",
    "09-February-2022",
    "x" * 10_000 + "2022-02-09",
]


def test_percent_matches_exact_half_up_rounding(spark):
    ratios_df = spark.range(1, 1501).selectExpr(
        "id AS whole", "explode(sequence(0L, id)) AS part"
    )
    exact_expr = "double(round(CAST(100 * part AS decimal(18, 0)) / CAST(whole AS decimal(9, 0)), 1))"
    assert ratios_df.filter(f"{percent('part', 'whole')} != {exact_expr}").count() == 0


def test_percent_handles_ties_zero_denominator_and_large_values(spark):
    exprs = [
        percent("23", "80"),
        percent("0", "0"),
        percent(str(10**12), str(3 * 10**12)),
    ]
    assert tuple(spark.range(1).selectExpr(*exprs).first()) == (28.8, None, 33.3)


@pytest.mark.parametrize(
    "year_end", [(6, 30), (12, 31), (1, 7), (2, 28), (2, 29), (3, 1)]
)
def test_academic_year_matches_between_spark_and_python(spark, year_end):
    policy = Policy(year_end=year_end)
    days = days_between(date(2023, 1, 1), date(2025, 3, 31))
    df = make_df(spark, schema(day=DATE), [{"day": day} for day in days])
    year_by_date = dict(df.selectExpr("day", academic_year("day", policy)).collect())
    assert year_by_date == {day: academic_year_of(day, policy) for day in days}


def test_academic_year_is_labeled_by_end_year():
    assert academic_year_of(date(2021, 6, 30)) == 2021
    assert academic_year_of(date(2021, 7, 1)) == 2022


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Apia", "America/Sao_Paulo"])
def test_parses_only_valid_dates_in_supported_formats(spark, setting, zone):
    setting("spark.sql.session.timeZone", zone)
    expected = dict.fromkeys(PARSEABLE_DATES, EXPECTED_DATE) | dict.fromkeys(
        UNPARSEABLE_DATES
    )
    expected["2/29/2024"] = date(2024, 2, 29)
    # On each of these dates, one of the time zones skipped midnight or the entire day.
    expected["11/4/2018"] = date(2018, 11, 4)
    expected["30-Dec-2011"] = date(2011, 12, 30)
    df = make_df(spark, schema(text=STRING), [{"text": text} for text in expected])
    assert dict(df.selectExpr("text", parse_feed_date("text")).collect()) == expected


def parse_date_reference(text: str) -> date | None:
    text = text.strip(" ")
    for pattern, date_format in (
        (r"(\d{4}-\d\d-\d\d)(?:[ T].*)?", "%Y-%m-%d"),
        (r"(\d\d?/\d\d?/\d{4})", "%m/%d/%Y"),
        (r"(\d\d-[A-Za-z]{3}-\d{4})", "%d-%b-%Y"),
    ):
        if match := re.fullmatch(pattern, text, re.ASCII | re.DOTALL):
            with suppress(ValueError):
                return datetime.strptime(match[1], date_format).date()
    return None


def test_date_parsing_matches_python_reference_on_fuzzed_input(spark):
    rng, date_strings = random.Random(0), set()
    for _ in range(5000):
        day = date.fromordinal(rng.randint(1, date.max.toordinal()))
        year = f"{day.year:04}"
        text = rng.choice(
            [str(day), f"{day.month}/{day.day}/{year}", f"{day:%d-%b}-{year}"]
        )
        position = rng.randint(0, len(text))
        typo = rng.choice(["", *"0123 T-/\n٣"])
        date_strings |= {
            text,
            text[:position] + typo + text[position + rng.randint(0, 1) :],
        }
    df = make_df(spark, schema(text=STRING), [{"text": text} for text in date_strings])
    parsed_dates = dict(df.selectExpr("text", parse_feed_date("text")).collect())
    assert parsed_dates == {text: parse_date_reference(text) for text in date_strings}


@pytest.mark.parametrize(
    ("dates", "others"),
    [
        (DateRange.on(EXPECTED_DATE), ["2022-02-10", "2/19/2022", "09-Mar-2022"]),
        (DateRange(date(2021, 12, 31), EXPECTED_DATE), ["2020-02-09", "2/9/2023"]),
        (DateRange(first=EXPECTED_DATE), []),
        (DateRange(date.min, date.max), []),
    ],
)
def test_prefilter_keeps_in_range_dates_in_every_format(spark, dates, others):
    rows = [{"text": text} for text in PARSEABLE_DATES + others]
    filtered_rows = (
        make_df(spark, schema(text=STRING), rows)
        .filter(build_date_prefilter("text", dates))
        .collect()
    )
    assert [row.text for row in filtered_rows] == PARSEABLE_DATES


def test_literals_round_trip(spark):
    values = (None, EXPECTED_DATE, "it's a \\ test", -(2**63), 0.1 + 0.2, 1e-300)
    assert tuple(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_is_in_handles_empty_list_and_nulls(spark):
    predicates = [is_in("1", []), is_in("1", [1, None]), is_in("int(NULL)", [2, None])]
    assert tuple(spark.range(1).selectExpr(*predicates).first()) == (False, True, True)


def test_as_of_date_is_day_before_clock_date():
    assert get_as_of_date(date(2022, 3, 1)) == date(2022, 2, 28)
    assert get_as_of_date() == date.today() - timedelta(days=1)


def test_date_range_bounds_are_inclusive():
    assert EXPECTED_DATE in DateRange.on(EXPECTED_DATE) and EXPECTED_DATE in DateRange()
    assert EXPECTED_DATE not in DateRange(last=EXPECTED_DATE - timedelta(days=1))


def test_policy_rejects_invalid_trailing_days_and_unknown_state():
    with pytest.raises(ValueError, match="trailing_days"):
        Policy(trailing_days=0)
    with pytest.raises(ValueError, match="no presence rule"):
        Policy().for_state("OR")
