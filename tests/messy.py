"""Generate a small school network dataset with frequent data quality issues.

All rows and strings, including the malformed ones, are synthetic. The data has nulls in every
nullable column, duplicate and conflicting rows, calendar gaps, students who move between sites and
states, and school days that span the academic year boundary.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime
from itertools import product
from pathlib import Path

from rollbook.functions.dates import academic_year_of
from tests.support import days_between, write_tables

DATES = [
    *days_between(date(2021, 6, 29), date(2021, 7, 2)),
    *days_between(date(2022, 1, 31), date(2022, 2, 14)),
    date(2022, 2, 18),
    date(2022, 2, 21),
    date(2022, 2, 22),
]
ALL_SITES_CLOSED_DATE = date(2022, 2, 11)
NO_MARKS_DATE = date(2022, 2, 14)
SITES = (1, 2, 3)
UNKNOWN_SITE = 99
STUDENTS = (*range(1, 15), -7, 2**62)
UNPARSEABLE_DATES = (
    "",
    "  ",
    "n/a",
    "2022",
    "2022-2-9",
    "2022-02-30",
    "2022-02-09\n",
    "９-Feb-2022",
)


def write_messy_dataset(data_dir: Path, seed: int) -> str:
    return write_tables(data_dir, generate_messy_tables(seed))


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(seed)
    return {
        "school_calendar": generator.calendar(),
        "student_roster": generator.roster(),
        "period_attendance": generator.periods(),
        "sis_feed_ca": generator.feed(),
        "sis_feed_wa": generator.feed(),
        "attendance_history": generator.history(),
        "sis_corrections": generator.corrections(),
        "sis_export_lines": generator.export_lines(),
    }


class _MessyDataGenerator(random.Random):
    def calendar(self) -> list[dict]:
        return self._spoilt(
            {
                "site_id": site_id,
                "calendar_date": day,
                "is_school_day": day != ALL_SITES_CLOSED_DATE
                and self._chance(0.9 if day.weekday() < 5 else 0.3),
                "is_ms_expeditions": self._chance(0.3),
                "is_hs_expeditions": self._chance(0.3),
            }
            for site_id in SITES
            for day in DATES
            for _ in self._occurrences()
        )

    def roster(self) -> list[dict]:
        return self._spoilt(
            {
                "school_date": day,
                "student_id": student_id,
                "sis_student_id": student_id % 100 + self._chance(0.02),
                "site_id": self._site(student_id),
                "state": self.choice(["CA", "CA", "CA", "WA", "WA", "WA", "OR", "ca"]),
                "school_type": self.choice(
                    ["middle_school", "high_school", "Middle_School"]
                ),
                "include_student": self._chance(0.9),
                "academic_year": self._label(day),
                "is_regular_year": self._chance(0.9),
            }
            for student_id, day in self._student_days()
        )

    def periods(self) -> list[dict]:
        return self._spoilt(
            {
                "as_of": self.choice(DATES) if self._chance(0.3) else day,
                "school_date": day,
                "student_id": student_id,
                "site_id": self._site(student_id),
                "period_order": period,
                "academic_year": self._label(day),
                "is_present": self._chance(0.6),
                "is_tardy": self._chance(0.3),
                "is_unreconciled_absence": self._chance(0.3),
                "is_excused": self._chance(0.4),
            }
            for student_id, day in self._student_days()
            for period in self.sample([-1, 0, 1, 1, 2, 3, 70], self.randint(1, 5))
            if day != NO_MARKS_DATE
        )

    def feed(self) -> list[dict]:
        return self._spoilt(
            self._record(student_id, day) for student_id, day in self._student_days()
        )

    def history(self) -> list[dict]:
        rows = (
            {
                "as_of": self.choice(DATES),
                "school_date": day,
                "student_id": student_id,
                "site_id": self._site(student_id),
                "is_present": self._chance(0.55),
                "is_tardy": self._chance(0.3),
                "include_student": self._chance(0.9),
                "academic_year": self._label(day),
                "is_regular_year": self._chance(0.9),
                "is_expeditions": self._chance(0.2),
            }
            for student_id, day in self._student_days()
        )
        return self._spoilt(rows, always_filled=("as_of", "school_date", "site_id"))

    def corrections(self) -> list[dict]:
        rows = (
            {
                "change_id": change_id,
                "state": self.choice(["CA", "WA"]),
                "changed_at": datetime(2022, 3, 1, self.randint(8, 10)),
                "is_deleted": self._chance(0.3),
                **self._record(self.choice(STUDENTS), self.choice(DATES[10:14])),
            }
            for change_id in range(120)
        )
        return self._spoilt(
            rows, always_filled=("change_id", "state", "changed_at", "is_deleted")
        )

    def export_lines(self) -> list[dict]:
        ids = [
            "7",
            "007",
            '"7"',
            ' "7" ',
            '" 7"',
            "9" * 18,
            "9" * 19,
            "",
            '"',
            "７",
            "_studentid",
        ]
        measures = [
            "1",
            "0.5",
            "-1",
            "",
            '""',
            " 25 ",
            "1",
            "100",
            "1.",
            ".5",
            "1e3",
            "1\n",
            "NaN",
        ]
        lines = [
            "",
            "   ",
            "\t",
            ",,,",
            "7;2022-03-07;1;1",
            "7,2022-03-07,1,1,",
            "7,2022-03-07",
        ]
        for _ in range(200):
            date_str = self._spelling(self.choice(DATES[-2:]))
            lines.append(
                ",".join([self.choice(ids), date_str, *self.choices(measures, k=2)])
            )
        return [
            {
                "line_id": line_id,
                "state": self.choice(["CA", "WA"]),
                "file_name": "f",
                "line_text": line,
            }
            for line_id, line in enumerate(lines)
        ]

    def _record(self, student_id: int, day: date) -> dict:
        return {
            "_studentid": student_id % 100,
            "_calendardate": self._spelling(day),
            "_pctdayposattpct": self.choice(
                [0.0, 0.0, 25.0, 100.0, 100.0, -1.0, math.nan]
            ),
            "_attendancevalue": self.choice([0.0, 0.49, 0.5, 1.0, 1.0, 2.0, math.nan]),
        }

    def _spelling(self, day: date) -> str:
        if self._chance(0.1):
            return self.choice(UNPARSEABLE_DATES)
        month_name_date = f"{day:%d-%b-%Y}"
        return self.choice(
            [
                f"{day}",
                f" {day} ",
                f"{day}T08:00",
                f"{day:%m/%d/%Y}",
                month_name_date.lower(),
            ]
            + [f"{day.month}/{day.day}/{day.year}", month_name_date.upper()]
        )

    def _spoilt(self, rows, always_filled: tuple[str, ...] = ()) -> list[dict]:
        """Inject nulls and duplicates, and return the rows in random order."""
        rows_with_nulls = [
            {
                k: v if k in always_filled or self._chance(0.96) else None
                for k, v in row.items()
            }
            for row in rows
        ]
        rows_with_duplicates = rows_with_nulls + [
            row for row in rows_with_nulls if self._chance(0.1)
        ]
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def _student_days(self) -> list[tuple[int, date]]:
        return [pair for pair in product(STUDENTS, DATES) for _ in self._occurrences()]

    def _occurrences(self) -> range:
        return range(self.choices([0, 1, 2], weights=[1, 7, 2])[0])

    def _site(self, student_id: int) -> int:
        return (
            self.choice([*SITES, UNKNOWN_SITE])
            if self._chance(0.25)
            else SITES[student_id % 3]
        )

    def _label(self, day: date) -> int:
        return academic_year_of(day) + self.choices([-1, 0, 1], weights=[1, 8, 1])[0]

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
