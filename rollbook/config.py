"""Attendance business rules and default dates for the packaged queries."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, timedelta

# When a day counts as present. California accepts any part of the day, Washington at least half.
PRESENCE_RULES = {
    "CA": "pct_attended > 0",
    "WA": "share_attended >= 0.5",
}

# Default dates for the packaged queries, fixed so that results are reproducible: the first date to
# load, the date treated as today, and the day before it.
RUN_DATE = date(2022, 2, 9)
CLOCK_DATE = date(2022, 3, 12)
REPORT_DATE = CLOCK_DATE - timedelta(days=1)


@dataclass(frozen=True)
class Policy:
    """Attendance accounting rules for a network of schools.

    Attributes:
        presence_rules: Per state, a SQL predicate over a feed record's ``pct_attended`` (0 to 100)
            and ``share_attended`` (0 to 1). Students in other states are not loaded.
        year_end: Month and day on which an academic year ends. Academic years are labelled with
            the calendar year in which they end.
        trailing_days: Length of the trailing window in school days, including the run date.
        skipped_weekdays: ISO weekdays (Monday is 1) on which nothing is loaded.
        unpublished_sites: Sites loaded into history but excluded from the latest-day view.
    """

    presence_rules: Mapping[str, str] = field(default_factory=PRESENCE_RULES.copy)
    year_end: tuple[int, int] = (6, 30)
    trailing_days: int = 5
    skipped_weekdays: tuple[int, ...] = (6, 7)
    unpublished_sites: tuple[int, ...] = (1,)

    def __post_init__(self) -> None:
        if not self.presence_rules:
            raise ValueError("a policy needs the presence rule of at least one state")
        if self.trailing_days < 1:
            raise ValueError(
                f"trailing_days must be at least 1, got {self.trailing_days}"
            )

    @classmethod
    def from_json(cls, text: str) -> Policy:
        """Parse a policy from a JSON object. Omitted attributes keep their defaults."""
        overrides = json.loads(text)
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )

    @property
    def states(self) -> list[str]:
        """The states whose students are loaded."""
        return list(self.presence_rules)

    @property
    def trailing_suffix(self) -> str:
        """The column name suffix for trailing-window metrics."""
        return f"prior_{self.trailing_days}_school_days"

    def for_state(self, state: str) -> Policy:
        """Return a copy of this policy restricted to one state."""
        if state not in self.presence_rules:
            raise ValueError(
                f"no presence rule for state {state!r}; known: {self.states}"
            )
        return replace(self, presence_rules={state: self.presence_rules[state]})


DEFAULT_POLICY = Policy()
