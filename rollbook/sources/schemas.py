"""Table schemas. Keys are not enforced: all columns are nullable and rows may be duplicated."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rollbook.config import DEFAULT_POLICY, Policy
from rollbook.functions.attendance import (
    DAY_STATUSES,
    PERIOD_STATUSES,
    RATED_PERIOD_STATUSES,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases``, followed by ``columns`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


CALENDAR = schema(
    site_id=BIGINT,
    calendar_date=DATE,
    is_school_day=BOOLEAN,
    is_ms_expeditions=BOOLEAN,
    is_hs_expeditions=BOOLEAN,
)

ROSTER = schema(
    school_date=DATE,
    student_id=BIGINT,
    sis_student_id=BIGINT,
    site_id=BIGINT,
    state=STRING,
    school_type=STRING,
    include_student=BOOLEAN,
    academic_year=BIGINT,
    is_regular_year=BOOLEAN,
)

PERIODS = schema(
    as_of=DATE,
    school_date=DATE,
    student_id=BIGINT,
    site_id=BIGINT,
    period_order=BIGINT,
    academic_year=BIGINT,
    is_present=BOOLEAN,
    is_tardy=BOOLEAN,
    is_unreconciled_absence=BOOLEAN,
    is_excused=BOOLEAN,
)

FEED = schema(
    _studentid=BIGINT,
    _calendardate=STRING,
    _pctdayposattpct=DOUBLE,
    _attendancevalue=DOUBLE,
)

CORRECTIONS = schema(
    schema(
        change_id=BIGINT,
        state=STRING,
        changed_at=TimestampNTZType(),
        is_deleted=BOOLEAN,
    ),
    FEED,
    note=STRING,
)

EXPORT_LINES = schema(line_id=BIGINT, state=STRING, file_name=STRING, line_text=STRING)

DAY_FACTS = schema(
    as_of=DATE,
    school_date=DATE,
    student_id=BIGINT,
    site_id=BIGINT,
    is_present=BOOLEAN,
    is_unreconciled_absence=BOOLEAN,
    is_excused=BOOLEAN,
    is_tardy=BOOLEAN,
    include_student=BOOLEAN,
    academic_year=BIGINT,
    is_regular_year=BOOLEAN,
    is_expeditions=BOOLEAN,
)

# Schemas for parsed feed records, records with change metadata, and quarantined changes.
FEED_RECORDS = schema(
    state=STRING,
    sis_student_id=BIGINT,
    school_date=DATE,
    pct_attended=DOUBLE,
    share_attended=DOUBLE,
)
CHANGED_RECORDS = schema(
    state=STRING,
    sis_student_id=BIGINT,
    school_date=DATE,
    change_id=BIGINT,
    changed_at=TimestampNTZType(),
    is_deleted=BOOLEAN,
    pct_attended=DOUBLE,
    share_attended=DOUBLE,
)
REJECTED_CHANGES = schema(CHANGED_RECORDS, raw_date=STRING, note=STRING, reason=STRING)

# Join and grouping keys. The highest-cardinality column comes first to speed up sorting.
SITE_DAY = ["site_id", "school_date"]
STUDENT_DAY = ["student_id", "school_date"]
ENROLLED_DAY = ["student_id", "site_id", "school_date"]
MARK_KEY = ["student_id", "school_date", "site_id", "period_order"]
FEED_KEY = ["sis_student_id", "school_date", "state"]


def snapshot_schema(policy: Policy = DEFAULT_POLICY) -> StructType:
    """Build the history schema: 12 day facts, 8 period counts, 4 day rates and 10 period rates."""
    horizons = ("ytd", policy.trailing_suffix)
    count_cols = [
        "num_periods_today",
        *(f"num_periods_{status}_today" for status in PERIOD_STATUSES),
    ]
    rate_cols = [
        f"pct_{unit}_{status}_{horizon}"
        for unit, statuses in (
            ("days", DAY_STATUSES),
            ("periods", RATED_PERIOD_STATUSES),
        )
        for horizon in horizons
        for status in statuses
    ]
    return schema(
        DAY_FACTS,
        **dict.fromkeys(count_cols, BIGINT),
        **dict.fromkeys(rate_cols, DOUBLE),
    )
