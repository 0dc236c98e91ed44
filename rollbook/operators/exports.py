"""Parse raw lines from state CSV exports and validate them against the feed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.functions.dates import parse_feed_date
from rollbook.functions.expressions import column_map, aliased_columns
from rollbook.sources.schemas import FEED

OK = "ok"

_ID_PATTERN = r"r'^[0-9]{1,18}\z'"
_MEASURE_PATTERN = r"r'^(?:-?[0-9]++(?:\.[0-9]++)?)?\z'"


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Add a validation ``status`` to each line and, if it is ``ok``, its four typed fields.

    The other statuses, in order of precedence, are ``blank``, ``header``, ``field_count``,
    ``bad_id``, ``bad_date`` and ``bad_measure``. The exports never contain quoted commas, so every
    comma is a delimiter. Empty measures become null, and value ranges are not validated.
    """
    status_expr = f"""CASE
        WHEN trim(line_text) = '' THEN 'blank'
        WHEN id_text = '{FEED.names[0]}' THEN 'header'
        WHEN size(fields) != {len(FEED)} THEN 'field_count'
        WHEN NOT id_text RLIKE {_ID_PATTERN} THEN 'bad_id'
        WHEN day IS NULL THEN 'bad_date'
        WHEN NOT (pct_text RLIKE {_MEASURE_PATTERN} AND share_text RLIKE {_MEASURE_PATTERN}) THEN 'bad_measure'
        ELSE '{OK}'
    END"""
    typed_fields = {
        "sis_student_id": "bigint(id_text)",
        "school_date": "day",
        "pct_attended": "double(nullif(pct_text, ''))",
        "share_attended": "double(nullif(share_text, ''))",
    }
    raw_cols = ("id_text", "date_text", "pct_text", "share_text")
    return (
        lines.withColumns(column_map(fields="split(line_text, ',')"))
        .withColumns(
            column_map(
                **{name: _extract_field(index) for index, name in enumerate(raw_cols)}
            )
        )
        .withColumns(column_map(day=parse_feed_date("date_text")))
        .withColumns(column_map(status=status_expr))
        .select(
            *lines.columns,
            "status",
            *aliased_columns(
                **{
                    name: f"if(status = '{OK}', {sql}, NULL)"
                    for name, sql in typed_fields.items()
                }
            ),
        )
    )


def _extract_field(index: int) -> str:
    """Return SQL that trims the field at ``index``, then strips one pair of enclosing double quotes."""
    text = f"trim(get(fields, {index}))"
    is_quoted = (
        f"""startswith({text}, '"') AND endswith({text}, '"') AND length({text}) > 1"""
    )
    return f"if({is_quoted}, substring({text}, 2, length({text}) - 2), {text})"
