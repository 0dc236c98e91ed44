"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.definitions import get_definition
from rollbook.sources import inputs

TABLES = (
    inputs.CALENDAR,
    inputs.ROSTER,
    inputs.PERIODS,
    inputs.RESUBMISSIONS,
    inputs.feed_table("CA"),
    inputs.feed_table("WA"),
    inputs.HISTORY,
    inputs.CORRECTIONS,
    inputs.EXPORT_LINES,
)


def days_between(start_date: date, end_date: date) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dict rows. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, rows_by_table: Mapping[str, Iterable[Mapping]]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table in TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, data_dir / f"{table.name}.parquet")
    return str(data_dir)


def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, optionally selecting only ``columns``."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(value) -> tuple:
        if isinstance(value, float):
            return (1, 0) if math.isnan(value) else (0, round(value, 6))
        return (2, 0) if value is None else (0, value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(
    result: DataFrame | pa.Table, query_name: str, data_dir: str
) -> int:
    """Assert that columns, types and rows match the query's SQL definition; return the row count."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = database(data_dir).sql(get_definition(query_name)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )
    return actual.num_rows


def list_data_files(location: str | Path) -> set[Path]:
    """Return the Parquet files under a local partitioned table's location."""
    return set(Path(str(location).removeprefix("file:")).glob("*=*/**/*.parquet"))


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Collect stage metrics for the Spark jobs run inside the block.

    The yielded counter is populated on exit with ``shuffled`` (shuffle write records), ``written``
    (output records) and ``held`` (peak execution memory in bytes), each summed across stages.
    """
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(held=stage.peakExecutionMemory())
