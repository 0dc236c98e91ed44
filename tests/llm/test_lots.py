"""Tests for partition salting."""

from __future__ import annotations

from collections import Counter

from rollbook.llm.lots import with_partition_salt
from tests.support import collect_sorted_rows


def test_salting_splits_heavily_duplicated_row_without_data_loss(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS id", "'text' AS text"
    )
    salted_df, total_load = with_partition_salt(df, load="length(text)", max_load=30)
    bucket_sizes = Counter(collect_sorted_rows(salted_df, "id", "lot"))
    assert total_load == 12_000 and collect_sorted_rows(
        salted_df.drop("lot")
    ) == collect_sorted_rows(df)
    assert Counter(
        count for (key, _), count in bucket_sizes.items() if key is None
    ) == {7: 142, 6: 1}
