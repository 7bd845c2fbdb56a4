from __future__ import annotations

import pyarrow.parquet as pq

from rowtide.sinks.export import export_in_order
from tests.support.rows import collect_multiset


def test_export_is_globally_sorted_by_key_in_filename_order(spark, tmp_path):
    unsorted_df = spark.range(101).selectExpr("id * 37 % 101 AS id")
    numbered_df = export_in_order(unsorted_df, f"{tmp_path}/export", ["id"])
    files = sorted(tmp_path.glob("export/*.parquet"))
    assert len(files) > 1
    assert [
        key for file in files for key in pq.read_table(file)["id"].to_pylist()
    ] == list(range(101))
    assert collect_multiset(numbered_df) == collect_multiset(
        (key + 1, key, 101) for key in range(101)
    )
