from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.lake.catalog import get_table_location, remap_location, list_relation_names
from rowtide.lake.keyed import KeyedTable
from rowtide.lake.views import PublishedView
from tests.support.models import compute_bucket
from tests.support.rows import collect_multiset, make_df


def test_view_reflects_commits_and_schema_evolution_across_sessions(spark, tmp_path):
    narrow_schema = StructType.fromDDL("id INT")
    wide_schema = StructType.fromDDL("id BIGINT, name STRING")
    table = KeyedTable.declare(spark, str(tmp_path), narrow_schema, ["id"], buckets=4)
    view = PublishedView(table, "shown.people", where="id <> 4")
    reader_session = spark.newSession()
    view.publish()
    assert reader_session.table(view.name).isEmpty()

    table = KeyedTable(spark.newSession(), table.root)
    table.replace(make_df(spark, narrow_schema, zip([1, 2, 3, 4])))
    table.upsert(make_df(spark, narrow_schema, zip([1, 2, 5])))
    table.widen(wide_schema)
    table.upsert(
        make_df(spark, wide_schema, [(1, None), (2, "Bob"), (2**40, "Cid")]),
        removed=F.col("id") == 1,
    )
    assert collect_multiset(reader_session.table(view.name)) == collect_multiset(
        [(2, "Bob"), (3, None), (5, None), (2**40, "Cid")]
    )
    assert (
        view.name in list_relation_names(reader_session)
        and get_table_location(reader_session, view.name) == table.root
    )

    view.drop()
    view.drop()
    table.rebucket(2)
    assert (
        view.name not in list_relation_names(reader_session)
        and table.read().count() == 5
    )


def test_view_excludes_replaced_partitions_and_matches_null_keys(spark, tmp_path):
    schema = StructType.fromDDL("id BIGINT")
    table = KeyedTable.declare(
        spark, str(tmp_path), schema, ["id"], buckets=2, null_keys=True
    )
    table.replace(spark.range(20))
    table.replace_partitions(spark.range(0), ["bucket=0"])
    for _ in range(2):
        table.upsert(make_df(spark, schema, [(None,)]))
    view = PublishedView(table, "shown.half")
    view.publish()
    assert collect_multiset(view.read()) == collect_multiset(
        zip([None, *(key for key in range(20) if compute_bucket(key, 2) == 1)])
    )


def test_get_table_location_ignores_column_named_location(spark, tmp_path):
    spark.sql(
        f"CREATE TABLE places (Location STRING) USING parquet LOCATION '{tmp_path}'"
    )
    assert get_table_location(spark, "places").endswith(str(tmp_path))


def test_remap_location_uses_longest_matching_prefix():
    prefixes = {"s3://": "s3a://", "s3://lake/": "https://storage.example/lake/"}
    assert (
        remap_location("s3://lake/people", prefixes)
        == "https://storage.example/lake/people"
    )
    assert remap_location("hdfs:///people", prefixes) == "hdfs:///people"
