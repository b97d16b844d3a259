"""Sources, sinks, merges, validation and streams: round trips, reruns and restarts."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from shoplens.operators import merge
from shoplens.plans import classify, streams
from shoplens.plans.streams import ORDER_LINE_STREAM_INGEST_SQL, STREAMING_MONTHLY_SALES_SQL
from shoplens.sources import jdbc, scan
from shoplens.sources.tables import SchemaMismatch, read_table, refresh_tables
from shoplens.streaming import monthly
from tests.compare import assert_same, duck


@pytest.fixture(scope="module", params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_schema_mismatch_fails(spark, root, scratch_dir):
    wrong = read_table(spark, root, "stock_warehouse").withColumn("view_location_id", F.col("name"))
    wrong.write.parquet(os.path.join(scratch_dir, "stock_warehouse.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, scratch_dir, "stock_warehouse")


def test_every_part_file_is_checked(spark, sf0001, scratch_dir):
    warehouses = read_table(spark, sf0001, "stock_warehouse")
    folder = os.path.join(scratch_dir, "stock_warehouse.parquet")
    for _ in range(2):
        warehouses.coalesce(1).write.mode("append").parquet(folder)
    scan.retail_scan(spark, scratch_dir, ["stock_warehouse"])
    warehouses.drop("name").coalesce(1).write.parquet(os.path.join(scratch_dir, "lacking"))
    for file in os.listdir(os.path.join(scratch_dir, "lacking")):
        if file.endswith(".parquet"):
            # The last name: Spark takes the columns from another file.
            os.link(os.path.join(scratch_dir, "lacking", file), os.path.join(folder, f"z-{file}"))
    refresh_tables(spark)
    with pytest.raises(SchemaMismatch):
        scan.retail_scan(spark, scratch_dir, ["stock_warehouse"])


def test_refresh_sees_replaced_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "stock_warehouse.parquet")
    # Made-up warehouse rows, written twice to the same place.
    rows = "SELECT CAST({i} AS BIGINT) AS id, 'W{i}' AS name, CAST(NULL AS BIGINT) AS partner_id, " \
           "CAST(1 AS BIGINT) AS view_location_id, TIMESTAMP_NTZ'2020-01-01 00:00:00' AS create_date"
    spark.sql(rows.format(i=1)).write.parquet(folder)
    assert read_table(spark, scratch_dir, "stock_warehouse").count() == 1
    spark.sql(rows.format(i=1) + " UNION ALL " + rows.format(i=2)).write.mode("overwrite").parquet(folder)
    refresh_tables(spark)
    assert read_table(spark, scratch_dir, "stock_warehouse").count() == 2


def test_upsert_later_write_wins(spark, scratch_dir):
    # Made-up versions of two lines.
    cols = "id long, name string, write_date timestamp_ntz"
    target = os.path.join(scratch_dir, "small")
    v1 = spark.sql("SELECT 1L AS id, 'a' AS name, TIMESTAMP_NTZ'2024-01-02 00:00:00' AS write_date "
                   "UNION ALL SELECT 2L, 'b', TIMESTAMP_NTZ'2024-01-02 00:00:00'")
    v0 = spark.sql("SELECT 1L AS id, 'old' AS name, TIMESTAMP_NTZ'2024-01-01 00:00:00' AS write_date "
                   "UNION ALL SELECT 2L, 'new', TIMESTAMP_NTZ'2024-01-03 00:00:00'")
    merge.upsert(v1, target)
    merge.upsert(v0, target)
    got = sorted(tuple(r) for r in merge.read_target(spark, target, v1.schema).select("id", "name").collect())
    assert got == [(1, "a"), (2, "new")]
    assert spark.createDataFrame([], cols).columns == ["id", "name", "write_date"]


def _split_source(spark, root, folder, parts):
    """Copy the order lines into ``parts`` files (made for the test), rows repeated across files."""
    lines = read_table(spark, root, "pos_order_line")
    with_copies = lines.unionByName(lines.where(F.col("id") % 7 == 0))
    chunks = with_copies.withColumn("_p", F.pmod(F.xxhash64("id", "name", "write_date"), F.lit(parts)))
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        chunks.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(paths, upto, dest):
    os.makedirs(dest, exist_ok=True)
    for i, path in enumerate(paths[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(dest, f"{i:03d}-{f}"))


def test_stream_ingest_survives_restart(spark, root, scratch_dir):
    paths = _split_source(spark, root, os.path.join(scratch_dir, "src"), 4)
    table_root = os.path.join(scratch_dir, "tables")
    staged = os.path.join(table_root, "pos_order_line.parquet")
    target = os.path.join(scratch_dir, "ingest")
    _stage(paths, 2, staged)
    streams.order_line_stream_ingest(spark, table_root, target, max_files_per_trigger=1)
    _stage(paths[2:], 2, staged + "_later")
    for f in os.listdir(staged + "_later"):
        os.link(os.path.join(staged + "_later", f), os.path.join(staged, "later-" + f))
    got = streams.order_line_stream_ingest(spark, table_root, target, max_files_per_trigger=1)
    assert_same(got, duck(root), ORDER_LINE_STREAM_INGEST_SQL)


def test_versions_of_a_line_in_one_batch_count_once(spark, scratch_dir):
    batch = spark.createDataFrame([(1, 7, 3, 5.0), (1, 7, 3, 6.0), (2, 7, 3, 5.0)],
                                  "id long, order_id long, warehouse_id long, price_subtotal double")
    found = monthly.uncounted_lines(batch, 0, f"{scratch_dir}/counted")
    assert sorted(r["id"] for r in found.collect()) == [1, 2]


def test_streaming_monthly_sales_survives_restart(spark, root, scratch_dir):
    paths = _split_source(spark, root, os.path.join(scratch_dir, "src"), 3)
    table_root = os.path.join(scratch_dir, "tables")
    os.makedirs(table_root)
    os.symlink(os.path.join(root, "pos_order.parquet"), os.path.join(table_root, "pos_order.parquet"))
    staged = os.path.join(table_root, "pos_order_line.parquet")
    target = os.path.join(scratch_dir, "monthly")
    _stage(paths, 1, staged)
    streams.streaming_monthly_sales(spark, table_root, target, max_files_per_trigger=1)
    later = staged + "_later"
    _stage(paths, 3, later)
    for f in sorted(os.listdir(later))[1:]:
        os.link(os.path.join(later, f), os.path.join(staged, "later-" + f))
    got = streams.streaming_monthly_sales(spark, table_root, target, max_files_per_trigger=1)
    assert_same(got, duck(root), STREAMING_MONTHLY_SALES_SQL)


def test_streaming_monthly_sales_counts_lines_whose_order_comes_later(spark, root, scratch_dir):
    paths = _split_source(spark, root, os.path.join(scratch_dir, "src"), 3)
    table_root = os.path.join(scratch_dir, "tables")
    orders = read_table(spark, root, "pos_order")
    stored = os.path.join(table_root, "pos_order.parquet")
    staged = os.path.join(table_root, "pos_order_line.parquet")
    target = os.path.join(scratch_dir, "monthly")
    _stage(paths, 1, staged)
    orders.where("id % 2 = 0").write.parquet(stored)
    streams.streaming_monthly_sales(spark, table_root, target)
    orders.where("id % 4 = 1").write.mode("append").parquet(stored)
    later = staged + "_later"
    _stage(paths[1:], 2, later)
    for f in os.listdir(later):
        os.link(os.path.join(later, f), os.path.join(staged, "later-" + f))
    streams.streaming_monthly_sales(spark, table_root, target)
    # The last orders come after all lines: no further batch runs.
    orders.where("id % 4 = 3").write.mode("append").parquet(stored)
    for _ in range(2):
        assert_same(streams.streaming_monthly_sales(spark, table_root, target), duck(root), STREAMING_MONTHLY_SALES_SQL)


def test_abc_xyz_job_writes_five_tables(spark, root, scratch_dir):
    target = os.path.join(scratch_dir, "job")
    got = classify.abc_xyz_job(spark, root, target)
    con = duck(root)
    assert_same(got, con, classify.ABC_XYZ_CLASSIFY_SQL)
    for name, sql in (("abc_detail", classify.ABC_BY_ITEM_SQL), ("abc_summary", classify.ABC_SUMMARY_SQL),
                      ("xyz_detail", classify.XYZ_CLASSIFY_SQL), ("xyz_summary", classify.XYZ_SUMMARY_SQL),
                      ("abc_xyz_matrix", classify.ABC_XYZ_MATRIX_SQL)):
        assert_same(spark.read.parquet(f"{target}/{name}"), con, sql)
    classify.abc_xyz_job(spark, root, target)
    assert_same(spark.read.parquet(f"{target}/abc_detail"), con, classify.ABC_BY_ITEM_SQL)


def test_postgres_settings():
    url, props = jdbc.postgres_connection({"PGHOST": "db", "PGDATABASE": "shop", "PGUSER": "u"})
    assert url == "jdbc:postgresql://db:5432/shop" and props["user"] == "u"
