"""Behaviour that must not depend on the machine's clock, on quiet nights, on stale inputs or on the number of tasks."""

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from salesmart.jobs import context, marts, streams, warehouse_runs
from salesmart.operators.graph import connected_components
from salesmart.plans import quality
from salesmart.plans.ingest import generate_requests
from salesmart.sources.tables import read_input


@pytest.fixture
def small_dir(tmp_path) -> str:
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("products", "product_types", "sales_orders", "sales_lines", "incoming_lines", "order_requests"):
        shutil.copy(f"{source}/{name}.parquet", tmp_path / f"{name}.parquet")
        os.chmod(tmp_path / f"{name}.parquet", 0o644)
    return str(tmp_path)


def test_long_chain_is_one_component(spark):
    edges = spark.range(1, 1500).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(1, 1501).withColumnRenamed("id", "node"), edges)
    assert found.agg(F.count("*"), F.min("component"), F.max("component")).first() == (1500, 1, 1)


def test_stamps_ignore_the_machine_clock(spark, sf001, monkeypatch):
    def rows():
        late = quality.late_rows(read_input(spark, sf001, "order_requests", source_row=True), "order_requests", "request_id")
        menu = spark.createDataFrame([("a",), ("b",)], "product_id string")
        drawn = generate_requests(spark, menu, 3, 1, dt.datetime(2024, 3, 10, 2, 30))
        return (sorted(map(str, late.withColumn("requested_at", F.col("requested_at").cast("string"))
                           .withColumn("high_water", F.col("high_water").cast("string")).collect())),
                {r[0] for r in drawn.select(F.col("requested_at").cast("string")).collect()})

    here = rows()
    assert here[0] and here[1] == {"2024-03-10 02:30:00"}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert rows() == here
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        monkeypatch.undo()
        time.tzset()


def test_night_without_pending_input(spark, small_dir):
    for name in ("incoming_lines", "order_requests"):
        empty = read_input(spark, small_dir, name).limit(0).toPandas()
        spark.createDataFrame(empty, read_input(spark, small_dir, name).schema).write.parquet(f"{small_dir}/none/{name}.parquet")
    quiet = os.path.join(small_dir, "none")
    for name in ("products", "product_types", "sales_orders", "sales_lines"):
        shutil.copy(f"{small_dir}/{name}.parquet", quiet)
    stages = warehouse_runs.nightly_warehouse_run(spark, quiet).collect()
    assert len(stages) == 8
    assert spark.table("salesmart.sales_fact").count() > 0


def test_reports_follow_changed_inputs(spark, small_dir):
    before = context.fact(spark, small_dir).count()
    fewer = read_input(spark, small_dir, "sales_lines").limit(100).toPandas()
    fewer.to_parquet(f"{small_dir}/sales_lines.parquet", index=False)
    after = context.fact(spark, small_dir).count()
    assert before > 1000 and 0 < after <= 100
    assert marts.busiest_times(spark, small_dir).count() > 0


def test_fact_files_follow_months_not_tasks(spark, sf001):
    wh = context.loaded(spark, sf001)
    fact = wh.read_base(context.FACT)
    months = fact.select("order_year", "order_month").distinct().count()
    assert len(fact.inputFiles()) <= 2 * months


def test_request_monitors_load_no_sales(spark, small_dir):
    expected = streams.stream_reject_monitor(spark, small_dir).count()
    for name in ("sales_orders", "sales_lines"):
        os.remove(f"{small_dir}/{name}.parquet")
    assert streams.stream_reject_monitor(spark, small_dir).count() == expected > 0
    assert streams.stream_hourly_sales(spark, small_dir).count() > 0
    assert streams.stream_dedup_requests(spark, small_dir).count() > 0
