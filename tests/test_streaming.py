"""Streams end with the batch results, however the input is cut and restarted."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from salesmart.jobs import context, ingest, streams
from salesmart.streaming.ingest import BusiestTimesStream, LineStreamIngest
from salesmart.operators.positions import with_source_row
from salesmart.plans import marts
from salesmart.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duckdb_over

PIECES = 4


def _split(sf_dir: str, name: str, target: str, pieces: int) -> None:
    """Copy a table as ``pieces`` files, in file order, under ``target/<name>.parquet/``."""
    table = pq.read_table(os.path.join(sf_dir, f"{name}.parquet"))
    folder = os.path.join(target, f"{name}.parquet")
    os.makedirs(folder)
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # A file stream takes new files in arrival (modification-time) order.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))


@pytest.fixture(scope="module")
def split_dir(sf001):
    target = tempfile.mkdtemp(prefix="salesmart-split-")
    for name in ("incoming_lines", "order_requests"):
        _split(sf001, name, target, PIECES)
    return target


@pytest.fixture(scope="module")
def base(spark, sf001):
    return context.loaded(spark, sf001)


def test_line_stream_in_pieces_with_restart_equals_batch(spark, sf001, split_dir, base):
    pieces = spark.read.parquet(os.path.join(split_dir, "incoming_lines.parquet"))
    expected = ingest.apply_incoming_lines(base.overlay(), with_source_row(pieces), "batch")
    wh = base.overlay()
    handler = streams.ingest_lines_stream(wh, split_dir, max_files_per_trigger=1)
    # A restart over the same checkpoint finds nothing new and adds nothing.
    handler = streams.ingest_lines_stream(wh, split_dir, LineStreamIngest(wh), max_files_per_trigger=1)
    got = handler.verdicts()
    assert_same_rows(got.collect(), expected.collect(), got.columns)
    assert context.kept(wh, "sales_lines").count() == context.kept(base, "sales_lines").count() + \
        expected.where("status = 'accepted'").count()


def test_replayed_micro_batch_changes_nothing(spark, split_dir, base):
    wh = base.overlay()
    handler = LineStreamIngest(wh)
    batch = (spark.read.parquet(os.path.join(split_dir, "incoming_lines.parquet"))
             .selectExpr("*", "_metadata.file_path AS _file", "_metadata.row_index AS _row_index"))
    handler(batch, 0)
    first = handler.verdicts().collect()
    lines_after_first = context.kept(wh, "sales_lines").count()
    handler(batch, 0)
    assert_same_rows(handler.verdicts().collect(), first, ["verdicts"])
    assert context.kept(wh, "sales_lines").count() == lines_after_first


def test_busiest_times_stream_equals_mart_over_extended_fact(spark, split_dir, base):
    wh = base.overlay()
    handler = streams.ingest_lines_stream(wh, split_dir, BusiestTimesStream(wh), max_files_per_trigger=1)
    expected = marts.busiest_times(context.fact_rows(wh))
    got = handler.mart()
    assert_same_rows(got.collect(), expected.collect(), got.columns)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_request_stream_in_pieces_numbers_by_arrival(spark, sf001, odd_dir, folder):
    """In pieces, with a restart, requests get the ids that one pass in file order gives."""
    data_dir = {"sf0.01": sf001, "odd": odd_dir}[folder]
    target = tempfile.mkdtemp(prefix="salesmart-requests-")
    _split(data_dir, "order_requests", target, PIECES)
    wh = context.loaded(spark, data_dir).overlay()
    staging = tempfile.mkdtemp(prefix="salesmart-arrivals-")
    arrived = os.path.join(staging, "order_requests.parquet")
    os.makedirs(arrived)
    for i, name in enumerate(sorted(os.listdir(os.path.join(target, "order_requests.parquet")))):
        os.link(os.path.join(target, "order_requests.parquet", name), os.path.join(arrived, name))
        if i in (1, PIECES - 1):
            got = streams.ingest_requests_stream(wh, staging, max_files_per_trigger=1).verdicts()
    expected = duckdb_over(data_dir).execute(reference_sql("stream_order_requests"))
    assert_same_rows(got.collect(), expected.fetchall(), got.columns)


def test_monitors_in_pieces_equal_single_pass(spark, sf001, split_dir, base):
    for run in (streams.hourly_sales_stream, streams.reject_monitor_stream, streams.dedup_requests_stream):
        pieces = run(base.overlay(), split_dir, max_files_per_trigger=1)
        whole = run(base.overlay(), sf001)
        assert_same_rows(pieces.collect(), whole.collect(), pieces.columns)


def test_restart_from_reopened_warehouse_counts_nothing_twice(spark, split_dir, base):
    """Stop after part of the input, reopen everything from disk, resume."""
    from salesmart.sources.warehouse import Warehouse

    staging = tempfile.mkdtemp(prefix="salesmart-arrivals-")
    folder = os.path.join(staging, "incoming_lines.parquet")
    os.makedirs(folder)
    source = os.path.join(split_dir, "incoming_lines.parquet")
    parts = sorted(os.listdir(source))
    wh = base.overlay()
    for i, name in enumerate(parts):
        os.link(os.path.join(source, name), os.path.join(folder, name))
        if i == 1:
            streams.ingest_lines_stream(wh, staging, max_files_per_trigger=1)
    reopened = Warehouse.open(spark, wh.root, base=Warehouse.open(spark, base.root))
    handler = streams.ingest_lines_stream(reopened, staging, LineStreamIngest(reopened), max_files_per_trigger=1)
    expected = ingest.apply_incoming_lines(base.overlay(), with_source_row(spark.read.parquet(source)), "batch")
    got = handler.verdicts()
    assert_same_rows(got.collect(), expected.collect(), got.columns)
    accepted = expected.where("status = 'accepted'").count()
    assert context.kept(reopened, "sales_lines").count() == context.kept(base, "sales_lines").count() + accepted
