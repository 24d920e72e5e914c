"""Continuous ingest of incoming lines and order requests.

Each micro-batch is applied with the batch ingest rules through
``foreachBatch``. The stream's own earlier verdicts are the history the rules
need (earlier line ids, first arrivals, requests already numbered), so the
final tables do not depend on how the input was cut into micro-batches. A
micro-batch is written under the batch id ``<stream>-<epoch>``; when Spark
replays an epoch after a failure or restart, the same partitions are rewritten
and the batch is judged against the state without itself, so nothing is
counted twice. Progress is recorded in the query's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.calendar import day_of_week
from salesmart.functions.times import hour_of, time_period
from salesmart.jobs import context
from salesmart.jobs.ingest import INCOMING_COLUMNS, REQUEST_COLUMNS, apply_incoming_lines, apply_order_requests
from salesmart.operators.broadcast import rows_with_keys
from salesmart.operators.positions import number_by_file
from salesmart.plans import ingest
from salesmart.sources.warehouse import Warehouse


def _own_batches(wh: Warehouse, prefix: str, exclude: str | None = None) -> list[str]:
    return [i for i in wh.committed() if i.startswith(prefix + "-") and i != exclude]


class LineStreamIngest:
    """``foreachBatch`` handler applying incoming lines to a warehouse.

    Only the part of the stream's history that shares a line id or an order
    id with the micro-batch is read (the batch's keys are broadcast into the
    history scan), and the number of rows seen so far is carried from batch
    to batch, so a micro-batch costs in proportion to itself, not to the
    stream so far. After a restart the count is taken once from the history.
    """

    def __init__(self, wh: Warehouse, prefix: str = "linestream"):
        self.wh, self.prefix = wh, prefix
        self._seen: tuple[str, int] | None = None

    def batch_id(self, epoch_id: int) -> str:
        return f"{self.prefix}-{epoch_id:012d}"

    def history(self, batch_id: str) -> DataFrame | None:
        return self.wh.read_batches("incoming_lines_verdicts", _own_batches(self.wh, self.prefix, batch_id))

    def _rows_before(self, batch_id: str, history: DataFrame | None) -> int:
        if self._seen is not None and self._seen[0] < batch_id:
            return self._seen[1]
        return history.count() if history is not None else 0

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        batch_id = self.batch_id(epoch_id)
        history = self.history(batch_id)
        seen = self._rows_before(batch_id, history)
        rows = number_by_file(batch, "source_row", start=seen).checkpoint(eager=True)
        relevant = None
        if history is not None:
            relevant = rows_with_keys(history, rows, "line_id").unionByName(
                rows_with_keys(history, rows, "order_id")).distinct()
        apply_incoming_lines(self.wh, rows, batch_id, history=relevant)
        self._seen = (batch_id, seen + rows.count())
        self.after_batch(batch_id)

    def after_batch(self, batch_id: str) -> None:
        """Hook for marts kept current with the stream."""

    def verdicts(self) -> DataFrame:
        ids = _own_batches(self.wh, self.prefix)
        frames = self.wh.read_batches("incoming_lines_verdicts", ids)
        return frames.select(*INCOMING_COLUMNS) if frames is not None else None


class BusiestTimesStream(LineStreamIngest):
    """Line ingest that also keeps the weekday-by-hour mart current.

    The mart is stored as additive deltas: one base delta from the fact table
    at the start and one per micro-batch. A micro-batch adds its accepted
    lines to their cell, and an order to its cell's distinct orders when the
    order had no fact row before (an order's date and time, hence its cell,
    never change). The prior-fact check reads only the batch's orders, in the
    months it touches, through partition pruning of the fact table.
    """

    MART = "busiest_times_deltas"

    def __init__(self, wh: Warehouse, prefix: str = "busystream"):
        super().__init__(wh, prefix)
        base_id = f"{prefix}-base"
        if base_id not in wh.committed():
            fact = context.fact_rows(wh)
            wh.save_batch(self._cells(fact).groupBy("day_of_week", "order_hour").agg(
                F.count(F.lit(1)).alias("order_count"), F.count_distinct("order_id").alias("distinct_orders")),
                self.MART, base_id)
            wh.commit("busiest_times_stream", base_id)

    @staticmethod
    def _cells(fact: DataFrame) -> DataFrame:
        return fact.select(day_of_week(F.col("order_date")).alias("day_of_week"),
                           hour_of(F.col("order_time")).alias("order_hour"), "order_id", "order_year",
                           "order_month")

    def after_batch(self, batch_id: str) -> None:
        wh = self.wh
        new_rows = self._cells(wh.read_batch(context.FACT, batch_id))
        months = [tuple(r) for r in new_rows.select("order_year", "order_month").distinct().collect()]
        prior = context.fact_rows(wh, exclude=batch_id)
        month_filter = F.lit(False)
        for year, month in months:
            month_filter = month_filter | (F.col("order_year").eqNullSafe(year) & F.col("order_month").eqNullSafe(month))
        prior_orders = rows_with_keys(prior.where(month_filter).select("order_id"), new_rows, "order_id")
        fresh = new_rows.select("day_of_week", "order_hour", "order_id").distinct().join(
            prior_orders, "order_id", "left_anti")
        lines = new_rows.groupBy("day_of_week", "order_hour").agg(F.count(F.lit(1)).alias("order_count"))
        orders = fresh.groupBy("day_of_week", "order_hour").agg(F.count(F.lit(1)).alias("distinct_orders"))
        delta = lines.join(orders, ["day_of_week", "order_hour"], "full").na.fill(0, ["order_count", "distinct_orders"])
        wh.save_batch(delta, self.MART, batch_id + "-mart")
        wh.commit("busiest_times_stream", batch_id + "-mart")

    def mart(self) -> DataFrame:
        ids = [i for i in self.wh.committed() if i.startswith(self.prefix + "-") and
               (i.endswith("-mart") or i.endswith("-base"))]
        deltas = self.wh.read_batches(self.MART, ids)
        cells = deltas.groupBy("day_of_week", "order_hour").agg(
            F.sum("order_count").cast("long").alias("order_count"),
            F.sum("distinct_orders").cast("long").alias("distinct_orders"))
        return cells.select("day_of_week", "order_hour", time_period(F.col("order_hour")).alias("time_period"),
                            "order_count", "distinct_orders").orderBy(
            F.asc_nulls_first("day_of_week"), F.asc_nulls_first("order_hour"))


class RequestStreamIngest:
    """``foreachBatch`` handler applying order requests to a warehouse.

    Ids continue from the largest order and line ids stored before the
    stream's first batch. Requests are numbered in the order in which their
    first copies arrive, on from the count the stream numbered before, so
    the ids do not depend on how the stream is cut. Later copies are ignored,
    also those of a request seen in an earlier micro-batch.
    """

    def __init__(self, wh: Warehouse, prefix: str = "requeststream"):
        self.wh, self.prefix = wh, prefix
        self._numbered: tuple[str, int] | None = None
        self._id_base: tuple[int, int] | None = None

    def _base_ids(self, batch_id: str) -> tuple[int, int]:
        """Largest order and line ids before the stream's first batch (read once)."""
        if self._id_base is None:
            before_stream = _own_batches(self.wh, self.prefix) + [batch_id]
            orders, lines = ingest.request_id_base(context.kept(self.wh, "sales_orders", before_stream),
                                                   context.kept(self.wh, "sales_lines", before_stream))
            row = self.wh.spark.range(1).select(orders.alias("o"), lines.alias("l")).first()
            self._id_base = (row["o"], row["l"])
        return self._id_base

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        wh = self.wh
        batch_id = f"{self.prefix}-{epoch_id:012d}"
        history = wh.read_batches("order_request_verdicts", _own_batches(wh, self.prefix, batch_id))
        columns = ["request_id", "product_id", "quantity", "requested_at"]
        rows = number_by_file(batch, "source_row").groupBy("request_id").agg(F.min_by(F.struct("source_row", *columns[1:]), "source_row").alias("first"))
        requests = rows.select("request_id", "first.*").checkpoint(eager=True)
        numbered_before = 0
        if history is not None:
            seen = rows_with_keys(history.select("request_id"), requests, "request_id")
            requests = requests.join(seen, "request_id", "left_anti")
            if self._numbered is not None and self._numbered[0] < batch_id:
                numbered_before = self._numbered[1]
            else:
                numbered_before = history.count()
        max_order, max_line = self._base_ids(batch_id)
        verdicts = apply_order_requests(wh, requests, batch_id, id_base=(F.lit(max_order), F.lit(max_line)),
                                        numbered_before=numbered_before, order="source_row")
        self._numbered = (batch_id, numbered_before + verdicts.count())

    def verdicts(self) -> DataFrame:
        frames = self.wh.read_batches("order_request_verdicts", _own_batches(self.wh, self.prefix))
        return frames.select(*REQUEST_COLUMNS) if frames is not None else None

