"""WARC archives of web pages: written by Spark, read back in parallel with verified record boundaries.

An archive is cut into ranges that tasks scan for the record magic. Pages may quote that magic, so every hit is only a
candidate: it names its successor, the place where the next record must begin by its declared length. Within a range
tasks follow these links themselves, up to the first place behind the range; from there pointer jumping from the
file's start, with jumps that double each round, finds where the true chain enters each range. Only records on the
chain are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators.broadcast import small_side
from salesmart.session import ensure_checkpoint_dir

MAGIC = b"WARC/1.1\r\n"
RANGE_BYTES = 8 << 20
HEADER_BYTES = 2048  # Read at first; a longer header is read on to its end.
BATCH_BYTES = 8 << 20
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)", re.IGNORECASE)
_DATE = "2000-01-01T00:00:00Z"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32."""
    digits = F.sha1(payload)
    # Five hexadecimal digits are four of base 32, which `conv` writes as 0-9 and A-V.
    groups = [F.lpad(F.conv(F.substring(digits, 5 * n + 1, 5), 16, 32), 4, "0") for n in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add `payload`, `payload_bytes`, `payload_digest` and `refers_to` to pages with `page_id` and `html`.

    `refers_to` is the smallest page_id with the same payload, for all other pages with it if it has at least
    `least_bytes`; else null. A null page is empty.
    """
    payload = F.coalesce("html", F.lit(""))
    hashed = pages.withColumns({"payload": payload, "payload_bytes": F.octet_length(payload).cast("long"),
                                "payload_digest": payload_digest(payload)})
    slim = pages.select("page_id", payload_digest(payload).alias("_digest"), F.octet_length(payload).alias("_bytes"))
    first = (slim.where(F.col("_bytes") >= least_bytes).groupBy("_digest").agg(F.min("page_id").alias("_first"), F.count("*").alias("_n"))
             .where("_n > 1").drop("_n"))
    copies = slim.join(first, "_digest").where("page_id != _first").select(F.col("page_id").alias("_copy"), "_first").distinct()
    ensure_checkpoint_dir(pages.sparkSession)
    # Unless copies are very many, their ids go to the pages, whose texts then cross no shuffle.
    return (hashed.join(small_side(copies.checkpoint()), F.col("page_id") == F.col("_copy"), "left")
            .withColumn("refers_to", F.col("_first")).drop("_copy", "_first"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write one record per page into archives in a new `folder`.

    A page whose payload an earlier page has becomes a `revisit` of it without a block. Line ends inside a url are
    written as %0D and %0A; a null url or page_id has no header.
    """
    rows = with_first_copies(pages, least_bytes)
    copy = F.col("refers_to").isNotNull()
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    head = F.concat(
        F.lit(MAGIC.decode()), line("WARC-Type", F.when(copy, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Date", F.lit(_DATE)), line("WARC-Target-URI", url), line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        line("Content-Length", F.when(copy, 0).otherwise(F.col("payload_bytes")).cast("string")), F.lit("\r\n"))
    # The writer adds the last line feed of each record.
    record = F.concat(head, F.when(copy, "").otherwise(F.col("payload")), F.lit("\r\n\r"))
    rows.select(record.alias("value")).write.option("lineSep", "\n").text(folder)


def _open(path: str) -> pa.NativeFile:
    files, name = pafs.FileSystem.from_uri(path)
    return files.open_input_file(name)


def _read_header(file: pa.NativeFile, data: bytearray, at: int) -> None:
    """Read on until `data` has the blank line that ends the header at this place, or the file ends."""
    step = HEADER_BYTES
    while data.find(b"\r\n\r\n", at) < 0:
        at = max(at, len(data) - 3)
        more = file.read(step)
        if not more:
            return
        data += more
        step *= 2


def _blocks(data: bytearray, places: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, start of the block, its length) of the records at these places whose header is whole, last first.

    What follows a later place is not searched again, so many magics before one blank line take no longer.
    """
    later, end, length = len(data), -1, None
    for at in reversed(places):
        found = data.find(b"\r\n\r\n", at, later)
        length = _LENGTH.search(data, at, found + 2 if found >= 0 else later) or length
        end = found if found >= 0 else end
        if length and length.end() <= end:
            yield at, end + 4, int(length[1])
        later = at


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Candidates of each range with the place behind the range to which their chain leads."""
    for batch in batches:
        for path, size, width, start in zip(batch["path"], batch["length"], batch["width"], batch["start"], strict=True):
            stop = min(start + width, size)
            with _open(path) as file:
                file.seek(start)
                data = bytearray(file.read(min(stop + HEADER_BYTES, size) - start))
                hits = [m.start() for m in re.finditer(re.escape(MAGIC), bytes(data)) if m.start() < stop - start]
                if hits:
                    _read_header(file, data, hits[-1])
            exits: dict[int, int] = {}
            for at, block, length in _blocks(data, hits):
                after = start + block + length + 4
                if after >= stop or after in exits:
                    exits[start + at] = exits.get(after, after)
            yield pd.DataFrame({"path": path, "place": list(exits), "next": list(exits.values())}).astype({"place": "int64", "next": "int64"})


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of the chain from each entry to the end of its range."""
    for batch in batches:
        for path, size, width, place in zip(*(batch.column(c).to_pylist() for c in ("path", "length", "width", "place")), strict=True):
            stop = min((place // width + 1) * width, size)
            rows, held = [], 0
            with _open(path) as file:
                while place < stop:
                    file.seek(place)
                    head, block = bytearray(file.read(HEADER_BYTES)), None
                    if head.startswith(MAGIC):
                        _read_header(file, head, 0)
                        block = next((found[1:] for found in _blocks(head, [0])), None)
                    if block is None or place + sum(block) + 4 > size:
                        raise ValueError(f"{path} is damaged: no whole record at byte {place}")
                    file.seek(place + block[0])
                    rows.append((path, place, head[len(MAGIC) : block[0] - 4].decode(), file.read(block[1])))
                    place, held = place + sum(block) + 4, held + block[1]
                    if held > BATCH_BYTES or place >= stop:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.string(), pa.int64(), pa.string(), pa.binary()), strict=True)],
                            names=["path", "place", "header", "payload"])
                        rows, held = [], 0


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """`path`, `place`, `header` and `payload` of every record in the archives of a folder.

    A magic inside a payload starts no record. An archive that breaks off or has bytes between records is an error.
    Headers may have any length. Empty files have no records.
    """
    ensure_checkpoint_dir(spark)
    files = spark.read.format("binaryFile").load(folder).select(
        "path", "length", F.lit(range_bytes).cast("long").alias("width")).where("length > 0")
    ranges = files.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.col("width"))))
    spread = ranges.repartition(max(1, ranges.count()), "path", "start")
    jumps = spread.mapInPandas(_scan, "path string, place long, next long").checkpoint()
    entries = files.select("path", F.lit(0).cast("long").alias("place")).checkpoint()
    known = entries.count()
    while True:
        reached = entries.join(jumps, ["path", "place"]).select("path", F.col("next").alias("place")).join(files, "path").where("place < length")
        entries = entries.unionByName(reached.select("path", "place")).distinct().checkpoint()
        count = entries.count()
        if count == known:
            break
        known = count
        onward = jumps.select("path", F.col("place").alias("next"), F.col("next").alias("_after"))
        jumps = (jumps.join(onward, ["path", "next"], "left")
                 .select("path", "place", F.coalesce("_after", "next").alias("next")).checkpoint())
    return (entries.join(files, "path").repartition(max(1, known), "path", "place")
            .mapInArrow(_read, "path string, place long, header string, payload binary"))


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages into archives in the cluster's shared folder and describe them as read back.

    Returns `page_id`, `payload_bytes`, `payload_digest`, `record_type` and `refers_to`. Figures of responses come from the
    payloads read, those of revisits from their headers.
    """
    folder = f"{ensure_checkpoint_dir(pages.sparkSession)}/warc-{uuid4().hex}"
    write_archives(pages, folder, least_bytes)
    field = lambda name, value=r"([^\r]*)": F.regexp_extract("header", rf"(?:^|\r\n){name}: {value}", 1)
    number = lambda text: F.when(text != "", text).cast("long")
    revisit = field("WARC-Type") == "revisit"
    return read_archives(pages.sparkSession, folder).select(
        number(field("WARC-Record-ID", r"<urn:page:(-?\d+)>")).alias("page_id"),
        F.when(revisit, number(field("X-Payload-Length"))).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, field("WARC-Payload-Digest", r"sha1:(\w+)")).otherwise(payload_digest(F.col("payload"))).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), number(field("WARC-Refers-To", r"<urn:page:(-?\d+)>")).alias("refers_to"))
