"""Text-file exports in the two dialects the restaurant's tools use.

* plain: header line, comma separators, LF line ends, no quoting, and an empty
  field for NULL or empty text (products, order headers, order lines). Every
  value stands bare, a trailing carriage return included; a value with a comma
  or line feed has no place in such a file and fails the export;
* quoted: header line, every field double-quoted, Windows-1252 and CRLF line
  ends (product types). Spark's codecs cover ISO-8859-1, which differs from
  Windows-1252 only in the bytes 0x80-0x9F (curly quotes, dashes, euro sign);
  those characters are mapped onto those bytes before writing and back after
  reading.

Rows are exported in file order (a range-partitioned sort on the position),
so that reading the part files back in their order gives the original order.
On reading, a row's position is the triple (number of the file, split start,
place in the split), which orders rows exactly as they lie in the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from salesmart.operators.positions import file_order_column


def _windows_1252_high_range() -> tuple[str, str]:
    """The characters Windows-1252 puts on the bytes 0x80-0x9F, paired with the
    ISO-8859-1 characters of the same bytes (undefined bytes are left alone)."""
    latin, windows = [], []
    for byte in range(0x80, 0xA0):
        try:
            char = bytes([byte]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        latin.append(chr(byte))
        windows.append(char)
    return "".join(latin), "".join(windows)


LATIN1_C1, WINDOWS_1252_C1 = _windows_1252_high_range()


def to_windows_1252_bytes(col):
    """Text column whose Windows-1252-only characters sit on their single bytes."""
    return F.translate(col, WINDOWS_1252_C1, LATIN1_C1)


def from_windows_1252_bytes(col):
    return F.translate(col, LATIN1_C1, WINDOWS_1252_C1)


PLAIN = {"header": "true", "sep": ",", "quote": "", "lineSep": "\n", "nullValue": "",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
QUOTED = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "quoteAll": "true", "lineSep": "\r\n",
          "encoding": "ISO-8859-1", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def _bare_line(columns: list[str]) -> Column:
    """A row of the plain dialect, after the header line if it is the first of its file."""
    def bare(name: str) -> Column:
        text = F.col(name).cast("string")
        unfit = F.raise_error(F.concat(F.lit(f"{name} holds a comma or line feed: "), text))
        return F.when(text.rlike("[,\n]"), unfit).otherwise(F.coalesce(text, F.lit("")))

    # Each task writes one file; the low 33 bits of the id count its rows.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    return F.concat(F.when(first, F.lit(",".join(columns) + "\n")).otherwise(F.lit("")),
                    F.concat_ws(",", *(bare(c) for c in columns)))


def export(df: DataFrame, path: str, dialect: dict[str, str], order: str = "source_row") -> None:
    """Write ``df`` (without ``order``) as text in ``dialect``, rows in ``order``."""
    ordered = df.orderBy(order).drop(order)
    if dialect is PLAIN:
        ordered.select(_bare_line(ordered.columns).alias("value")).write.mode("overwrite").text(path, lineSep="\n")
        return
    ordered = ordered.withColumns({c: to_windows_1252_bytes(F.col(c)) for c in _text_columns(ordered)})
    ordered.write.mode("overwrite").options(**dialect).csv(path)


def _positioned(scan: DataFrame, path: str, columns: list[str], position: str) -> DataFrame:
    """``columns`` of a scan of the text files in ``path`` and each row's ``position``.

    Every row is sorted and stored with its position, so that holds the file's number instead of its long path.
    """
    # One row per file; their contents are not read.
    paths = scan.sparkSession.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("_path"))
    files = paths.select("_path", F.row_number().over(Window.orderBy(file_order_column(F.col("_path")))).alias("_file"))
    placed = scan.select(*columns, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                         F.monotonically_increasing_id().alias("_place"))
    number = F.coalesce("_file", F.raise_error(F.concat(F.lit("file appeared while reading: "), F.col("_path"))).cast("int"))
    return placed.join(F.broadcast(files), "_path", "left").select(
        *columns, F.struct(number.alias("file"), F.col("_start").alias("start"), F.col("_place").alias("place")).alias(position))


def read_back(spark: SparkSession, path: str, schema: StructType, dialect: dict[str, str],
              position: str = "source_row") -> DataFrame:
    """Read an export with its declared schema; malformed rows fail the read.

    ``position`` is a struct that sorts in file order.
    """
    # The plain dialect ends lines with LF only, so a CR at the end of a value
    # is not mistaken for a part of the line end.
    options = {k: v for k, v in dialect.items() if k != "quoteAll" and not (k == "lineSep" and dialect is QUOTED)}
    # Quoted values may hold line breaks; the files are still split by lines
    # for the plain dialect, whose tables grow with the business.
    options["multiLine"] = "true" if dialect is QUOTED else "false"
    df = spark.read.schema(schema).options(**options).option("mode", "FAILFAST").csv(path)
    if dialect is QUOTED:
        df = df.withColumns({c: from_windows_1252_bytes(F.col(c)) for c in _text_columns(df)})
    return _positioned(df, path, schema.names, position)


MALFORMED = "_malformed"


def read_tolerant(spark: SparkSession, path: str, schema: StructType, dialect: dict[str, str],
                  position: str = "source_row") -> DataFrame:
    """Read text files whose rows may not fit the schema.

    A row with a value that does not parse (a word where a number belongs, too
    many or too few fields) keeps its other values and carries its raw text in
    ``_malformed``; the load rules reject such rows first. Empty fields are NULL.
    """
    # Files from other tools may end lines with CR LF whatever they declare, so
    # line ends are detected rather than taken from the dialect.
    options = {k: v for k, v in dialect.items() if k not in ("quoteAll", "lineSep")}
    options["multiLine"] = "true" if dialect is QUOTED else "false"
    wide = StructType(schema.fields + [StructField(MALFORMED, StringType())])
    df = (spark.read.schema(wide).options(**options).option("mode", "PERMISSIVE")
          .option("columnNameOfCorruptRecord", MALFORMED).csv(path))
    if dialect is QUOTED:
        df = df.withColumns({c: from_windows_1252_bytes(F.col(c)) for c in schema.names
                             if schema[c].dataType.typeName() == "string"})
    return _positioned(df, path, wide.names, position)
