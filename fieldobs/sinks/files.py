"""Writers: per-feed CSV snapshots, typed tables, quoted CSV exports and CSV text lines.

Every writer is a distributed write of shards (no ``coalesce(1)``), so output size is bounded only by the
cluster. Readers that go with them read a folder of shards back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.csvtext import CSV_FILE_OPTIONS, CSV_WRITE_OPTIONS, format_line, quote_if_needed
from ..functions.text import null_if_empty
from ..schema import RECORD_COLUMNS
from ..sources.snapshots import assemble_records

# First column of files whose other columns differ: the response a record came from.
ROW_KEY = "response_id"


def write_feed_snapshots(records: DataFrame, path: str, feed_col: str = "feed") -> None:
    """Write each feed's records as a CSV snapshot with a header, replacing only the feeds present.

    The folder is partitioned by feed and overwritten in dynamic mode, so a feed without rows in this batch keeps
    its earlier snapshot. Values are written untrimmed with doubled quotes.
    """
    (
        records.select(feed_col, *RECORD_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .option("header", "true")
        .partitionBy(feed_col)
        .csv(path)
    )


def read_feed_snapshots(spark: SparkSession, path: str, feed_col: str = "feed") -> DataFrame:
    """Read a snapshot folder back: feed plus the 13 record fields as text, header used."""
    schema = ", ".join(f"`{c}` string" for c in RECORD_COLUMNS) + f", `{feed_col}` string"
    df = (
        spark.read.schema(schema)
        .options(**CSV_FILE_OPTIONS)
        .option("header", "true")
        .csv(path)
    )
    return df.select(feed_col, *RECORD_COLUMNS)


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a typed table as Parquet: ``append`` creates it when absent and keeps duplicates; ``overwrite``
    replaces its contents."""
    df.write.mode(mode).parquet(path)


def write_quoted_csv(df: DataFrame, path: str, columns: Sequence[str] = RECORD_COLUMNS) -> None:
    """Export ``columns`` in order as CSV shards, each with a header: values in double quotes, NULL an empty field.

    Spark's CSV writer would quote NULL as well, which makes it look like empty text, so lines are formatted here and
    the text writer stores them.
    """
    # The low 33 bits of the id count the rows of a task, and a task writes one shard.
    starts_shard = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    header = F.when(starts_shard, F.lit(",".join(columns) + "\n")).otherwise(F.lit(""))
    lines = df.select(F.concat(header, format_line(list(columns), always_quote=True)).alias("value"))
    lines.write.mode("overwrite").option("maxRecordsPerFile", 0).text(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """Read CSV shards with a header back as text columns; quoted fields may hold line breaks."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (
        spark.read.schema(schema)
        .options(**CSV_FILE_OPTIONS)
        .option("header", "true")
        .csv(path)
    )


def write_csv_lines(df: DataFrame, path: str, columns: Sequence[str] = RECORD_COLUMNS) -> None:
    """Write each row as one CSV-formatted text line (no header) into shards named ``*.csv``.

    A field is quoted, with inner quotes doubled, exactly when it holds a comma, quote or line break; NULL is
    an empty field.
    """
    df.select(*columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS, comment="\x00").csv(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """The text of every record under ``path`` as it was written, one row ``line`` each; quoted fields may span lines."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("object_name"),
        F.lit(0).cast("bigint").alias("generation"),
        (F.monotonically_increasing_id() + 2).alias("line_no"),  # line 1 would be a header
        F.col("value").alias("line"),
    )
    return assemble_records(lines, keep_cr=True).select(F.col("record").alias("line"))


def write_by_columns(records: DataFrame, path: str, files: int = 1) -> None:
    """Write records of different column lists in one go, as CSV files that each have their own header.

    ``records`` has ``feed``, the key ``response_id``, and two arrays of text as long as each other: ``names``, the record's
    columns, and ``fields``. Records with the same columns share at most ``files`` files of a feed, under
    ``feed=.../columns=<digest of the header>``. The key is the first column of every file. :func:`read_by_columns` reads them back.
    """
    header = F.concat_ws(",", F.lit(ROW_KEY), F.array_join(F.transform("names", quote_if_needed), ","))
    line = F.concat_ws(",", F.col(ROW_KEY).cast("string"), F.array_join(F.transform("fields", quote_if_needed), ","))
    rows = records.select(
        "feed", header.alias("header"), F.md5(header).alias("columns"), F.pmod(F.xxhash64(ROW_KEY), F.lit(files)).alias("part"),
        ROW_KEY, line.alias("line"),
    )
    first = F.row_number().over(Window.partitionBy("feed", "columns", "part").orderBy(ROW_KEY)) == 1
    text = F.when(first, F.concat("header", F.lit("\n"), "line")).otherwise(F.col("line"))
    rows.select("feed", "columns", "part", text.alias("value")).write.partitionBy("feed", "columns", "part").text(path)


def read_by_columns(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the files of :func:`write_by_columns` by their headers.

    Returns the key, ``feed``, ``header`` (the record's column names joined by commas) and ``names`` as text, NULL where a file
    lacks the column or the field is empty.
    """
    # A file's first line starts with the key's name, where records have a number.
    heads = spark.read.text(path).filter(F.col("value").startswith(ROW_KEY))
    width = heads.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    generic = [f"_{i}" for i in range(width)]
    schema = ", ".join(f"`{c}` string" for c in (*generic, "feed", "columns"))
    rows = spark.read.schema(schema).options(**CSV_FILE_OPTIONS).csv(path)
    rows = rows.select("feed", "columns", F.array(*generic).alias("fields"))
    is_head = F.col("fields")[0] == ROW_KEY
    columns = rows.filter(is_head).groupBy("columns").agg(F.first("fields").alias("names"))  # one row per column list
    bound = rows.filter(~is_head).join(columns, "columns")
    at = {c: F.array_position("names", c).cast("int") for c in names}
    given = F.filter(F.slice("names", 2, max(1, width - 1)), lambda c: c.isNotNull())
    return bound.select(
        F.col("fields")[0].cast("bigint").alias(ROW_KEY),
        "feed",
        F.array_join(given, ",").alias("header"),
        *(null_if_empty(F.when(i > 0, F.try_element_at("fields", i))).alias(c) for c, i in at.items()),
    )
