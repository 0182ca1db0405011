"""Landed CSV snapshot files, held as a table of physical lines.

A file is one ``(object_name, generation)``; ``line_no`` orders its lines and line 1 is the header. Working on
lines keeps every step a DataFrame operation: headers are one row per file, data lines are parsed with
``from_csv``, and records whose quoted field spans lines are stitched together with window functions. Files in a
folder are turned into the same line table by :func:`lines_of_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.csvtext import CSV_READ_OPTIONS, parse_fields
from ..functions.text import drop_trailing_cr, null_if_empty, strip_bom_cr
from ..schema import RECORD_COLUMNS, RECORD_HEADER
from ..session import broadcast_if_small, work_path

FILE_KEY = ["object_name", "generation"]

# One CSV field as Python's csv reader takes it from the start of a line: a quoted part (doubled quotes inside)
# followed by any text up to the comma, or unquoted text, or nothing. Possessive so a doubled quote is never
# mistaken for a closing one.
_FIELD = r'(?:"(?:[^"]|"")*+"[^,]*|[^,"][^,]*|)'
# A line that starts outside quotes and ends outside quotes. Groups repeat possessively, so a line of thousands of
# fields needs no stack.
_CLOSED_LINE = rf"^(?:{_FIELD},)*+{_FIELD}$"
# A line that starts inside an open quoted field and ends outside quotes.
_CLOSING_LINE = rf'^(?:[^"]|"")*+"[^,]*(?:,{_FIELD})*+$'


def lines_of_files(spark: SparkSession, path: str | list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Line table of the CSV files under ``path`` (or several); ``object_name`` is each file's full path, ``generation`` 0.

    Large files are split among tasks, so lines are not counted: a file's header has ``line_no`` 1, and the others
    rising numbers above 1. Lines of nothing but white space are left out. ``keep`` names partition columns of the
    folder (such as ``feed=...``) to carry along.
    """
    key = [F.col("_metadata.file_path").alias("object_name"), F.lit(0).cast("bigint").alias("generation"), *keep]
    position = F.monotonically_increasing_id()
    starts = spark.read.text(path, lineSep="\n").filter(F.col("_metadata.file_block_start") == 0)
    first = starts.select(*key, position.alias("_at"), "value").groupBy(*FILE_KEY, *keep)
    header = first.agg(F.min_by("value", "_at").alias("line")).select(*FILE_KEY, F.lit(1).cast("bigint").alias("line_no"), "line", *keep)
    # One column without quotes gives each line as it stands; the CSV source leaves out every file's first line.
    whole_lines = {"header": "true", "sep": "\x01", "quote": "", "lineSep": "\n"}
    rest = spark.read.schema("value string").options(**whole_lines).csv(path)
    return header.unionByName(rest.select(*key, (position + 2).alias("line_no"), F.col("value").alias("line")))


def lines_of_objects(spark: SparkSession, objects: list[tuple[str, str, str, int]]) -> DataFrame:
    """Line table of stored objects, each given as its path, the same path as Spark reports it, its name and generation.

    Files are read as in :func:`lines_of_files`, so a large one is split among tasks.
    """
    if not objects:
        return spark.createDataFrame([], "object_name string, generation bigint, line_no bigint, line string")
    lines = lines_of_files(spark, sorted({path for path, *_ in objects})).withColumnRenamed("object_name", "_path").drop("generation")
    keys = spark.createDataFrame([key for _, *key in objects], "_path string, object_name string, generation bigint")
    return lines.join(broadcast_if_small(keys), "_path").select(*FILE_KEY, "line_no", "line")


def file_facts(lines: DataFrame) -> DataFrame:
    """One stored row per file: ``header`` (BOM and CR removed) and ``spans_lines``, whether a quoted field may go on
    in the next line. A file with neither a header nor such a field has no row.

    Reading by header needs both several times, so one pass over the lines writes them to the working folder. Only lines that
    tell something are grouped: headers, and lines that end inside a quoted field.
    """
    quoted = F.col("line").contains('"')
    facts = lines.select(
        *FILE_KEY,
        F.when(F.col("line_no") == 1, strip_bom_cr("line")).alias("header"),
        F.when((F.col("line_no") > 1) & quoted, _opens_quote(drop_trailing_cr("line"))).otherwise(F.lit(False)).alias("opens"),
    )
    telling = facts.filter(F.col("header").isNotNull() | F.col("opens"))
    return _stored(telling.groupBy(*FILE_KEY).agg(F.max("header").alias("header"), F.max("opens").alias("spans_lines")), "snapshot-files")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _opens_quote(value: Column) -> Column:
    """Whether a line that starts outside quotes ends inside; the pattern runs only on lines that hold a quote."""
    return F.when(value.contains('"'), ~value.rlike(_CLOSED_LINE)).otherwise(F.lit(False))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: the header text (BOM and CR removed), its names, and whether it is the record's."""
    h = strip_bom_cr("line")
    return lines.filter(F.col("line_no") == 1).select(
        *FILE_KEY,
        h.alias("header"),
        F.split(h, ",").alias("header_names"),
        (h == F.lit(RECORD_HEADER)).alias("header_ok"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Every line after the header with a trailing CR removed, blank lines left out, as ``value``."""
    return (
        lines.filter(F.col("line_no") > 1)
        .select(*FILE_KEY, "line_no", drop_trailing_cr("line").alias("value"))
        .filter(F.col("value") != F.lit(""))
    )


def parse_positional(lines: DataFrame) -> DataFrame:
    """Data lines parsed by position against the 13 record names, whatever the header says."""
    parsed = data_lines(lines).withColumn("_r", parse_fields("value", RECORD_COLUMNS))
    return parsed.select(*FILE_KEY, "line_no", *[F.col("_r")[c].alias(c) for c in RECORD_COLUMNS])


def _with_prefix_state(df: DataFrame, order_window, is_const: Column, const_val: Column, is_neg: Column) -> DataFrame:
    """Add the running composition of two-state maps along ``order_window`` (rows from the start to the row).

    A map either forces a state (``is_const`` with ``const_val``), flips it (``is_neg``) or keeps it. Adds
    ``_negs`` (flips so far), ``_cval`` (last forced value, NULL if none yet) and ``_negs_at_c`` (flips up to
    that forcing row): the state after a row is ``_cval`` flipped ``_negs - _negs_at_c`` times, or the
    starting state flipped ``_negs`` times when nothing was forced yet.
    """
    staged = df.withColumns(
        {
            "_negs": F.sum(is_neg.cast("int")).over(order_window),
            "_cval": F.last(F.when(is_const, const_val), ignorenulls=True).over(order_window),
        }
    )
    return staged.withColumn(
        "_negs_at_c", F.last(F.when(is_const, F.col("_negs")), ignorenulls=True).over(order_window)
    )


def assemble_records(
    lines: DataFrame, chunk_lines: int = 100_000, files: DataFrame | None = None, keep_cr: bool = False
) -> DataFrame:
    """Logical CSV records of every file: a quoted field may span lines, blank lines outside quotes give none.

    Each data line gets two bits from regular expressions: whether it leaves a quote open when it starts outside
    quotes, and whether it closes one when it starts inside. That makes the line a map on the two states (stay,
    flip, or force open or closed), and the state after a line is the composition of all maps before it. Only
    files holding a line that can open a quote need this; all other lines are records on their own.

    The composition is done in two levels so no file is sorted whole in one task: lines are cut into chunks of
    ``chunk_lines``; each chunk composes its own lines (a window over at most ``chunk_lines`` rows), each chunk
    is summarised as one map, the chunk maps of a file are composed (one row per chunk), and the state entering
    each chunk is joined back. ``files`` are the :func:`file_facts` of ``lines``, if at hand. A carriage return at a
    line's end counts as part of the line break unless ``keep_cr``. Returns ``object_name``, ``generation``, ``line_no`` (of
    the record's first line) and ``record`` (lines joined by newline).
    """
    files = file_facts(lines) if files is None else files
    # One row per file, which adaptive execution broadcasts when small.
    spanning_files = files.filter("spans_lines").select(*FILE_KEY)
    value = F.col("line") if keep_cr else drop_trailing_cr("line")
    body = lines.filter(F.col("line_no") > 1).select(*FILE_KEY, "line_no", value.alias("value"))
    simple = body.join(spanning_files, FILE_KEY, "left_anti").filter(F.col("value") != F.lit("")).select(
        *FILE_KEY, "line_no", F.col("value").alias("record")
    )

    chunk_key = [*FILE_KEY, "_chunk"]
    flagged = body.join(spanning_files, FILE_KEY, "left_semi").withColumns(
        {
            "_opens": _opens_quote(F.col("value")),
            "_closes": F.when(F.col("value").contains('"'), F.col("value").rlike(_CLOSING_LINE)).otherwise(F.lit(False)),
        }
    )
    spanning = flagged.withColumns(
        {
            "_chunk": F.floor((F.col("line_no") - 2) / F.lit(chunk_lines)).cast("long"),
            "_is_const": F.col("_opens") != F.col("_closes"),
            "_is_neg": F.col("_opens") & F.col("_closes"),
        }
    )
    in_chunk = Window.partitionBy(*chunk_key).orderBy("line_no")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _with_prefix_state(
        spanning, upto, F.col("_is_const"), F.col("_opens").cast("int"), F.col("_is_neg")
    ).withColumn("_since", F.col("_negs") - F.coalesce(F.col("_negs_at_c"), F.lit(0)))
    local = _stored(local, "spanning-lines")  # every later step starts from these lines

    # Each chunk as one map: forced (to its last forced value flipped by the flips after it) or flip/keep.
    chunks = local.groupBy(*chunk_key).agg(F.max(F.struct("line_no", "_cval", "_since")).alias("_end"))
    chunks = chunks.select(
        *chunk_key,
        F.col("_end._cval").isNotNull().alias("_c_const"),
        F.pmod(F.col("_end._cval") + F.col("_end._since"), F.lit(2)).alias("_c_val"),
        (F.col("_end._cval").isNull() & (F.pmod(F.col("_end._since"), F.lit(2)) == 1)).alias("_c_neg"),
    )
    over_chunks = Window.partitionBy(*FILE_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    composed = _with_prefix_state(chunks, over_chunks, F.col("_c_const"), F.col("_c_val"), F.col("_c_neg"))
    chunk_after = F.when(F.col("_cval").isNull(), F.pmod(F.col("_negs"), F.lit(2))).otherwise(
        F.pmod(F.col("_cval") + F.col("_negs") - F.col("_negs_at_c"), F.lit(2))
    )
    entering = composed.withColumn("_after_chunk", chunk_after.cast("int")).select(
        *chunk_key,
        F.coalesce(F.lag("_after_chunk", 1).over(Window.partitionBy(*FILE_KEY).orderBy("_chunk")), F.lit(0)).alias("_enter"),
    )

    with_enter = local.join(entering, chunk_key)
    after = F.when(F.col("_cval").isNotNull(), F.pmod(F.col("_cval") + F.col("_since"), F.lit(2))).otherwise(
        F.pmod(F.col("_enter") + F.col("_since"), F.lit(2))
    )
    states = with_enter.withColumn("_after", after.cast("int")).withColumn(
        "_before", F.coalesce(F.lag("_after", 1).over(in_chunk), F.col("_enter"))
    )
    # A blank line outside quotes belongs to no record; any other line outside quotes starts one.
    kept = states.filter(~((F.col("_before") == 0) & (F.col("value") == F.lit(""))))
    starts = kept.withColumn("_start_here", F.max(F.when(F.col("_before") == 0, F.col("line_no"))).over(upto))
    # A record continuing from an earlier chunk takes the last start of the chunks before.
    last_starts = starts.groupBy(*chunk_key).agg(F.max("_start_here").alias("_last"))
    carried = last_starts.select(
        *chunk_key,
        F.max("_last").over(
            Window.partitionBy(*FILE_KEY).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_carried"),
    )
    with_start = starts.join(carried, chunk_key).withColumn("_start", F.coalesce("_start_here", "_carried"))
    stitched = with_start.groupBy(*FILE_KEY, "_start").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "value"))).alias("_parts")
    )
    joined = stitched.select(
        *FILE_KEY,
        F.col("_start").alias("line_no"),
        F.array_join(F.transform("_parts", lambda p: p["value"]), "\n").alias("record"),
    )
    return simple.unionByName(joined)


def bind_by_header(
    records: DataFrame, lines: DataFrame, names: Sequence[str] = RECORD_COLUMNS, files: DataFrame | None = None
) -> DataFrame:
    """Parse each record and bind its fields to ``names`` by the file's own header names.

    A name missing from the header gives NULL, header names not in ``names`` are dropped, and a record with fewer
    fields than its header has NULLs; empty fields are NULL. Records are parsed into as many generic fields as
    the widest header has. ``files`` are the :func:`file_facts` of ``lines``, if at hand.
    """
    files = file_facts(lines) if files is None else files
    header_names = F.split("header", ",")
    # Where each name stands is the same for all records of a file, so it is looked up once per file.
    places = F.array(*[(F.array_position(header_names, c) - 1).cast("int") for c in names])
    named = files.filter(F.col("header").isNotNull()).select(*FILE_KEY, F.size(header_names).alias("_width"), places.alias("_places"))
    width = named.agg(F.max("_width")).first()[0] or 0
    generic = [f"f{i}" for i in range(max(width, len(names)))]
    ddl = ", ".join(f"`{g}` string" for g in generic)
    parsed = records.join(named.drop("_width"), FILE_KEY).select(
        *FILE_KEY, "line_no", "_places", F.from_csv("record", ddl, CSV_READ_OPTIONS).alias("_r")
    )
    # The fields as one array column, put in the order of ``names``; an absent name's place is outside it. An expression for
    # each name would make the generated method too long for the JVM to compile.
    fields = parsed.select(*FILE_KEY, "line_no", "_places", F.array(*[F.col("_r")[g] for g in generic]).alias("_fields"))
    ordered = F.transform("_places", lambda place: null_if_empty(F.get("_fields", place))).alias("_values")
    bound = fields.select(*FILE_KEY, "line_no", ordered)
    return bound.select(*FILE_KEY, "line_no", *[F.col("_values")[i].alias(c) for i, c in enumerate(names)])


def records_by_header(lines: DataFrame, names: Sequence[str] = RECORD_COLUMNS) -> DataFrame:
    """All records of ``lines``, bound to ``names`` by their file's header; quoted fields may span lines.

    The lines are read three times: for the facts of each file, for the files whose records span lines, and for the
    rest when the result is used.
    """
    files = file_facts(lines)
    return bind_by_header(assemble_records(lines, files=files), lines, names, files)
