"""Queries and jobs over landed CSV snapshot files: scans, header checks, loads and cleaned rewrites."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.csvtext import parse_fields
from ..operators import clean as C
from ..schema import DESCRIPTOR_TYPES, RECORD_COLUMNS, TYPED_SCHEMA
from ..session import remove_work, work_path
from ..sinks.catalog import append_table
from ..sinks.files import read_csv_text, write_quoted_csv, write_table
from ..sources import snapshots as SN
from ..sources.tables import SCHEMA_FIELDS, SNAPSHOT_LINES, UPLOAD_EVENTS, read_table

FILE_KEY = SN.FILE_KEY


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SNAPSHOT_LINES)


def text_scan_skip_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every file after the first, trailing CR removed, blank lines left out."""
    return SN.data_lines(lines(spark, data_dir))


def csv_parse_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines parsed by position against the 13 record names, whatever each file's header says."""
    return SN.parse_positional(lines(spark, data_dir))


def skip_unparsable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines parsed leniently: no line (wrong field count, unclosed quote) stops the job; blanks give none."""
    return SN.parse_positional(lines(spark, data_dir))


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct headers of landed files, how many files use each, and which record names each lacks."""
    h = SN.headers(lines(spark, data_dir))
    record = F.array(*[F.lit(c) for c in RECORD_COLUMNS])
    per_header = h.groupBy("header").agg(F.count(F.lit(1)).alias("files"))
    names = F.split("header", ",")
    return per_header.select(
        "header",
        F.size(names).cast("int").alias("columns"),
        "files",
        (F.col("header") == F.lit(",".join(RECORD_COLUMNS))).alias("matches_record"),
        F.array_join(F.filter(record, lambda c: ~F.array_contains(names, c)), ",").alias("missing"),
    )


def csv_scan_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every file bound to the 13 names by the file's own header; quoted fields may span lines."""
    return SN.records_by_header(lines(spark, data_dir)).select(*FILE_KEY, *RECORD_COLUMNS)


@dataclass
class LoadResult:
    """Outcome of a load: typed rows, rows set aside with their failing column, files refused for their header.

    Rows and rejects are read from ``work``, a folder of this run.
    """

    typed: DataFrame
    rejects: DataFrame
    bad_files: DataFrame
    work: str

    def discard(self) -> None:
        """Delete the work folder, once the results are written elsewhere."""
        remove_work(self.typed.sparkSession, self.work)


def accepted_records(ln: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Records (text, bound by position) of the files whose header is exactly the record's, and the other files."""
    parsed = SN.data_lines(ln).withColumn("_r", parse_fields("value", RECORD_COLUMNS))
    records = parsed.select(*FILE_KEY, "line_no", *[F.col("_r")[c].alias(c) for c in RECORD_COLUMNS])
    hdr = SN.headers(ln).select(*FILE_KEY, "header", "header_ok")
    if keep:
        per_file = ln.filter(F.col("line_no") == 1).select(*FILE_KEY, *keep)
        hdr = hdr.join(per_file, FILE_KEY)
    # One row per file, derived from the same lines: left to adaptive execution to broadcast when small.
    good = hdr.filter(F.col("header_ok")).select(*FILE_KEY, *keep)
    return records.join(good, FILE_KEY, "inner"), hdr.filter(~F.col("header_ok")).drop("header_ok")


def load_lines(ln: DataFrame, keep: tuple[str, ...] = ()) -> LoadResult:
    """Load rules over a line table: header check, positional parse, cleaning and typing, in one pass.

    A file whose header is not exactly the record's loads nothing and is reported. Each later non-blank line is
    one record bound by position; records are cleaned and typed, and rows that fail a conversion go to rejects.
    ``keep`` names extra columns of ``ln`` (constant per file) to carry into the results with the file key.
    """
    extra = tuple(c for c in keep if c not in FILE_KEY and c != "line_no")
    accepted, bad = accepted_records(ln, extra)
    work = work_path(ln.sparkSession, "load-outcomes")
    return LoadResult(*C.clean_once(accepted, work, (*FILE_KEY, "line_no", *extra)), bad, work)


def run_load(result: LoadResult, table_path: str, rejects_path: str, report_path: str, strict: bool = False) -> None:
    """Append typed rows to the table (created when absent) and write the rejects and refused-file reports.

    With ``strict``, a load with any value that does not convert fails before anything is appended.
    """
    if strict:
        C.raise_on_rejects(result.rejects)
    write_table(result.typed.select(*RECORD_COLUMNS), table_path, "append")
    write_table(result.rejects, rejects_path, "append")
    write_table(result.bad_files, report_path, "append")
    result.discard()


def load_into_table(
    result: LoadResult, table: str, transform: Callable[[DataFrame], DataFrame] | None = None, strict: bool = False
) -> None:
    """Append typed rows to the catalog table ``table``, creating it if absent; ``transform`` may change them first.

    Rejects and refused files go to ``<table>_rejects`` and ``<table>_bad_files``.
    """
    if strict:
        C.raise_on_rejects(result.rejects)
    typed = result.typed.select(*RECORD_COLUMNS)
    append_table(transform(typed) if transform else typed, table)
    append_table(result.rejects, f"{table}_rejects")
    append_table(result.bad_files, f"{table}_bad_files")
    result.discard()


def load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshot files to the typed observation table; returns the table read back."""
    base = work_path(spark, "load")
    run_load(load_lines(lines(spark, data_dir)), f"{base}/observations", f"{base}/rejects", f"{base}/bad_files")
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{base}/observations")


def load_files(spark: SparkSession, path: str, table_path: str, strict: bool = False, catalog: bool = False) -> None:
    """Append the CSV files under ``path`` to the typed table at ``table_path``, by the rules of :func:`load_lines`.

    Rejected rows and files with a wrong header go to ``<table_path>_rejects`` and ``<table_path>_bad_files``. With
    ``catalog``, ``table_path`` is the name of a catalog table instead of a folder.
    """
    result = load_lines(SN.lines_of_files(spark, path))
    if catalog:
        load_into_table(result, table_path, strict=strict)
        return
    run_load(result, table_path, f"{table_path}_rejects", f"{table_path}_bad_files", strict)


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the load job sets aside: file, line, the 13 fields after recovery, first failing column and text."""
    accepted, _ = accepted_records(lines(spark, data_dir))
    rejects = C.rejects_of(accepted, (*FILE_KEY, "line_no"))
    return rejects.select(*FILE_KEY, "line_no", *RECORD_COLUMNS, "failed_column", "value")


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: header check, lines, records, and how many records load or are rejected."""
    ln = lines(spark, data_dir)
    hdr = SN.headers(ln).select(*FILE_KEY, "header_ok")
    counts = ln.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("lines"))
    parsed = SN.data_lines(ln).withColumn("_r", parse_fields("value", RECORD_COLUMNS))
    records = parsed.select(*FILE_KEY, "line_no", *[F.col("_r")[c].alias(c) for c in RECORD_COLUMNS])
    typed = C.clean_records(records, keep=tuple(FILE_KEY))
    per_file = typed.groupBy(*FILE_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("failed_column").isNull(), 1)).alias("_ok"),
        F.count(F.when(F.col("failed_column").isNotNull(), 1)).alias("_bad"),
    )
    out = hdr.join(counts, FILE_KEY, "left").join(per_file, FILE_KEY, "left")
    ok = F.coalesce(F.col("header_ok"), F.lit(False))
    return out.select(
        *FILE_KEY,
        F.col("header_ok"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.when(ok, F.coalesce("_ok", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("loaded"),
        F.when(ok, F.coalesce("_bad", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rejected"),
    )


def cleaned_records_by_header(ln: DataFrame) -> DataFrame:
    """Records read by each file's header, with the null rule and coordinate recovery applied (still text)."""
    bound = SN.records_by_header(ln)
    return C.backfill_coords(C.conform_schema(bound, RECORD_COLUMNS, keep=tuple(FILE_KEY)))


def clean_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot files rewritten as cleaned CSV (13 columns in order, every value quoted); returns it read back."""
    path = work_path(spark, "cleaned_csv")
    write_quoted_csv(cleaned_records_by_header(lines(spark, data_dir)), path)
    return read_csv_text(spark, path)


def staged_reload(spark: SparkSession, ln: DataFrame, staging_path: str, table_path: str) -> DataFrame:
    """Clean into a staging CSV, then read every staging shard back, type it and replace the table.

    The staging write finishes before the read starts (two actions in order), so the reload sees the whole
    staging output. Rows that fail a conversion are written beside the table as rejects. Running it again
    replaces the table again, so the table never doubles.
    """
    write_quoted_csv(cleaned_records_by_header(ln), staging_path)
    staged = read_csv_text(spark, staging_path)
    work = work_path(spark, "reload-outcomes")
    typed, rejects = C.clean_once(staged, work)
    write_table(typed, table_path, "overwrite")
    write_table(rejects, f"{table_path}_rejects", "overwrite")
    remove_work(spark, work)
    return spark.read.schema(TYPED_SCHEMA).parquet(table_path)


def staged_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reload of the observation table from cleaned snapshots; returns the table afterwards."""
    base = work_path(spark, "staged")
    return staged_reload(spark, lines(spark, data_dir), f"{base}/staging", f"{base}/observations")


def descriptor_fields(spark: SparkSession, data_dir: str, descriptor: str) -> list[tuple[str, str, str]]:
    """Fields of a load descriptor as ``(name, type, mode)`` in position order.

    A descriptor is configuration with one row per field, so it is read to the driver; the data never is.
    """
    rows = (
        read_table(spark, data_dir, SCHEMA_FIELDS)
        .filter(F.col("descriptor") == F.lit(descriptor))
        .orderBy("position")
        .select("name", "type", "mode")
        .collect()
    )
    if not rows:
        raise ValueError(f"no descriptor named {descriptor!r}")
    return [(r["name"], r["type"], r["mode"]) for r in rows]


def parse_compact_descriptor(text: str) -> list[tuple[str, str, str]]:
    """Fields of a compact descriptor ``"name:TYPE, name:TYPE, ..."`` as ``(name, type, mode)``.

    A field may add a mode after a second colon (``name:TYPE:REQUIRED``); without one it is NULLABLE. Types
    must be among the descriptor types.
    """
    fields = []
    for part in text.split(","):
        bits = [b.strip() for b in part.strip().split(":")]
        if len(bits) not in (2, 3) or not bits[0]:
            raise ValueError(f"bad descriptor field {part!r}")
        kind = bits[1].upper()
        if kind not in DESCRIPTOR_TYPES:
            raise ValueError(f"unknown type {bits[1]!r} for field {bits[0]!r}")
        fields.append((bits[0], kind, bits[2].upper() if len(bits) == 3 else "NULLABLE"))
    return fields


def descriptor_load_lines(ln: DataFrame, fields: list[tuple[str, str, str]], transform) -> LoadResult:
    """Load files by a field descriptor and a named row transform.

    Files are read by their own headers, each record is transformed, then converted to the descriptor's types;
    a record with a value that does not convert, or a NULL in a REQUIRED field, goes to rejects.
    """
    names = [n for n, _, _ in fields]
    types = {n: DESCRIPTOR_TYPES[t.upper()] for n, t, _ in fields}
    required = [n for n, _, m in fields if m.upper() == "REQUIRED"]
    read = [*RECORD_COLUMNS, *(n for n in names if n not in RECORD_COLUMNS)]
    transformed = transform(C.conform_schema(SN.records_by_header(ln, read), read, keep=tuple(FILE_KEY)))
    converted = C.with_converted(transformed, types)
    fail = C.first_failed_column(types)
    missing = F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in required]) if required else F.lit(None)
    checked = converted.withColumn("failed_column", F.coalesce(fail, missing.cast("string")))
    checked = checked.select(
        *(C.typed_columns(types)[n].cast(types[n]).alias(n) for n in names), *FILE_KEY, "failed_column",
        F.when(F.col("failed_column").isNotNull(), F.struct(*names)).alias("rejected"),
    )
    work = work_path(ln.sparkSession, "load-outcomes")
    text = [F.col("rejected")[n].alias(n) for n in names]
    outcomes = C.store_outcomes(checked, work, names, [*FILE_KEY, *text, "failed_column"])
    return LoadResult(*outcomes, SN.headers(ln).filter(F.lit(False)), work)


TRANSFORMS = {"backfill_coords": C.backfill_coords}


def descriptor_load(spark: SparkSession, data_dir: str, descriptor: str = "observation_typed", transform: str = "backfill_coords") -> DataFrame:
    """Load snapshot files given a descriptor and a named transform; returns the target table read back."""
    fields = descriptor_fields(spark, data_dir, descriptor)
    result = descriptor_load_lines(lines(spark, data_dir), fields, TRANSFORMS[transform])
    base = work_path(spark, "descriptor_load")
    write_table(result.typed, f"{base}/table", "append")
    write_table(result.rejects, f"{base}/rejects", "append")
    result.discard()
    schema = T.StructType([T.StructField(n, DESCRIPTOR_TYPES[t.upper()]) for n, t, _ in fields])
    return spark.read.schema(schema).parquet(f"{base}/table")


def snapshot_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reused snapshot name: versions landed, versions announced by an upload notice, first and last
    generation, and data lines."""
    ln = lines(spark, data_dir)
    versions = ln.groupBy(*FILE_KEY).agg(F.count(F.when(F.col("line_no") > 1, 1)).alias("data_lines"))
    notices = (
        read_table(spark, data_dir, UPLOAD_EVENTS)
        .filter(F.col("type") == F.lit("object.v1.finalized"))
        .select(F.col("data.name").alias("object_name"), F.col("data.generation").alias("gen_text"))
        .distinct()
    )
    announced = versions.join(
        notices,
        (versions["object_name"] == notices["object_name"])
        & (versions["generation"].cast("string") == notices["gen_text"]),
        "left_semi",
    ).select(*FILE_KEY, F.lit(1).alias("_ann"))
    marked = versions.join(announced, FILE_KEY, "left")
    return marked.groupBy("object_name").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count("_ann").alias("announced"),
        F.min("generation").alias("first_generation"),
        F.max("generation").alias("last_generation"),
        F.sum("data_lines").cast("bigint").alias("data_lines"),
    )

