"""File readers checked against Python's csv module, and writers checked by round trips."""

from __future__ import annotations

import csv
import io
from collections import Counter

import duckdb
import pandas as pd
import json

import pytest
from pyspark.sql import functions as F

from fieldobs.functions.csvtext import parse_fields
from fieldobs.operators import clean as C
from fieldobs.plans import observations, reference_sql, snapshots, tables
from fieldobs.schema import RECORD_COLUMNS, RECORD_HEADER
from fieldobs.session import work_path
from fieldobs.sources import snapshots as snapshot_source
from fieldobs.testing import _norm


def _files(spark, data_dir):
    """The landed snapshot files as {(object_name, generation): [lines in order]} (test tables are small)."""
    rows = snapshots.lines(spark, data_dir).collect()
    files: dict = {}
    for r in rows:
        files.setdefault((r.object_name, r.generation), []).append((r.line_no, r.line))
    return {k: [line for _, line in sorted(v)] for k, v in files.items()}


def _bag(rows, digits=6):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


@pytest.fixture(scope="module")
def mid_files(spark, sf_mid):
    return _files(spark, sf_mid)


def test_csv_scan_by_header_matches_python_csv(spark, sf_mid, mid_files):
    want = []
    for (name, gen), lines in mid_files.items():
        text = "\n".join(line[:-1] if line.endswith("\r") else line for line in lines)
        if text.startswith("﻿"):
            text = text[1:]
        reader = csv.reader(io.StringIO(text))
        header = next(reader)
        for rec in reader:
            if not rec:
                continue
            by_name = dict(zip(header, rec))
            want.append((name, gen, *[by_name.get(c) or None for c in RECORD_COLUMNS]))
    got = [tuple(r) for r in snapshots.csv_scan_by_header(spark, sf_mid).collect()]
    assert _bag(got) == _bag(want)


def _positional_records(files):
    """Records of files whose header is the record's, parsed line by line by Python's csv module."""
    out = []
    for (name, gen), lines in files.items():
        header = lines[0].lstrip("﻿").rstrip("\r") if lines else ""
        if header != RECORD_HEADER:
            continue
        for line in lines[1:]:
            value = line[:-1] if line.endswith("\r") else line
            if value == "":
                continue
            fields = next(csv.reader([value]), [])
            fields = (fields + [None] * 13)[:13]
            out.append({c: (f if f != "" else None) for c, f in zip(RECORD_COLUMNS, fields)})
    return out


def test_load_job_matches_python_parse_and_reference_cleaning(spark, sf_mid, mid_files):
    recs = pd.DataFrame(_positional_records(mid_files), columns=RECORD_COLUMNS)
    recs["source_file"] = "x"
    recs["loaded_at"] = pd.Timestamp("2025-01-01", tz="UTC")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("raw_observations", recs)
    want = con.execute(reference_sql.CLEAN_OBSERVATIONS_SQL).fetchall()
    got = [tuple(r) for r in snapshots.load_job(spark, sf_mid).collect()]
    assert _bag(got) == _bag(want)


def test_csv_export_quoted_round_trip(spark, sf_mid):
    back = tables.csv_export_quoted(spark, sf_mid)
    src = observations.backfill_coords(spark, sf_mid)
    assert _bag(back.collect()) == _bag(src.collect())


def test_text_sink_lines_read_back_by_position(spark, sf_mid):
    lines = [r.line for r in tables.text_sink(spark, sf_mid).collect()]
    src = [tuple(r) for r in observations.backfill_coords(spark, sf_mid).collect()]
    parsed = [tuple((f if f != "" else None) for f in next(csv.reader(io.StringIO(line)))) for line in lines]
    assert _bag(parsed) == _bag(src)
    for line in lines[:2000]:
        for field in next(csv.reader(io.StringIO(line))):
            quoted = any(ch in field for ch in ',"\r\n')
            assert (('"' + field.replace('"', '""') + '"') in line) or not quoted


def test_csv_combine_texts(spark, sf_mid):
    got = {r.source_file: (r.n_rows, r.csv) for r in tables.csv_combine(spark, sf_mid).collect()}
    src = C.backfill_coords(C.conform_schema(observations.raw(spark, sf_mid), RECORD_COLUMNS, keep=("source_file",)))
    per_file: dict = {}
    for r in src.collect():
        fields = []
        for c in RECORD_COLUMNS:
            v = r[c]
            if v is None:
                fields.append("")
            elif any(ch in v for ch in ',"\r\n'):
                fields.append('"' + v.replace('"', '""') + '"')
            else:
                fields.append(v)
        per_file.setdefault(r.source_file, []).append(",".join(fields))
    assert got.keys() == per_file.keys()
    for f, lines in per_file.items():
        text = "\r\n".join([RECORD_HEADER, *sorted(lines, key=lambda s: [ord(ch) for ch in s])])
        assert got[f] == (len(lines), text), f


def _by_value(rows):
    out = []
    for r in rows:
        d = r.asDict()
        for c in ("howMany", "lat", "lng"):
            d[c] = None if d[c] is None else float(d[c])
        out.append(tuple(d.values()))
    return out


def test_staged_reload_types_the_cleaned_csv(spark, sf_mid):
    staged = snapshots.staged_reload_job(spark, sf_mid)
    want = C.typed_observations(snapshots.clean_csv_job(spark, sf_mid))
    assert _bag(staged.collect()) == _bag(want.collect())


def test_descriptor_load_equals_header_read_then_cleaning(spark, sf_mid):
    got = snapshots.descriptor_load(spark, sf_mid)
    want = C.typed_observations(snapshots.csv_scan_by_header(spark, sf_mid))
    assert got.columns == RECORD_COLUMNS
    assert _bag(got.collect()) == _bag(want.collect())


def test_clean_csv_job_matches_header_read_with_recovery(spark, sf_mid):
    got = snapshots.clean_csv_job(spark, sf_mid)
    want = C.backfill_coords(C.conform_schema(snapshots.csv_scan_by_header(spark, sf_mid)))
    assert _bag(got.collect()) == _bag(want.collect())


def test_skip_unparsable_and_positional_parse(spark, sf_mid, mid_files):
    want = []
    for (name, gen), lines in mid_files.items():
        for i, line in enumerate(lines[1:], start=2):
            value = line[:-1] if line.endswith("\r") else line
            if value == "":
                continue
            fields = next(csv.reader([value]), [])
            fields = (fields + [None] * 13)[:13]
            want.append((name, gen, i, *[(f if f != "" else None) for f in fields]))
    got = [tuple(r) for r in snapshots.skip_unparsable(spark, sf_mid).collect()]
    assert _bag(got) == _bag(want)


def test_snapshot_file_audit_counts(spark, sf_mid, mid_files):
    audit = {(r.object_name, r.generation): r for r in snapshots.snapshot_file_audit(spark, sf_mid).collect()}
    assert audit.keys() == mid_files.keys()
    for key, lines in mid_files.items():
        a = audit[key]
        assert a.lines == len(lines)
        assert a.records == sum(1 for line in lines[1:] if (line[:-1] if line.endswith("\r") else line) != "")
        assert a.header_ok == (lines[0].lstrip("﻿").rstrip("\r") == RECORD_HEADER)
        if not a.header_ok:
            assert a.loaded == 0 and a.rejected == 0
        else:
            assert a.loaded + a.rejected == a.records


def test_json_response_files_explode_like_landed_bodies(spark, tmp_path):
    from fieldobs.sources.feeds import explode_records, responses_of_json_files

    # Made-up response files: one with two records (one lacking howMany, one with an extra key), one empty
    # array and one cut off mid-way.
    (tmp_path / "r1.json").write_text(
        '[{"speciesCode": "amerob", "howMany": 3, "lat": 40.7851, "lng": -73.9683, "obsValid": true, "subId": "S1"},'
        ' {"speciesCode": "blujay", "lat": null, "obsReviewed": false, "obsId": "OBS1", "subId": "S2"}]'
    )
    (tmp_path / "r2.json").write_text("[]")
    (tmp_path / "r3.json").write_text('[{"speciesCode": "x"')
    rows = explode_records(responses_of_json_files(spark, str(tmp_path))).collect()
    got = sorted((r.pos, r.speciesCode, r.howMany, r.lat, r.obsValid, r.obsReviewed, r.subId) for r in rows)
    assert got == [(0, "amerob", "3", "40.7851", "True", None, "S1"), (1, "blujay", None, None, None, "False", "S2")]


def test_lone_quote_at_the_end_and_very_many_fields(spark):
    df = spark.createDataFrame([('a,"',), ('"',), ('a,"b"',)], "line string")
    rows = df.select(parse_fields("line", ["x", "y"]).alias("f")).select("f.*").collect()
    assert [tuple(r) for r in rows] == [("a", None), (None, None), ("a", "b")]
    wide = spark.createDataFrame([('"' + "," * 10_000 + '"' + "," * 10_000,)], "line string")
    assert wide.filter(F.col("line").rlike(snapshot_source._CLOSED_LINE)).count() == 1


# Made-up records: NULL beside empty text, and values with every kind of line break, quote and comma.
ODD_RECORDS = [
    {"speciesCode": "a", "comName": "", "locName": "CR\rinside", "subId": "S1"},
    {"speciesCode": "b", "comName": 'say "x", y', "locName": "LF\ninside", "subId": "S2"},
    {"speciesCode": "c", "comName": "  spaced ", "locName": "both\r\ninside", "subId": None},
]


def _odd_records(spark):
    rows = [tuple(r.get(c) for c in RECORD_COLUMNS) for r in ODD_RECORDS]
    return rows, spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RECORD_COLUMNS))


@pytest.mark.parametrize("shards", [1, 3])
def test_quoted_export_tells_null_from_empty_text(spark, tmp_path, shards):
    from fieldobs.sinks.files import read_csv_text, write_quoted_csv

    rows, df = _odd_records(spark)
    out = tmp_path / "export"
    write_quoted_csv(df.repartitionByRange(shards, "speciesCode"), str(out))
    texts = [p.read_bytes().decode() for p in sorted(out.glob("part-*"))]
    texts = [t for t in texts if t]
    assert len(texts) == shards and all(t.startswith(RECORD_HEADER + "\n") for t in texts)
    assert '"a","",,,"CR\rinside",,,,,,,,"S1"\n' in texts[0]
    assert sorted(map(tuple, read_csv_text(spark, str(out)).collect())) == sorted(rows)


def test_feed_snapshots_keep_empty_text_and_line_breaks(spark, tmp_path):
    from fieldobs.sinks.files import read_feed_snapshots, write_feed_snapshots

    rows, df = _odd_records(spark)
    write_feed_snapshots(df.withColumn("feed", F.lit("recent")), str(tmp_path / "feeds"))
    back = read_feed_snapshots(spark, str(tmp_path / "feeds")).drop("feed")
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_reading_by_header_scans_the_lines_three_times(spark, sf_small):
    from fieldobs.sources.tables import read_table

    scans = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        scans.add(1)
        return line

    lines = read_table(spark, sf_small, "snapshot_lines").withColumn("line", counted.asNondeterministic()("line"))
    n = lines.count()
    snapshot_source.records_by_header(lines).write.format("noop").mode("overwrite").save()
    assert 0 < scans.value <= 4 * n


def test_descriptor_fields_beyond_the_record_are_loaded(spark, sf_small):
    fields = snapshots.descriptor_fields(spark, sf_small, "observation_with_obsid")
    # A made-up file whose header names the extra field.
    text = [RECORD_HEADER + ",obsId", "x,X,Xus,L1,Pond,2024-01-01,1,1.0,2.0,True,False,False,S1,OBS7"]
    lines = spark.createDataFrame([("f.csv", 1, i, t) for i, t in enumerate(text, 1)], "object_name string, generation bigint, line_no int, line string")
    loaded = snapshots.descriptor_load_lines(lines, fields, C.backfill_coords).typed.collect()
    assert [(r.subId, r.obsId) for r in loaded] == [("S1", "OBS7")]


def test_command_line_load_appends_csv_files(spark, tmp_path):
    from fieldobs.__main__ import main

    # Made-up files: two good records and one that does not convert, a header alone, and a wrong header.
    good = "x,X,Xus,L1,Pond,2024-01-01,{},1.0,2.0,True,False,False,S{}\r\n"
    source = tmp_path / "in"
    source.mkdir()
    (source / "a.csv").write_bytes(("﻿" + RECORD_HEADER + "\r\n" + good.format(1, 1) + "\r\n" + good.format("?", 2) + good.format(3, 3)).encode())
    (source / "b.csv").write_text(RECORD_HEADER + "\n")
    (source / "c.csv").write_text("wrong,header\n1,2\n")
    table = str(tmp_path / "table")
    for times in (1, 2):
        main(["load", str(source), table])
        assert sorted(r.subId for r in spark.read.parquet(table).collect()) == sorted(["S1", "S3"] * times)
    assert {r.value for r in spark.read.parquet(table + "_rejects").collect()} == {"?"}
    assert {r.object_name.rsplit("/", 1)[1] for r in spark.read.parquet(table + "_bad_files").collect()} == {"c.csv"}


def test_csv_lines_read_back_as_written(spark, tmp_path):
    from fieldobs.sinks.files import read_csv_lines, write_csv_lines

    rows, df = _odd_records(spark)
    more = [("#x", "", "a b ", " ", "\t", "'", "\\", "a\\\"b", "x\r", "\r\n\r\n", ",", '"', "é\u00a0"), (None,) * 12 + ("S",)]
    df = df.union(spark.createDataFrame(more, df.schema))
    write_csv_lines(df, str(tmp_path / "lines"))
    assert all(p.suffix == ".csv" for p in (tmp_path / "lines").glob("part-*"))

    def field(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"' if v == "" or set(v) & set(',"\r\n') else v

    want = sorted(",".join(map(field, r)) for r in [*rows, *more])
    assert sorted(r.line for r in read_csv_lines(spark, str(tmp_path / "lines")).collect()) == want
