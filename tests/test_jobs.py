"""Writers, readers, catalog declarations and whole jobs, checked by round trips."""

from __future__ import annotations

import glob
import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from fieldbook.plans import enrolment as enrol
from fieldbook.plans import weather
from fieldbook.plans.enrolment_report import main, run_enrolment_report
from fieldbook.schemas import ENROLMENT_COLUMNS, ENROLMENT_SCHEMA, OBSERVATIONS_SCHEMA
from fieldbook.sources import files
from tests.test_hand_worked import ENROLMENTS, READINGS


def _parts(folder):
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def _db():
    return "t_" + uuid.uuid4().hex[:10]


def test_single_csv_sink_writes_one_headerless_part_and_overwrites(spark, workdir):
    df = spark.range(100).repartition(7).withColumn("t", F.lit("x"))
    out = os.path.join(workdir, "one")
    files.write_single_csv(df, out)
    files.write_single_csv(df, out)
    parts = _parts(out)
    assert len(parts) == 1
    text = open(parts[0]).read().splitlines()
    assert len(text) == 100 and text[0] != "id,t"


def test_parallel_csv_sink_one_part_per_partition(spark, workdir):
    out = os.path.join(workdir, "many")
    files.write_csv_parts(spark.range(40).repartition(4), out)
    assert len(_parts(out)) == 4


def test_export_parts_hold_rows_in_date_order(spark, workdir):
    readings = spark.createDataFrame(READINGS, OBSERVATIONS_SCHEMA)
    out = os.path.join(workdir, "export")
    files.write_csv_parts(weather.export_rows(weather.curate(readings)), out)
    dates = []
    for part in _parts(out):
        dates += [line.split(",")[1] for line in open(part).read().splitlines()]
    assert dates == sorted(dates) and len(dates) == 5


def test_read_lines_numbers_lines_of_gzipped_and_plain_files(spark, workdir):
    root = os.path.join(workdir, "tree", "2018")
    os.makedirs(root)
    with gzip.open(os.path.join(root, "daily_2018_0000001.csv.gz"), "wt") as fh:
        fh.write("a,1\nb,2\n\nc,3\n")
    with open(os.path.join(root, "update_2017_0000001.csv"), "w", newline="") as fh:
        fh.write("x,9\r\ny,8")
    for numbered in (True, False):
        df = files.read_lines(spark, os.path.join(workdir, "tree"), numbered=numbered)
        got = sorted((r.file_name, r.line) for r in df.collect())
        assert got == sorted(
            [("daily_2018_0000001.csv.gz", t) for t in ["a,1", "b,2", "", "c,3"]]
            + [("update_2017_0000001.csv", t) for t in ["x,9", "y,8"]]
        )
    numbered = files.read_lines(spark, os.path.join(workdir, "tree"), numbered=True)
    assert {(r.line, r.line_no) for r in numbered.collect()} >= {("c,3", 4), ("y,8", 2)}


def test_lines_are_numbered_across_the_splits_of_a_file(spark, workdir):
    lines = [f"{i}," + "x" * (i % 90) for i in range(3000)]
    with open(os.path.join(workdir, "large.csv"), "w") as fh:
        fh.write("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        numbered = files.read_lines(spark, os.path.join(workdir, "large.csv"), numbered=True)
        got = sorted((r.line_no, r.line) for r in numbered.collect())
        assert files.read_lines(spark, os.path.join(workdir, "large.csv")).rdd.getNumPartitions() > 4
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == list(enumerate(lines, 1))


def test_enrolment_report_job_writes_two_single_files(spark, workdir, capsys):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    with open(os.path.join(src, "batch.csv"), "w") as fh:
        fh.write(",".join(ENROLMENT_COLUMNS) + "\n")
        for row in ENROLMENTS:
            fh.write(",".join("" if v is None else str(v) for v in row) + "\n")
        fh.write("junk,line\n")
    out = os.path.join(workdir, "out")
    result = run_enrolment_report(spark, src, out)
    assert sorted(map(tuple, result.collect())) == sorted(
        map(tuple, enrol.top_female_rejections(spark.createDataFrame(ENROLMENTS, ENROLMENT_SCHEMA)).collect())
    )
    assert len(_parts(os.path.join(out, "top_20_result"))) == 1
    assert len(_parts(os.path.join(out, "female_rejected_result"))) == 1
    top = open(_parts(os.path.join(out, "top_20_result"))[0]).read().splitlines()
    assert len(top) == len(ENROLMENTS)
    assert "Number of registrars" in capsys.readouterr().out


def test_enrolment_report_refuses_wrong_argument_count(capsys):
    assert main([]) == 2
    assert main(["a", "b"]) == 2
    assert "usage" in capsys.readouterr().err


def test_read_delimited_files_drops_malformed_lines(spark, workdir):
    from pyspark.sql import types as T

    src = os.path.join(workdir, "csv")
    os.makedirs(src)
    # Made-up file with good, short, long and badly typed lines.
    with open(os.path.join(src, "part.csv"), "w") as fh:
        fh.write('a,1,2\nb,1\nc,1,2,3\nd,x,2\ne,,2\n"f,g",3,4\n')
    schema = T.StructType(
        [T.StructField("k", T.StringType()), T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]
    )
    df = files.read_delimited_files(spark, src, schema)
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([("a", 1, 2), ("e", None, 2), ("f,g", 3, 4)], key=repr)
    assert df.count() == 3 and df.select("b").count() == 3


def test_read_csv_inferred_names_columns_by_position(spark, workdir):
    src = os.path.join(workdir, "inferred")
    os.makedirs(src)
    with open(os.path.join(src, "part.csv"), "w") as fh:
        fh.write("x,1,2.5\ny,2,3.5\n")
    df = files.read_csv_inferred(spark, src, ["name", "count"])
    assert df.columns == ["name", "count", "_c2"]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "int", "double"]


def test_read_lines_keeps_same_named_files_apart(spark, workdir):
    for year in ("2017", "2018"):
        folder = os.path.join(workdir, "tree", year)
        os.makedirs(folder)
        with open(os.path.join(folder, "daily.csv"), "w") as fh:
            fh.write(f"line of {year}\n")
    df = files.read_lines(spark, os.path.join(workdir, "tree"), numbered=True)
    rows = df.collect()
    assert {r.file_name for r in rows} == {"daily.csv"}
    assert len({r.file_path for r in rows}) == 2
    assert sorted(r.line for r in rows) == ["line of 2017", "line of 2018"]


def test_report_command_line_runs_any_report(spark, data_root, workdir, capsys):
    from fieldbook.reports import main as report_main

    assert report_main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "weather_curated" in listed and "enrol_top_states" in listed and "main" not in listed
    out = os.path.join(workdir, "states")
    tables_dir = os.path.join(data_root, "sf0.001")
    assert report_main(["enrol_top_states", tables_dir, out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() >= 3
    assert report_main(["no_such_report", tables_dir, out]) == 2


def test_read_csv_inferred_can_drop_lines_that_do_not_fit(spark, workdir):
    src = os.path.join(workdir, "inferred_mode")
    os.makedirs(src)
    # Made-up file whose third line has one field too many.
    with open(os.path.join(src, "part.csv"), "w") as fh:
        fh.write("x,1\ny,2\nz,3,extra\n")
    kept = files.read_csv_inferred(spark, src, ["name", "count"])
    assert sorted(map(tuple, kept.collect())) == [("x", 1), ("y", 2), ("z", 3)]
    dropped = files.read_csv_inferred(spark, src, ["name", "count"], mode="DROPMALFORMED")
    assert sorted(map(tuple, dropped.collect())) == [("x", 1), ("y", 2)]


def test_enrolment_report_writes_every_row_of_a_checkpoint(spark, workdir):
    src, out = os.path.join(workdir, "in.csv"), os.path.join(workdir, "out")
    with open(src, "w") as fh:
        for i in range(30):
            fh.write(f"20150101,2015-01-01,r,a,State {i},d,s,1,F,30,{i},0,0,0\n")
    run_enrolment_report(spark, src, out)
    assert spark.read.csv(os.path.join(out, "checkpoints", "acceptance_per_state")).count() == 30
