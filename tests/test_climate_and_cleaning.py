"""Climate figures, curated changes, name cleaning and record alerts on hand-worked rows."""

from __future__ import annotations

import datetime
import os

import numpy as np
import pytest

from fieldbook.plans import conform, enrolment, weather
from fieldbook.schemas import ENROLMENT_SCHEMA, OBSERVATIONS_SCHEMA
from fieldbook.streaming import LINES_DDL, alerts


def _readings(spark, rows):
    full = [(station, day, code, value, None, None, "N", None) for station, day, code, value in rows]
    return spark.createDataFrame(full, OBSERVATIONS_SCHEMA)


def test_curated_changes_applied_to_the_table_give_the_table_of_both(spark):
    stored = _readings(spark, [("A", "20170101", "PRCP", "5"), ("A", "20170102", "PRCP", "5")])
    late = [("A", "20170101", "PRCP", "1"), ("A", "20170102", "PRCP", "0"), ("B", "20170101", "TMAX", "x")]
    delivered = _readings(spark, late)
    changes = weather.curated_changes(stored, delivered).collect()
    assert {(r.station_identifier, r.change) for r in changes} == {("A", "update"), ("B", "insert")}
    table = {tuple(r)[:2]: tuple(r)[2:] for r in weather.curate(stored).collect()}
    table |= {tuple(r)[:2]: tuple(r)[3:] for r in changes}
    after = weather.curate(stored.union(delivered)).collect()
    assert table == {tuple(r)[:2]: tuple(r)[2:] for r in after}


def test_curated_changes_fail_on_a_stored_reading_without_a_day(spark):
    stored = _readings(spark, [("A", None, "PRCP", "5")])
    with pytest.raises(Exception, match="invalid yyyyMMdd date"):
        weather.curated_changes(stored, _readings(spark, [("B", "20170101", "PRCP", "1")])).count()


def _enrolments(spark, names):
    rows = [
        ("20150101", "2015-01-01", register, "a", state, "d", "s", "1", gender, 30, 1, 0, "2", "x")
        for state, register, gender in names
    ]
    return spark.createDataFrame(rows, ENROLMENT_SCHEMA)


def test_conform_job_keeps_one_spelling_and_is_stable(spark, workdir):
    names = [("Goa", "R", "F"), ("Goa", "r ", "f"), (" GOA", None, "f"), ("Goá", "r ", "M"), (None, "R", "m")]
    source = _enrolments(spark, names)
    cleaned = conform.run_conform_job(spark, source, os.path.join(workdir, "first"))
    got = sorted(((r.state, r.register, r.gender) for r in cleaned.collect()), key=str)
    want = [("Goa", "R", "f"), ("Goa", "R", "f"), ("Goa", None, "f"), ("Goá", "R", "M"), (None, "R", "M")]
    assert got == sorted(want, key=str)
    listed = spark.read.parquet(os.path.join(workdir, "first", "replacements")).collect()
    assert {tuple(r) for r in listed} == {
        ("state", " GOA", "Goa", 1), ("register", "r ", "R", 2), ("gender", "F", "f", 1), ("gender", "m", "M", 1),
    }
    again = conform.run_conform_job(spark, cleaned, os.path.join(workdir, "second"))
    assert sorted(map(str, again.collect())) == sorted(map(str, cleaned.collect()))
    assert spark.read.parquet(os.path.join(workdir, "second", "replacements")).isEmpty()


def test_place_drilldown_of_an_empty_table_is_the_country_alone(spark):
    rows = enrolment.place_drilldown(_enrolments(spark, [("Goa", "R", "F")]).limit(0)).collect()
    assert [tuple(r) for r in rows] == [(0, None, None, None, None, None, None, None)]


def test_place_drilldown_tells_null_places_from_totals(spark):
    rows = enrolment.place_drilldown(_enrolments(spark, [("Goa", "R", "F"), (None, "R", "F")])).collect()
    assert {(r.level, r.state, r.generated, r.mobile_numbers, r.email_addresses) for r in rows} == {
        (0, None, 2, 4, None),
        *((level, state, 1, 2, None) for level in (1, 2, 3) for state in ("Goa", None)),
    }


def test_record_alerts_survive_a_restart(spark, workdir):
    stored = [("A", "20160101", "TMAX", "300"), ("A", "bad", "TMAX", "310"), ("A", "20160101", "TMIN", "-50")]
    folders = [os.path.join(workdir, name) for name in ("landing", "records", "alerts", "checkpoint")]
    alerts.station_records(_readings(spark, stored)).write.parquet(folders[1])
    waves = [
        ["A,20170101,TMAX,311,,,N,", "A,20170101,TMAX,310,,,N,", "B,20170101,TMAX,999,,,N,"],
        ["A,20170101,TMAX,311,,,N,", "A,20170102,TMIN, -51 ,,,N,", "A,2017,TMIN,-99,,,N,"],
    ]
    for first_id, wave in zip((1, 4), waves):
        rows = [(first_id + i, "f.csv", i, line) for i, line in enumerate(wave)]
        spark.createDataFrame(rows, LINES_DDL).write.mode("append").parquet(folders[0])
        alerts.start_record_alerts(spark, *folders).awaitTermination()
    got = sorted(tuple(r) for r in alerts.read_alerts(spark, folders[2]).collect())
    day = datetime.date(2017, 1, 1)
    assert got == [
        (1, "A", day, "TMAX", 31.1, 31.0),
        (4, "A", day, "TMAX", 31.1, 31.0),
        (5, "A", datetime.date(2017, 1, 2), "TMIN", -5.1, -5.0),
    ]


def test_records_are_not_broadcast_to_every_batch(spark, capsys):
    stored = alerts.station_records(_readings(spark, [("A", "20170101", "TMAX", "100")]))
    lines = spark.createDataFrame([(1, "f", 1, "A,20180101,TMAX,120,,,N,")], LINES_DDL)
    found = alerts.record_alerts(lines, stored)
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [(r.reading, r.previous_record) for r in found.collect()] == [(12.0, 10.0)]
