"""Small hand-worked inputs whose results were derived by reading the rules, not by running."""

from __future__ import annotations

import datetime

import pytest
from fieldbook.functions.dates import parse_compact_date
from fieldbook.plans import enrolment as enrol
from fieldbook.plans import weather
from fieldbook.schemas import ENROLMENT_SCHEMA, OBSERVATIONS_SCHEMA

# Made-up readings covering repeats, a flagged repeat, sunshine, an unknown code,
# a junk-only day, odd code spellings and padded values.
READINGS = [
    ("STN00000001", "20170101", "PRCP", "28", None, None, "N", None),
    ("STN00000001", "20170101", "TMAX", "215", None, None, "N", None),
    ("STN00000001", "20170101", "TMIN", "-18", None, None, "N", None),
    ("STN00000001", "20170102", "TMAX", "100", None, None, "N", None),
    ("STN00000001", "20170102", "TMAX", "50", None, "X", "N", "0700"),
    ("STN00000002", "20170101", "SNOW", "43", None, None, "N", None),
    ("STN00000002", "20170101", "SNWD", "512", None, None, "N", None),
    ("STN00000002", "20170101", "EVAP", "7", None, None, "N", None),
    ("STN00000002", "20170101", "WESD", "2048", None, None, "N", None),
    ("STN00000002", "20170101", "WESF", "30", None, None, "N", None),
    ("STN00000002", "20170101", "PSUN", "65", None, None, "N", None),
    ("STN00000003", "20170101", "XXXX", "12", None, None, "N", None),
    ("STN00000004", "20170101", "PRCP", "n/a", None, None, "N", None),
    ("STN00000005", "20170101", "prcp", "10", None, None, "N", None),
    ("STN00000005", "20170101", "PRCP ", "10", None, None, "N", None),
    ("STN00000006", "20170103", "PRCP", " 12 ", None, None, "N", None),
    ("STN00000006", "20170103", "PRCP", "1d", None, None, "N", None),
    ("STN00000006", "20170103", "PRCP", "NaN", None, None, "N", None),
    ("STN00000006", "20170103", "PRCP", None, None, None, "N", None),
    ("STN00000007", "2017-03-04", "TAVG", "5", None, None, "N", None),
]


@pytest.fixture()
def readings(spark):
    return spark.createDataFrame(READINGS, OBSERVATIONS_SCHEMA)


def _d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def test_curated_rows(readings):
    got = {tuple(r) for r in weather.curate(readings).collect()}
    assert got == {
        ("STN00000001", _d("2017-01-01"), 2.8, 21.5, -1.8, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("STN00000001", _d("2017-01-02"), 0.0, 15.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("STN00000002", _d("2017-01-01"), 0.0, 0.0, 0.0, 4.3, 51.2, 0.7, 204.8, 3.0, 65.0),
        ("STN00000004", _d("2017-01-01"), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
        ("STN00000006", _d("2017-01-03"), 1.2, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }


def test_pivot_keeps_nulls_and_text_dates(readings):
    rows = {r.station_identifier + r.observation_date: r for r in weather.pivot_measures(readings).collect()}
    assert rows["STN0000000420170101"].Precipitation is None
    assert rows["STN0000000120170101"].Snowfall is None
    assert rows["STN0000000120170102"].MaxTemparature == 15.0


def test_long_equals_nine_single_element_tables(readings):
    from fieldbook.operators.reshape import union_all
    from fieldbook.schemas import ELEMENT_CODES

    stacked = union_all(weather.element_day_totals(readings, c) for c in ELEMENT_CODES)
    assert sorted(map(tuple, stacked.collect())) == sorted(
        map(tuple, weather.daily_element_totals(readings).collect())
    )


def test_pivot_filled_and_parsed_equals_curated(readings):
    from pyspark.sql import functions as F

    from fieldbook.schemas import MEASURES

    pivot = weather.pivot_measures(readings)
    filled = pivot.select(
        "station_identifier",
        parse_compact_date("observation_date", strict=True).alias("observation_date"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEASURES],
    )
    assert sorted(map(tuple, filled.collect())) == sorted(map(tuple, weather.curate(readings).collect()))


def test_element_totals_null_when_all_junk(readings):
    rows = weather.element_day_totals(readings, "PRCP").collect()
    by_station = {r.station_identifier: r.calculation_result for r in rows}
    assert by_station["STN00000004"] is None
    assert "STN00000005" not in by_station
    assert by_station["STN00000006"] == pytest.approx(1.2)


def test_curated_count_counts_junk_days(readings):
    assert weather.curated_row_count(readings).first().row_count == 5


def test_export_drops_minimum_and_sorts(readings):
    export = weather.export_rows(weather.curate(readings))
    assert "MinTemparature" not in export.columns
    assert export.columns[1] == "observation_date_format"
    dates = [r.observation_date_format for r in export.collect()]
    assert dates == sorted(dates)


def test_strict_dates_fail_on_bad_day(spark):
    bad = spark.createDataFrame(
        [("S", "20170230", "PRCP", "1", None, None, None, None)], OBSERVATIONS_SCHEMA
    )
    with pytest.raises(Exception, match="invalid yyyyMMdd date"):
        weather.curate(bad).collect()
    assert weather.curate(bad, strict_dates=False).first().observation_date is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("20170101", datetime.date(2017, 1, 1)),
        ("20170230", None),
        ("2017011", None),
        ("20171301", None),
        ("2017-03-04", None),
        ("2017O612", None),
        ("", None),
        (None, None),
        (" 20170101", None),
        ("20170101\n", None),
    ],
)
def test_lenient_date_parse(spark, text, expected):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(parse_compact_date("d").alias("p")).first().p == expected


def test_strict_date_parse_fails_on_null(spark):
    df = spark.createDataFrame([(None,)], "d string")
    with pytest.raises(Exception, match="invalid yyyyMMdd date"):
        df.select(parse_compact_date("d", strict=True)).collect()


# Made-up enrolment rows: NULL registrar, NULL pincode, missing genders, ties and a
# state whose rejections exceed its cards.
ENROLMENTS = [
    ("1", "2017-01-01", "R1", "A1", "Maharashtra", "D1", "S1", "400001", "F", 30, 2, 3, "0", "0"),
    ("2", "2017-01-01", "R1", "A1", "Maharashtra", "D1", "S1", "400001", "M", 31, 8, 1, "0", "0"),
    ("3", "2017-01-01", "R2", "A2", "Uttar Pradesh", "D1", None, "400002", "F", 5, 1, 2, "0", "0"),
    ("4", "2017-01-01", "R2", "A1", "Uttar Pradesh", "D1", "S2", "400002", "T", 40, 1, 1, "0", "0"),
    ("5", "2017-01-01", "R2", "A1", "Uttar Pradesh", "D2", "S3", None, "M", 62, 8, 0, "0", "0"),
    ("6", "2017-01-01", None, "A3", "StateC", "D3", "S4", "400003", "M", 18, 9, 27, "0", "0"),
    ("7", "2017-01-01", "R1", "A3", "StateD", "D4", "S5", "400004", "F", 100, 0, 4, "0", "0"),
]


@pytest.fixture()
def enrolments(spark):
    return spark.createDataFrame(ENROLMENTS, ENROLMENT_SCHEMA)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_enrolment_counts(enrolments):
    assert enrol.registrar_count(enrolments).first()[0] == 3
    assert enrol.state_count(enrolments).first()[0] == 4
    assert enrol.pincode_count(enrolments).first()[0] == 5
    assert enrol.rejected_in_states(enrolments).first()[0] == 7


def test_district_row_counts(enrolments):
    assert _rows(enrol.district_rows(enrolments)) == sorted(
        [("Maharashtra", 2), ("Uttar Pradesh", 3), ("StateC", 1), ("StateD", 1)]
    )
    assert _rows(enrol.sub_district_rows(enrolments)) == sorted(
        [("D1", 3), ("D2", 1), ("D3", 1), ("D4", 1)]
    )


def test_top_states_keeps_ties(enrolments):
    assert _rows(enrol.top_states(enrolments)) == sorted(
        [("Maharashtra", 10, 1), ("Uttar Pradesh", 10, 1), ("StateC", 9, 2), ("StateD", 0, 3)]
    )


def test_top_districts_cuts_after_three(enrolments):
    assert _rows(enrol.top_districts(enrolments)) == sorted(
        [("D1", 12, 1), ("D3", 9, 2), ("D2", 8, 3)]
    )


def test_top_male_states_needs_a_previous_gender(enrolments):
    assert _rows(enrol.top_male_states(enrolments)) == sorted(
        [("Maharashtra", "M", 8, 1), ("Uttar Pradesh", "M", 8, 1)]
    )


def test_top_female_rejections_compares_with_next_gender(enrolments):
    assert _rows(enrol.top_female_rejections(enrolments)) == sorted(
        [("Maharashtra", "D1", "F", 3, 1), ("Uttar Pradesh", "D1", "F", 2, 1)]
    )


def test_acceptance_with_zero_divisor(enrolments):
    assert _rows(enrol.acceptance_by_state(enrolments)) == sorted(
        [
            ("Maharashtra", 10, 4, 6, 60.0),
            ("Uttar Pradesh", 10, 3, 7, 70.0),
            ("StateC", 9, 27, 18, 200.0),
            ("StateD", 0, 4, 4, None),
        ]
    )


def test_top_rows_per_state_with_ties(spark):
    base = dict.fromkeys(ENROLMENT_SCHEMA.fieldNames())
    data = []
    for i, (state, gen) in enumerate(
        [("A", 5), ("A", 5), ("A", 3), ("A", None), ("B", 1), (None, 7), (None, 7)]
    ):
        row = dict(base, date_value=str(i), date="2017-01-01", state=state, aadhaar_generated=gen)
        data.append(tuple(row[c] for c in ENROLMENT_SCHEMA.fieldNames()))
    df = spark.createDataFrame(data, ENROLMENT_SCHEMA)
    got = sorted((r.date_value, r.rank) for r in enrol.top_rows_per_state(df, k=3).collect())
    assert got == [("0", 1), ("1", 1), ("2", 3), ("4", 1), ("5", 1), ("6", 1)]
