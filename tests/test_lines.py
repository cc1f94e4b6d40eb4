"""Line parsers against plain-Python versions of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldbook.sources import lines as L
from tests import brute


def _lines_df(spark, texts):
    return spark.createDataFrame(
        [(i, "f.csv", i, t) for i, t in enumerate(texts, start=1)],
        "line_id bigint, file_name string, line_no bigint, line string",
    )


# Made-up enrolment lines: a header, quoted commas, short and long lines, junk numbers,
# an out-of-range count, white space kept verbatim and an empty line.
ENROLMENT_LINES = [
    "date_value,date,register,private_agency,state,district,sub_district,pincode,gender,age,aadhaar_generated,rejected,mobile_number,email_id",
    '20150101,2015-01-01,R1,"Agency, Ltd",Maharashtra,D1,S1,400001,F,30,2,3,0,0',
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,30,2,3,0",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,30,2,3,0,0,9",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,x,2,3,0,0",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,1.5,2,3,0,0",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,NA,2,3,0,0",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,30,99999999999,3,0,0",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,-4,,,0,0",
    "20150101,2015-01-01,r1  ,A,Maharashtra ,D1,,400001,m,30,2,3,0,0",
    "20150101,2015-01-01,R1,A,Maharashtra,D1,S1,400001,F,+4,2,3,0,0",
    "",
]


def test_enrolment_lines_match_python_csv(spark):
    df = _lines_df(spark, ENROLMENT_LINES)
    got = sorted(tuple(r)[1:] for r in L.parse_enrolment_lines(df, keep=("line_id",)).collect())
    want = sorted(f for f in map(brute.enrolment_fields, ENROLMENT_LINES[:-1]) if f is not None)
    assert got == want
    assert len(got) == 3
    bad = {r.line_id: r.reason for r in L.quarantine_enrolment_lines(df).collect()}
    assert bad == {1: "bad_value", 3: "field_count", 4: "field_count", 5: "bad_value",
                   6: "bad_value", 7: "bad_value", 8: "bad_value", 11: "bad_value"}


def test_malformed_drop_is_projection_independent(spark):
    parsed = L.parse_enrolment_lines(_lines_df(spark, ENROLMENT_LINES))
    assert parsed.count() == 3
    assert parsed.select("state").count() == 3
    assert len(parsed.select("date_value").collect()) == 3


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_delivered_enrolment_lines(spark, data_root, table_set):
    path = os.path.join(data_root, table_set, "enrolment_lines.parquet")
    table = pq.read_table(path, columns=["line_id", "line"]).to_pylist()
    want = sorted(
        (r["line_id"], *f)
        for r in table
        if r["line"] != "" and (f := brute.enrolment_fields(r["line"])) is not None
    )
    df = spark.read.parquet(path)
    got = sorted(tuple(r) for r in L.parse_enrolment_lines(df, keep=("line_id",)).collect())
    assert got == want
    bad = sorted(r.line_id for r in L.quarantine_enrolment_lines(df).collect())
    assert bad == sorted(
        r["line_id"] for r in table if r["line"] != "" and brute.enrolment_fields(r["line"]) is None
    )


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_delivered_observation_lines(spark, data_root, table_set):
    path = os.path.join(data_root, table_set, "observation_lines.parquet")
    table = pq.read_table(path, columns=["line_id", "line"]).to_pylist()
    want = {r["line_id"]: brute.observation_reason(r["line"]) for r in table if r["line"] != ""}
    df = spark.read.parquet(path)
    got_bad = {r.line_id: r.reason for r in L.quarantine_observation_lines(df).collect()}
    assert got_bad == {k: v for k, v in want.items() if v is not None}
    got_ok = {r.line_id for r in L.parse_observation_lines(df).collect()}
    assert got_ok == {k for k, v in want.items() if v is None}


def test_observation_fields_verbatim(spark):
    # Made-up reading lines.
    df = _lines_df(spark, [" XA1,20170101,prcp, 5 ,,,N,", "XA1,20170101,PRCP,5", "", "a,2017011,b,c,d,e,f,g"])
    rows = L.parse_observation_lines(df).collect()
    assert [tuple(r) for r in rows] == [(1, " XA1", "20170101", "prcp", " 5 ", None, None, "N", None)]
    reasons = {r.line_id: r.reason for r in L.quarantine_observation_lines(df).collect()}
    assert reasons == {2: "field_count", 4: "bad_date"}


def test_fixed_schema_drop_is_the_same_for_every_projection(spark):
    from pyspark.sql import types as T

    # Made-up lines: a good one, a short one, a long one, a bad number and an empty number.
    schema = T.StructType(
        [T.StructField("k", T.StringType()), T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType())]
    )
    df = _lines_df(spark, ["a,1,2", "b,1", "c,1,2,3", "d,x,2", "e,,2"])
    parsed = L.parse_delimited_lines(df, schema)
    assert sorted(tuple(r) for r in parsed.collect()) == [("a", 1, 2), ("e", None, 2)]
    assert parsed.count() == 2
    assert sorted(r.k for r in parsed.select("k").collect()) == ["a", "e"]
    reasons = {r.line: r.reason for r in L.quarantine_delimited_lines(df, schema).collect()}
    assert reasons == {"b,1": "field_count", "c,1,2,3": "field_count", "d,x,2": "bad_value"}


def test_fixed_schema_types(spark):
    from pyspark.sql import types as T
    import datetime

    schema = T.StructType(
        [
            T.StructField("n", T.LongType()),
            T.StructField("x", T.DoubleType()),
            T.StructField("d", T.DateType()),
        ]
    )
    df = _lines_df(spark, ["12345678901,2.5,2017-01-02", "1, 3 ,2017-01-02", "1,2,2017-02-30", "1,NaN,2017-01-01", "-1,.5,"])
    got = [tuple(r) for r in L.parse_delimited_lines(df, schema, keep=("line_id",)).orderBy("line_id").collect()]
    assert got == [
        (1, 12345678901, 2.5, datetime.date(2017, 1, 2)),
        (2, 1, 3.0, datetime.date(2017, 1, 2)),
        (5, -1, 0.5, None),
    ]


# Made-up field values: text with spaces or commas, counts, junk and empty fields.
TEXT_FIELD = st.sampled_from(["", "a", "b c", " d ", "x,y", "12", "NA"])
NUMBER_FIELD = st.sampled_from(["", "12", "-3", "0", "2147483647", "1.5", "NA", "99999999999", "+4"])
ENROLMENT_FIELDS = st.tuples(
    st.lists(TEXT_FIELD, min_size=9, max_size=9),
    st.lists(NUMBER_FIELD, min_size=3, max_size=3),
    st.lists(TEXT_FIELD, min_size=2, max_size=2),
    st.sampled_from([0, 0, 0, 1, -1]),
).map(lambda t: (t[0] + t[1] + t[2] + ["z"] * t[3]) if t[3] >= 0 else (t[0] + t[1] + t[2])[:-1])


def _line(fields):
    return ",".join(f'"{f}"' if "," in f else f for f in fields)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ENROLMENT_FIELDS, min_size=1, max_size=25))
def test_enrolment_parser_on_generated_lines(spark, lines):
    texts = [_line(fields) for fields in lines]
    df = _lines_df(spark, texts)
    got = sorted((tuple(r)[1:] for r in L.parse_enrolment_lines(df, keep=("line_id",)).collect()), key=repr)
    want = sorted((f for f in map(brute.enrolment_fields, texts) if f is not None), key=repr)
    assert got == want
