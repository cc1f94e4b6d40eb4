"""Physical-plan checks: the plans keep the shape they were designed for."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from fieldbook import reports
from fieldbook.llm import line_templates


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def _tree(df) -> str:
    """Just the operator tree of the formatted plan, one line per node."""
    return _plan(df).split("\n\n")[0]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_curated_is_one_pruned_scan_and_one_shuffle(spark, small):
    plan = _plan(reports.weather_curated(spark, small))
    tree = _tree(reports.weather_curated(spark, small))
    assert tree.count("Scan parquet") == 1
    assert tree.count("Exchange") == 1
    assert "PushedFilters: [In(observation_type" in plan
    assert (
        "ReadSchema: struct<station_identifier:string,observation_date:string,"
        "observation_type:string,observation_value:string>" in plan
    )


@pytest.mark.parametrize("report", [reports.weather_long, reports.weather_pivot, reports.weather_precipitation])
def test_weather_tables_shuffle_once(spark, small, report):
    tree = _tree(report(spark, small))
    assert tree.count("Scan parquet") == 1
    assert tree.count("Exchange") == 1


def test_single_element_filter_reaches_the_scan(spark, small):
    assert "PushedFilters: [IsNotNull(observation_type), EqualTo(observation_type,PRCP)]" in _plan(
        reports.weather_precipitation(spark, small)
    )


def test_top_rows_rank_a_histogram_not_the_rows(spark, small):
    plan = _plan(reports.enrol_top_rows_per_state(spark, small))
    assert "ReadSchema: struct<state:string,aadhaar_generated:int>" in plan
    assert "partial_count(1)" in plan
    assert "Join" in plan


def test_global_top_broadcasts_at_most_k_values(spark, small):
    plan = _plan(reports.enrol_top_states(spark, small))
    assert "TakeOrderedAndProject" in plan and "BroadcastExchange" in plan


def test_no_report_runs_python_per_row(spark, small):
    names = [
        n for n in dir(reports)
        if n.startswith(("weather_", "enrol_", "observation", "csv_drop", "enrolment_", "union_all", "sql_over"))
    ]
    for name in names:
        plan = _plan(getattr(reports, name)(spark, small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_an_invalid_day_fails_a_count_of_curated_rows(spark):
    from fieldbook.plans import weather
    from fieldbook.schemas import OBSERVATIONS_SCHEMA

    # Made-up readings: the first day does not exist.
    rows = [("S", "20170230", code, "1", None, None, None, None) for code in ("PRCP", "TOBS")]
    bad, other = (spark.createDataFrame([row], OBSERVATIONS_SCHEMA) for row in rows)
    for plan in (weather.curate(bad), weather.curate(bad).select("station_identifier")):
        with pytest.raises(Exception, match="20170230|date|DATE"):
            plan.count()
    assert weather.curate(other).count() == 0


def test_top_rows_are_cut_before_any_shuffle_of_whole_rows(spark, small):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tree = _tree(reports.enrol_top_rows_per_state(spark, small))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in tree and "SortMergeJoin" not in tree


def test_usual_range_shuffles_no_copy_of_a_day_for_each_date_around_it(spark, small):
    plan = _plan(reports.weather_usual_range(spark, small))
    assert "explode(sequence(" not in plan


def test_lines_to_drop_are_joined_to_texts_by_sorting_at_every_size(spark):
    docs = spark.createDataFrame([(i, f"text {i}\nAll rights reserved") for i in range(3)], "doc_id long, text string")
    assert "SortMergeJoin" in _tree(line_templates.drop_recurring_lines(docs))


def test_monthly_station_summary_keeps_one_entry_per_station_day(spark, data_root):
    plan = _plan(reports.weather_monthly_station_summary(spark, os.path.join(data_root, "sf0.001")))
    keys = [line for line in plan.splitlines() if line.startswith("Keys") and "observation_date" in line]
    assert keys and not [line for line in keys if "observation_type" in line]
