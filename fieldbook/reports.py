"""Ready-made reports over a folder of tables, each a function of ``(spark, tables_dir)``.

``tables_dir`` holds ``observations``, ``observation_lines``, ``enrolments`` and
``enrolment_lines`` as Parquet. Each function reads what it needs and returns the
lazy result; nothing is collected. Reports that write files or declare tables put
them in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldbook.functions.dates import parse_iso_date
from fieldbook.operators.reshape import union_all as stack
from fieldbook.plans import enrolment as enrol
from fieldbook.plans import climate, climate_upkeep, history, quality, reach, resent, temperature, weather
from fieldbook.plans import similar_stations as similar
from fieldbook.plans.conform import run_conform_job
from fieldbook.plans.deliveries import ingest_delivered_lines, ingested_rows
from fieldbook.plans.places import place_matches
from fieldbook.plans.soundness import run_quality_job
from fieldbook.plans.weather_jobs import roundtrip_curated
from fieldbook.schemas import ELEMENT_CODES, EXPORT_SCHEMA, OBSERVATION_COLUMNS
from fieldbook.session import fresh_folder
from fieldbook.sources import lines, tables
from fieldbook.sources.catalog import sql_over_view as run_sql
from fieldbook.sources.files import read_csv, write_csv_parts, write_single_csv

# --- weather: single-element daily totals -------------------------------------------


def weather_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily precipitation totals (PRCP / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "PRCP")


def weather_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maximum-temperature totals (TMAX / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "TMAX")


def weather_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily minimum-temperature totals (TMIN / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "TMIN")


def weather_snowfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily snowfall totals (SNOW / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "SNOW")


def weather_snow_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily snow-depth totals (SNWD / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "SNWD")


def weather_evaporation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily evaporation totals (EVAP / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "EVAP")


def weather_water_snow_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily water equivalent of snow depth (WESD / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "WESD")


def weather_water_snowfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily water equivalent of snowfall (WESF / 10) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "WESF")


def weather_sunshine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sunshine totals (PSUN, not divided) per station."""
    return weather.element_day_totals(tables.observations(spark, tables_dir), "PSUN")


# --- weather: wide and long tables ---------------------------------------------------


def weather_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine element totals stacked as station, day, category and result."""
    return weather.daily_element_totals(tables.observations(spark, tables_dir))


def weather_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station and day text, nine rounded measures, null where absent."""
    return weather.pivot_measures(tables.observations(spark, tables_dir))


def weather_curated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated table: one typed, zero-filled row per station and day."""
    return weather.curate(tables.observations(spark, tables_dir))


def weather_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows as the curation job writes them, in date order."""
    return weather.export_rows(weather.curate(tables.observations(spark, tables_dir)))


def weather_raw_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load check: every raw row counted."""
    return weather.raw_row_count(tables.observations(spark, tables_dir))


def weather_curated_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output check: curated rows counted (station and day pairs)."""
    return weather.curated_row_count(tables.observations(spark, tables_dir))


def weather_raw_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 10 raw rows in a stable order."""
    return weather.raw_sample(tables.observations(spark, tables_dir))


def weather_curated_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 50 curated rows by date, then station."""
    return weather.curated_sample(weather.curate(tables.observations(spark, tables_dir)))


def observation_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row with its day text leniently parsed into a date."""
    return weather.with_parsed_dates(tables.observations(spark, tables_dir))


# --- weather: delivered reading lines ------------------------------------------------


def weather_multi_year_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered reading lines ingested: valid ones appended as raw rows keyed by line id.

    The ingest job stores the valid lines as raw rows and the invalid ones with their
    reason; a file that is delivered again replaces both.
    """
    store = fresh_folder(spark, "weather-ingest")
    ingest_delivered_lines(tables.observation_lines(spark, tables_dir), store)
    return ingested_rows(spark, store).select("line_id", *OBSERVATION_COLUMNS)


def observation_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered reading lines that fail validation, with the reason."""
    return lines.quarantine_observation_lines(tables.observation_lines(spark, tables_dir))


# --- enrolments ----------------------------------------------------------------------


def _enrolments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.enrolments(spark, tables_dir)


def enrol_top_rows_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 rows per state by cards generated, ties kept."""
    return enrol.top_rows_per_state(_enrolments(spark, tables_dir))


def enrol_registrar_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct registrars, null counted."""
    return enrol.registrar_count(_enrolments(spark, tables_dir))


def enrol_registrar_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct registrar names."""
    return enrol.registrar_names(_enrolments(spark, tables_dir))


def enrol_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct state, district and sub-district combinations."""
    return enrol.geography(_enrolments(spark, tables_dir))


def enrol_state_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct states, null counted."""
    return enrol.state_count(_enrolments(spark, tables_dir))


def enrol_district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, rows naming a district."""
    return enrol.district_rows(_enrolments(spark, tables_dir))


def enrol_sub_district_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district name, rows naming a sub-district."""
    return enrol.sub_district_rows(_enrolments(spark, tables_dir))


def enrol_agencies_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment agencies working in each state."""
    return enrol.agencies_by_state(_enrolments(spark, tables_dir))


def enrol_generated_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards generated per state."""
    return enrol.generated_by_state(_enrolments(spark, tables_dir))


def enrol_generated_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards generated per district name."""
    return enrol.generated_by_district(_enrolments(spark, tables_dir))


def enrol_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 states by cards generated, ties kept."""
    return enrol.top_states(_enrolments(spark, tables_dir))


def enrol_top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 district names by cards generated, ties kept."""
    return enrol.top_districts(_enrolments(spark, tables_dir))


def enrol_daily_registrations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards generated and rejections per report day and state."""
    return enrol.daily_registrations(_enrolments(spark, tables_dir))


def enrol_state_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards generated and rejections per state."""
    return enrol.state_totals(_enrolments(spark, tables_dir))


def enrol_pincode_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct postal codes, null counted."""
    return enrol.pincode_count(_enrolments(spark, tables_dir))


def enrol_rejected_in_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined rejections of Maharashtra and Uttar Pradesh."""
    return enrol.rejected_in_states(_enrolments(spark, tables_dir))


def enrol_state_gender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and gender totals with the previous gender's cards."""
    return enrol.state_gender_totals(_enrolments(spark, tables_dir))


def enrol_top_male_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 states by male cards among states where males beat the previous gender."""
    return enrol.top_male_states(_enrolments(spark, tables_dir))


def enrol_district_gender_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, district and gender totals with the next gender's rejections."""
    return enrol.district_gender_totals(_enrolments(spark, tables_dir))


def enrol_top_female_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state, top 3 districts by female rejections beating the next gender."""
    return enrol.top_female_rejections(_enrolments(spark, tables_dir))


def enrol_acceptance_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state acceptance count and percentage."""
    return enrol.acceptance_by_state(_enrolments(spark, tables_dir))


def enrol_distinct_districts_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct districts in each state."""
    return enrol.distinct_districts_per_state(_enrolments(spark, tables_dir))


def enrol_distinct_sub_districts_per_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct sub-districts in each district of each state."""
    return enrol.distinct_sub_districts_per_district(_enrolments(spark, tables_dir))


def enrol_male_share_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 3 states by the share of cards that went to males."""
    return enrol.male_share_top_states(_enrolments(spark, tables_dir))


def enrol_female_rejection_top_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In the top male-share states, top 3 districts by female rejection share."""
    return enrol.female_rejection_top_districts(_enrolments(spark, tables_dir))


def enrol_acceptance_by_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Acceptance summary by ten age bands."""
    return enrol.acceptance_by_age_band(_enrolments(spark, tables_dir))


# --- enrolment lines -----------------------------------------------------------------


def csv_drop_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered enrolment lines read with the fixed schema, malformed ones dropped."""
    return lines.parse_enrolment_lines(tables.enrolment_lines(spark, tables_dir))


def enrolment_malformed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered enrolment lines the fixed-schema read drops."""
    return lines.quarantine_enrolment_lines(
        tables.enrolment_lines(spark, tables_dir)
    ).select("line_id", "file_name", "line_no", "line")


# --- curated table round trip --------------------------------------------------------


def curated_table_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows written as text, declared as the typed table, and read back by name.

    The files and a fresh database live under the session's shared folder.
    """
    root = fresh_folder(spark, "curated-roundtrip")
    database = "weather_" + root.rsplit("-", 1)[-1]
    curated = weather.curate(tables.observations(spark, tables_dir))
    return roundtrip_curated(
        spark, curated, f"{root}/curated", database=database, database_location=f"{root}/db"
    )


# --- building blocks run over the tables ---------------------------------------------


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine single-element daily tables stacked by position (equals weather_long).

    Kept to show the equivalence; :func:`weather_long` computes the same rows in one
    scan and one shuffle instead of nine.
    """
    observations = tables.observations(spark, tables_dir)
    return stack(weather.element_day_totals(observations, code) for code in ELEMENT_CODES)


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state totals computed by SQL over a temporary view of the enrolments."""
    return run_sql(spark, _enrolments(spark, tables_dir), "enrolments", enrol.STATE_TOTALS_SQL)


def csv_sink_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top rows per state saved as one headerless CSV file, read back with their schema."""
    result = enrol.top_rows_per_state(_enrolments(spark, tables_dir))
    folder = fresh_folder(spark, "single-csv")
    write_single_csv(result, folder)
    return read_csv(spark, folder, result.schema)


def csv_sink_parallel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported curated rows saved as one CSV part per partition, read back."""
    folder = fresh_folder(spark, "parallel-csv")
    curated = weather.curate(tables.observations(spark, tables_dir))
    write_csv_parts(weather.export_rows(curated), folder)
    return read_csv(spark, folder, EXPORT_SCHEMA)


# --- data quality --------------------------------------------------------------------


def observation_lines_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected reading lines counted per delivered file and reason."""
    return quality.rejected_line_counts(tables.observation_lines(spark, tables_dir))


def weather_station_day_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-day-elements whose total adds up more than one reading."""
    return quality.repeated_readings(tables.observations(spark, tables_dir))


def enrol_state_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State spellings that differ only by case or surrounding spaces."""
    return quality.name_variants(_enrolments(spark, tables_dir), "state")


def enrol_registrar_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrar spellings that differ only by case or surrounding spaces."""
    return quality.name_variants(_enrolments(spark, tables_dir), "register")


def weather_monthly_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, month and element: monthly total and days reported."""
    return weather.monthly_station_totals(tables.observations(spark, tables_dir))


def enrol_rejection_rate_by_agency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and enrolment agency: share of applications rejected."""
    return enrol.rejection_rate_by_agency(_enrolments(spark, tables_dir))


# --- command line --------------------------------------------------------------------


def available() -> dict[str, object]:
    """Every report of this module by name."""
    return {
        name: fn
        for name, fn in globals().items()
        if callable(fn)
        and getattr(fn, "__module__", None) == __name__
        and not name.startswith("_")
        and name not in ("available", "main")
        and not name.startswith("save_")
    }


def main(argv: list[str] | None = None) -> int:
    """``python -m fieldbook.reports NAME TABLES_DIR OUTPUT [--format csv|parquet]``.

    Runs one report over the tables folder and replaces ``OUTPUT`` with its rows
    (headerless CSV with text kept verbatim, or Parquet). ``--list`` prints the
    report names.
    """
    import argparse
    import sys

    parser = argparse.ArgumentParser(prog="python -m fieldbook.reports")
    parser.add_argument("--list", action="store_true", help="print the report names")
    parser.add_argument("name", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", choices=("csv", "parquet"), default="csv")
    args = parser.parse_args(sys.argv[1:] if argv is None else argv)
    reports = available()
    if args.list:
        print("\n".join(sorted(reports)))
        return 0
    if not (args.name and args.tables_dir and args.output) or args.name not in reports:
        parser.print_usage(sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"report-{args.name}").getOrCreate()
    result = reports[args.name](spark, args.tables_dir)
    if args.format == "parquet":
        result.write.mode("overwrite").parquet(args.output)
    else:
        write_csv_parts(result, args.output)
    return 0


# --- reports saved as files ----------------------------------------------------------


def save_weather_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export written as headerless CSV parts in date order, read back in that order.

    The folder is new, under the session's shared folder; part files follow one
    another in date order.
    """
    folder = fresh_folder(spark, "weather-export")
    write_csv_parts(weather_export(spark, tables_dir), folder)
    written = read_csv(spark, folder, EXPORT_SCHEMA)
    return written.orderBy("observation_date_format", "station_identifier")


def save_enrol_top_rows_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 25 rows per state saved as one headerless CSV file, read back."""
    result = enrol_top_rows_per_state(spark, tables_dir)
    folder = fresh_folder(spark, "top-rows-per-state")
    write_single_csv(result, folder)
    return read_csv(spark, folder, result.schema)


def save_enrol_top_female_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top female-rejection districts per state saved as one headerless CSV file, read back."""
    result = enrol_top_female_rejections(spark, tables_dir)
    folder = fresh_folder(spark, "female-rejections")
    write_single_csv(result, folder)
    return read_csv(spark, folder, result.schema)


def weather_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station, year and element: days reported and days with readings."""
    return weather.yearly_station_coverage(tables.observations(spark, tables_dir))


# --- climate, changes and cleaning ---------------------------------------------------


def _all_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored readings and the valid delivered lines together."""
    delivered = lines.parse_observation_lines(tables.observation_lines(spark, tables_dir), keep=())
    return tables.observations(spark, tables_dir).select(*OBSERVATION_COLUMNS).unionByName(delivered)


def weather_monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly means per station over all years, beside what is usual for the month."""
    return climate.monthly_climate(_all_readings(spark, tables_dir))


def weather_climate_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly frost and summer days, heaviest rain and longest dry spell per station."""
    return climate.yearly_extremes(tables.observations(spark, tables_dir))


def weather_curated_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated station-days that the delivered lines add or alter."""
    delivered = lines.parse_observation_lines(tables.observation_lines(spark, tables_dir), keep=())
    return weather.curated_changes(tables.observations(spark, tables_dir), delivered)


def enrol_place_drilldown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolment figures for the country and each state, district and sub-district."""
    return enrol.place_drilldown(tables.enrolments(spark, tables_dir))


def enrolment_conform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrolments written anew with one spelling for each state, registrar and gender."""
    return run_conform_job(
        spark, tables.enrolments(spark, tables_dir), fresh_folder(spark, "enrolment-conform")
    )


def weather_as_known_on(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each curated row, with the deliveries during which it held."""
    store = fresh_folder(spark, "weather-history")
    history.start_history(tables.observations(spark, tables_dir), store)
    history.add_deliveries(tables.observation_lines(spark, tables_dir), store)
    return history.curated_history(spark, store)


def weather_climate_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station-months of the climate summary that the delivered lines change, old and new."""
    store = fresh_folder(spark, "climate-summary")
    climate_upkeep.start_summary(tables.observations(spark, tables_dir), store)
    return climate_upkeep.update_summary(tables.observation_lines(spark, tables_dir), store)


def weather_filled_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gapless daily temperatures per station, measured or interpolated."""
    return temperature.filled_days(tables.observations(spark, tables_dir))


def weather_usual_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of each station's temperatures around every day of the year."""
    return temperature.usual_range(_all_readings(spark, tables_dir))


def weather_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each station's maximum temperatures most clearly shift for good."""
    return temperature.level_shifts(_all_readings(spark, tables_dir))


def observation_files_resent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading files that repeat lines of an earlier file, and which one."""
    return resent.resent_files(tables.observation_lines(spark, tables_dir))


def enrol_distinct_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different postal codes per state in each month, in twelve months, and so far."""
    rows = tables.enrolments(spark, tables_dir).withColumn("day", parse_iso_date("date"))
    return reach.monthly_reach(reach.appearances(rows, "state", "pincode", "day"), "state", "pincodes")


def enrol_agency_expected_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each agency's rejections beside those to expect from where and whom it enrols."""
    return enrol.expected_rejections(tables.enrolments(spark, tables_dir))


def enrol_place_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelt states, districts and sub-districts with the names they stand for."""
    return place_matches(tables.enrolments(spark, tables_dir))


def weather_similar_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five stations whose maximum temperatures move most closely with each station's."""
    return similar.similar_stations(_all_readings(spark, tables_dir))


def weather_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that fail a check, after the sound ones are written for curation."""
    return run_quality_job(tables.observations(spark, tables_dir), fresh_folder(spark, "sound-readings"))


if __name__ == "__main__":
    raise SystemExit(main())
