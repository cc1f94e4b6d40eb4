"""Schemas of the raw, curated and enrolment tables, and the element table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

OBSERVATION_COLUMNS = (
    "station_identifier",
    "observation_date",
    "observation_type",
    "observation_value",
    "measurement_flag",
    "quality_flag",
    "source_flag",
    "other",
)

# The raw readings: eight text columns, nothing checked on read.
OBSERVATIONS_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in OBSERVATION_COLUMNS]
)


@dataclass(frozen=True)
class Element:
    """One element code of the daily readings and the measure it becomes."""

    code: str
    label: str
    divisor: int


# Element codes kept by the curation, the measure name each becomes (spelling is part
# of the table's interface) and the divisor applied to the day's sum.
ELEMENTS = (
    Element("PRCP", "Precipitation", 10),
    Element("TMAX", "MaxTemparature", 10),
    Element("TMIN", "MinTemparature", 10),
    Element("SNOW", "Snowfall", 10),
    Element("SNWD", "SnowDepth", 10),
    Element("EVAP", "Evaporation", 10),
    Element("WESD", "WaterEquivalentSnowDepth", 10),
    Element("WESF", "WaterEquivalentSnowFall", 10),
    Element("PSUN", "Sunshine", 1),
)

ELEMENT_CODES = tuple(e.code for e in ELEMENTS)
MEASURES = tuple(e.label for e in ELEMENTS)
ELEMENTS_BY_CODE = {e.code: e for e in ELEMENTS}

CURATED_KEYS = ("station_identifier", "observation_date")


def curated_schema(measure_type: T.DataType = T.DoubleType()) -> T.StructType:
    """Curated row layout: station, real date, then the nine measures in table order.

    Results carry rounded doubles; the stored text table declares the measures as float.
    """
    return T.StructType(
        [
            T.StructField("station_identifier", T.StringType(), True),
            T.StructField("observation_date", T.DateType(), True),
        ]
        + [T.StructField(m, measure_type, True) for m in MEASURES]
    )


CURATED_SCHEMA = curated_schema(T.DoubleType())
CURATED_TABLE_SCHEMA = curated_schema(T.FloatType())

# What the curation job writes: no minimum temperature, and the date renamed.
EXPORT_MEASURES = tuple(m for m in MEASURES if m != "MinTemparature")
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("station_identifier", T.StringType(), True),
        T.StructField("observation_date_format", T.DateType(), True),
    ]
    + [T.StructField(m, T.DoubleType(), True) for m in EXPORT_MEASURES]
)

ENROLMENT_COLUMNS = (
    "date_value",
    "date",
    "register",
    "private_agency",
    "state",
    "district",
    "sub_district",
    "pincode",
    "gender",
    "age",
    "aadhaar_generated",
    "rejected",
    "mobile_number",
    "email_id",
)

ENROLMENT_INT_COLUMNS = ("age", "aadhaar_generated", "rejected")

# Fixed enrolment schema: text everywhere except the three whole-number fields.
ENROLMENT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType() if name in ENROLMENT_INT_COLUMNS else T.StringType(),
            True,
        )
        for name in ENROLMENT_COLUMNS
    ]
)

ENROLMENT_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in ENROLMENT_COLUMNS]
)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line")
