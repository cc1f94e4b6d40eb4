"""Enrolment report: counts, totals, rankings and gender comparisons.

Every function takes the typed enrolment rows (see
:data:`fieldbook.schemas.ENROLMENT_SCHEMA`) and returns a DataFrame. Text is
compared exactly (case, white space and accents matter), null is a group of its
own, and sums skip nulls (null when a group has no value). Names of output
columns, odd spellings included, are the report's published interface.

Scale notes: every ranking runs on aggregated rows or on a value histogram, never
on one group's raw rows in one task; windows without partitions only ever see at
most ``k`` rows; broadcasts carry at most ``k`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.operators.distinct import count_distinct_values
from fieldbook.operators.neighbours import with_next, with_previous
from fieldbook.operators.topk import dense_rank_top, rank_top_rows

GENERATED = "aadhaar_generated"
REJECTED = "rejected"

# Default states of the combined rejection total.
DEFAULT_REJECTION_STATES = ("Maharashtra", "Uttar Pradesh")


def top_rows_per_state(enrolments: DataFrame, k: int = 25) -> DataFrame:
    """Enrolment rows ranked ``k`` or better by cards generated within their state.

    rank = 1 + rows of the state with more cards; null counts rank last, tied.
    Ties are all kept, so a state can give more than ``k`` rows.
    """
    return rank_top_rows(enrolments, GENERATED, k, within=["state"])


def registrar_count(enrolments: DataFrame) -> DataFrame:
    """Distinct registrars, null counted as one more."""
    return count_distinct_values(enrolments, "register", "register_count")


def registrar_names(enrolments: DataFrame) -> DataFrame:
    """Distinct registrar names (one null row if any is null)."""
    return enrolments.select(F.col("register").alias("register_names")).distinct()


def geography(enrolments: DataFrame) -> DataFrame:
    """Distinct state, district and sub-district combinations."""
    return enrolments.select("state", "district", "sub_district").distinct()


def state_count(enrolments: DataFrame) -> DataFrame:
    """Distinct states, null counted as one more."""
    return count_distinct_values(enrolments, "state", "state_total_count")


def district_rows(enrolments: DataFrame) -> DataFrame:
    """Per state, rows that name a district (repeats count)."""
    return enrolments.groupBy("state").agg(F.count("district").alias("district_count"))


def sub_district_rows(enrolments: DataFrame) -> DataFrame:
    """Per district name across states, rows that name a sub-district."""
    return enrolments.groupBy("district").agg(
        F.count("sub_district").alias("sub_district_count")
    )


def agencies_by_state(enrolments: DataFrame) -> DataFrame:
    """Distinct pairs of state and enrolment agency."""
    return enrolments.select(
        "state", F.col("private_agency").alias("private_agencies_name")
    ).distinct()


def generated_by_state(enrolments: DataFrame) -> DataFrame:
    """Cards generated per state."""
    return enrolments.groupBy("state").agg(F.sum(GENERATED).alias("aadhaar_count"))


def generated_by_district(enrolments: DataFrame) -> DataFrame:
    """Cards generated per district name; namesakes of different states merge."""
    return enrolments.groupBy("district").agg(F.sum(GENERATED).alias("aadhaar_count"))


def top_states(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """States whose generated total has dense rank ``k`` or better (ties kept)."""
    return dense_rank_top(generated_by_state(enrolments), "aadhaar_count", k)


def top_districts(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """District names whose generated total has dense rank ``k`` or better."""
    return dense_rank_top(generated_by_district(enrolments), "aadhaar_count", k)


def state_totals(enrolments: DataFrame) -> DataFrame:
    """Cards generated and enrolments rejected per state."""
    return enrolments.groupBy("state").agg(
        F.sum(GENERATED).alias("aadhaar_genderated_count"),
        F.sum(REJECTED).alias("aadhaar_rejected_count"),
    )


def daily_registrations(enrolments: DataFrame) -> DataFrame:
    """Cards generated and enrolments rejected per report day and state; null is a state."""
    return enrolments.groupBy("date", "state").agg(
        F.sum(GENERATED).alias("aadhaar_genderated_count"),
        F.sum(REJECTED).alias("aadhaar_rejected_count"),
    )


def pincode_count(enrolments: DataFrame) -> DataFrame:
    """Distinct postal codes, null counted as one more."""
    return count_distinct_values(enrolments, "pincode", "unique_pincode")


def rejected_in_states(
    enrolments: DataFrame, states: Sequence[str] = DEFAULT_REJECTION_STATES
) -> DataFrame:
    """One combined total of rejections over rows whose state is exactly one of ``states``."""
    return enrolments.where(F.col("state").isin(*states)).agg(
        F.sum(REJECTED).alias("aadhaar_rejected_count")
    )


def state_gender_totals(enrolments: DataFrame) -> DataFrame:
    """Per state and gender: cards, rejections, and the previous gender's cards.

    Genders order by code point with null first; the ``total_female_...`` column
    holds the generated total of whichever gender comes just before, F or not.
    """
    totals = enrolments.groupBy("state", "gender").agg(
        F.sum(GENERATED).alias("generated_aadhaar_card_count"),
        F.sum(REJECTED).alias("rejected_aadhaar_count"),
    )
    return with_previous(
        totals, ["state"], "gender", "generated_aadhaar_card_count",
        "total_female_aadhaar_register",
    )


def top_male_states(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """States whose male card total beats the previous gender's, top ``k`` by that total.

    A state needs an ``M`` group and a group just before it (F, else null) with a
    smaller non-null total. Dense rank over the kept states; ties kept.
    """
    totals = state_gender_totals(enrolments)
    kept = totals.where(
        (F.col("gender") == "M")
        & (F.col("generated_aadhaar_card_count") > F.col("total_female_aadhaar_register"))
    ).select("state", "gender", F.col("generated_aadhaar_card_count").alias("aadhaar_count"))
    return dense_rank_top(kept, "aadhaar_count", k)


def district_gender_totals(enrolments: DataFrame) -> DataFrame:
    """Per state, district and gender: cards, rejections, and the next gender's rejections."""
    totals = enrolments.groupBy("state", "district", "gender").agg(
        F.sum(GENERATED).alias("generated_aadhaar_card_count"),
        F.sum(REJECTED).alias("rejected_aadhaar_count"),
    )
    return with_next(
        totals, ["state", "district"], "gender", "rejected_aadhaar_count",
        "total_female_aadhaar_rejected_register",
    )


def top_female_rejections(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """Per state, top ``k`` districts by female rejections where F out-rejects the next gender.

    The next gender is the one just after F in code-point order (M if present,
    else T, f, m); both totals must be non-null. Dense rank within each state.
    """
    totals = district_gender_totals(enrolments)
    kept = totals.where(
        (F.col("gender") == "F")
        & (F.col("rejected_aadhaar_count") > F.col("total_female_aadhaar_rejected_register"))
    ).select(
        "state", "district", "gender",
        F.col("rejected_aadhaar_count").alias("aadhaar_rejected_count"),
    )
    return dense_rank_top(kept, "aadhaar_rejected_count", k, within=["state"])


def _acceptance(
    df: DataFrame, generated: str, rejected: str, accepted: str, percentage: str
) -> DataFrame:
    """accepted = |generated - rejected|; percentage = |accepted / generated| * 100.

    Null when the divisor is 0 or null; above 100 when rejections exceed twice the
    cards, as the published figures do.
    """
    return df.withColumn(accepted, F.abs(F.col(generated) - F.col(rejected))).withColumn(
        percentage, F.abs(F.try_divide(F.col(accepted), F.col(generated))) * 100
    )


def acceptance_by_state(enrolments: DataFrame) -> DataFrame:
    """State totals with the accepted count and the acceptance percentage."""
    return _acceptance(
        state_totals(enrolments),
        "aadhaar_genderated_count",
        "aadhaar_rejected_count",
        "accepted_application_count",
        "accepted_application_percentage",
    )


def distinct_districts_per_state(enrolments: DataFrame) -> DataFrame:
    """Per state, the number of distinct non-null district names."""
    return enrolments.groupBy("state").agg(
        F.count_distinct("district").alias("district_count")
    )


def distinct_sub_districts_per_district(enrolments: DataFrame) -> DataFrame:
    """Per state and district, the number of distinct non-null sub-districts."""
    return enrolments.groupBy("state", "district").agg(
        F.count_distinct("sub_district").alias("sub_district_count")
    )


def male_share_top_states(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """Top ``k`` states by the percentage of generated cards that went to males.

    States with no generated cards are left out; equal percentages tie (dense rank).
    """
    totals = (
        enrolments.groupBy("state")
        .agg(
            F.coalesce(
                F.sum(F.when(F.col("gender") == "M", F.col(GENERATED))), F.lit(0)
            ).alias("male_generated"),
            F.coalesce(F.sum(GENERATED), F.lit(0)).alias("total_generated"),
        )
        .where(F.col("total_generated") != 0)
        .withColumn(
            "male_percentage", F.col("male_generated") * 100 / F.col("total_generated")
        )
    )
    return dense_rank_top(totals, "male_percentage", k)


def female_rejection_top_districts(enrolments: DataFrame, k: int = 3) -> DataFrame:
    """In the top ``k`` male-share states, top ``k`` districts by female rejection share.

    female_applications = cards generated for F plus F rejections; districts with
    none are left out. The F rows are aggregated before meeting the state list,
    so only per-district totals take part in the semi-join.
    """
    states = male_share_top_states(enrolments, k).select(F.col("state").alias("_state"))
    female = (
        enrolments.where(F.col("gender") == "F")
        .groupBy("state", "district")
        .agg(
            F.coalesce(F.sum(REJECTED), F.lit(0)).alias("female_rejected"),
            F.coalesce(F.sum(GENERATED), F.lit(0)).alias("_female_generated"),
        )
        .withColumn("female_applications", F.col("_female_generated") + F.col("female_rejected"))
        .where(F.col("female_applications") != 0)
        .join(states, F.col("state").eqNullSafe(F.col("_state")), "left_semi")
        .select(
            "state",
            "district",
            "female_rejected",
            "female_applications",
            (F.col("female_rejected") * 100 / F.col("female_applications")).alias(
                "female_rejection_percentage"
            ),
        )
    )
    return dense_rank_top(female, "female_rejection_percentage", k, within=["state"])


def acceptance_by_age_band(enrolments: DataFrame) -> DataFrame:
    """Acceptance summary by ten age bands: 0-9, 10-19, ... 90 and above.

    Rows with null or negative age are left out.
    """
    age = F.col("age")
    banded = enrolments.where(age.isNotNull() & (age >= 0)).withColumn(
        "age_band", F.least(F.floor(age / 10), F.lit(9)).cast("int")
    )
    totals = banded.groupBy("age_band").agg(
        F.sum(GENERATED).alias("generated"), F.sum(REJECTED).alias("rejected")
    )
    return _acceptance(totals, "generated", "rejected", "accepted", "acceptance_percentage")


# The per-state totals written as SQL over a temporary view of the enrolments.
STATE_TOTALS_SQL = """
SELECT state,
       sum(aadhaar_generated) AS aadhaar_genderated_count,
       sum(rejected) AS aadhaar_rejected_count
FROM enrolments
GROUP BY state
"""


def rejection_rate_by_agency(enrolments: DataFrame) -> DataFrame:
    """Per state and enrolment agency: cards, rejections and the share of applications rejected.

    Applications are cards generated plus rejections (nulls count as 0);
    ``rejection_percentage`` is rejections times 100 over applications, null when
    there are none.
    """
    totals = enrolments.groupBy("state", "private_agency").agg(
        F.coalesce(F.sum(GENERATED), F.lit(0)).alias("generated"),
        F.coalesce(F.sum(REJECTED), F.lit(0)).alias("rejected"),
    )
    applications = F.col("generated") + F.col("rejected")
    return totals.withColumn(
        "rejection_percentage", F.try_divide(F.col("rejected") * 100, applications)
    )


PLACE = ("state", "district", "sub_district")


def place_drilldown(enrolments: DataFrame) -> DataFrame:
    """Cards, rejections and contact details for the country, and each place below it.

    ``level`` is 0 for the whole table, 1 for a state, 2 for a district of a state and
    3 for its sub-districts; place columns below the level are null. A null place is a
    place of its own, which the level tells from a total. Contact details are counts
    held as text, of which only plain digits count. Rows are summed per sub-district
    once, and every higher level adds up those sums.
    """
    figures = {
        "generated": F.col(GENERATED).cast("long"),
        "rejected": F.col(REJECTED).cast("long"),
        "mobile_numbers": _digits("mobile_number"),
        "email_addresses": _digits("email_id"),
    }
    smallest = enrolments.groupBy(*PLACE).agg(*[F.sum(v).alias(n) for n, v in figures.items()])
    sums = [F.sum(name).alias(name) for name in figures]
    # grouping_id has one bit for each place column that a row sums over
    level = F.lit(3) - F.bit_count(F.grouping_id())
    places = smallest.rollup(*PLACE).agg(level.cast("int").alias("level"), *sums)
    country = smallest.agg(*sums).select(
        F.lit(0).alias("level"), *[F.lit(None).cast("string").alias(c) for c in PLACE], *figures
    )
    # the country comes from an aggregate without keys, which has its row for an empty table too
    return country.unionByName(places.where(F.col("level") > 0))


def _digits(column: str) -> Column:
    return F.when(F.col(column).rlike(r"^[0-9]+\z"), F.col(column).try_cast("long"))


def expected_rejections(enrolments: DataFrame) -> DataFrame:
    """Per agency, its rejections beside those that the groups it works in would lead one to expect.

    A group is a state, district and gender; its rate is taken over all agencies. An
    agency that enrols where many are rejected is thus not blamed for it. The totals per
    agency and group are formed first, so a window holds one row per agency.
    """
    group = ["state", "district", "gender"]
    rejected = F.coalesce("rejected", F.lit(0)).cast("long")
    totals = enrolments.groupBy("private_agency", *group).agg(
        F.sum(F.coalesce("aadhaar_generated", F.lit(0)).cast("long") + rejected).alias("applications"),
        F.sum(rejected).alias("rejected"),
    )
    everyone = Window.partitionBy(*group)
    rate = F.sum("rejected").over(everyone) / F.nullif(F.sum("applications").over(everyone), F.lit(0))
    expected = F.coalesce(F.col("applications") * rate, F.lit(0.0))
    agencies = totals.withColumn("expected", expected).groupBy("private_agency").agg(
        F.sum("applications").alias("applications"),
        F.sum("rejected").alias("rejected"),
        F.sum("expected").alias("expected_rejected"),
    )
    ratio = F.col("rejected") / F.nullif(F.col("expected_rejected"), F.lit(0.0))
    return agencies.withColumn("ratio", ratio)
