"""The enrolment report job: one input path in, two result files and a printed report out.

Run it as ``python -m fieldbook.plans.enrolment_report <input_path>``. It reads the
enrolment files with the fixed 14-column schema (malformed lines dropped the same
way whatever is selected later), saves the top rows per state and the female
rejection ranking as single headerless CSV files in ``top_20_result`` and
``female_rejected_result`` under the current folder, and prints the schema and
every checkpoint result.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fieldbook.plans import enrolment as enrol
from fieldbook.sources.files import read_csv, read_enrolment_files, write_csv_parts, write_single_csv

TOP_ROWS_FOLDER = "top_20_result"
FEMALE_REJECTIONS_FOLDER = "female_rejected_result"

FEMALE_REJECTIONS_DDL = (
    "state string, district string, gender string, aadhaar_rejected_count bigint, rank int"
)

# Checkpoint results printed by the report, in order.
CHECKPOINTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("Number of registrars", enrol.registrar_count),
    ("Registrar names", enrol.registrar_names),
    ("Number of states", enrol.state_count),
    ("Rows naming a district, per state", enrol.district_rows),
    ("Rows naming a sub-district, per district", enrol.sub_district_rows),
    ("Enrolment agencies per state", enrol.agencies_by_state),
    ("Top 3 states by cards generated", enrol.top_states),
    ("Top 3 districts by cards generated", enrol.top_districts),
    ("Cards generated per state", enrol.generated_by_state),
    ("Number of postal codes", enrol.pincode_count),
    ("Rejections in Maharashtra and Uttar Pradesh", enrol.rejected_in_states),
    ("Top 3 states by male cards", enrol.top_male_states),
    ("Acceptance per state", enrol.acceptance_by_state),
)


def run_enrolment_report(
    spark: SparkSession,
    input_path: str,
    output_root: str,
    show: bool = True,
) -> DataFrame:
    """Runs the whole report and returns the saved female rejection ranking.

    The parsed input is persisted once (memory, then disk) because every
    checkpoint reads it; a lost executor's blocks are rebuilt from the files.
    """
    enrolments = read_enrolment_files(spark, input_path).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if show:
            print(enrolments.schema.treeString())
        write_single_csv(
            enrol.top_rows_per_state(enrolments), f"{output_root}/{TOP_ROWS_FOLDER}"
        )
        if show:
            for title, plan in CHECKPOINTS:
                folder = f"{output_root}/checkpoints/{title.lower().replace(' ', '_')}"
                write_csv_parts(plan(enrolments), folder)
                print(f"{title}: {folder}")
        female_folder = f"{output_root}/{FEMALE_REJECTIONS_FOLDER}"
        write_single_csv(enrol.top_female_rejections(enrolments), female_folder)
    finally:
        enrolments.unpersist()
    return read_csv(spark, female_folder, FEMALE_REJECTIONS_DDL)


def main(argv: list[str] | None = None) -> int:
    """Command line: exactly one input path; any other argument count is refused."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != 1:
        print(
            "usage: python -m fieldbook.plans.enrolment_report <input_path>",
            file=sys.stderr,
        )
        return 2
    spark = SparkSession.builder.appName("enrolment-report").getOrCreate()
    run_enrolment_report(spark, args[0], os.getcwd())
    return 0


if __name__ == "__main__":
    sys.exit(main())
