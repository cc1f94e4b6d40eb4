"""Spark-native batch and streaming jobs for delimited daily-reading and enrolment data.

The package curates long-format daily weather readings into one typed row per
station and day, and reports on identity-card enrolments: distinct counts,
regional totals, tie-aware rankings, gender comparisons and acceptance figures.
Everything is expressed with the DataFrame API so Catalyst plans the work and
Spark partitions and shuffles it.
"""

__version__ = "0.1.0"
