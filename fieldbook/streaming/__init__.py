"""Structured Streaming jobs over arriving files of delivered lines.

The jobs read a folder where files of delivered lines land (Parquet with
``line_id``, ``file_name``, ``line_no`` and ``line``; the curation also takes the
delivered text files) and keep their progress in a checkpoint folder. A micro-batch
is written into a folder named after its epoch with overwrite, or by a file sink
with a log of its own, so a batch replayed after a failure replaces its own output:
a restart neither skips nor repeats a line.
"""

LINES_DDL = "line_id bigint, file_name string, line_no bigint, line string"
