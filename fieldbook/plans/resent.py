"""Find delivered files that repeat an earlier file under another name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resent_files(lines: DataFrame, resent_from: float = 0.5) -> DataFrame:
    """Per file that shares lines with an earlier one, the file it repeats most and by how much.

    Files are ordered by their smallest ``line_id``. A file's lines are its distinct
    non-empty texts. ``resent`` is true from a share of ``resent_from`` on.

    Texts that stand in the same files are counted first, and only then are files
    paired. A file sent twice is thus one pair, not one for each of its lines, and a
    text that many files hold costs as much as those files, not as its lines.
    """
    firsts = lines.groupBy("file_name").agg(F.min("line_id").alias("first"))
    texts = lines.where("line != ''").select("line", "file_name").distinct()
    own = texts.groupBy("file_name").agg(F.count("*").alias("own_lines"))
    ordered = texts.join(firsts, "file_name").groupBy("line").agg(F.sort_array(F.collect_list(F.struct("first", "file_name"))).alias("files"))
    sets = ordered.where(F.size("files") > 1).groupBy("files").agg(F.count("*").alias("n"))
    later = sets.select("files", "n", F.posexplode("files").alias("at", "file")).where("at > 0")
    pairs = later.select("file.file_name", "n", F.explode(F.expr("slice(files, 1, at)")).alias("earlier"))
    shared = pairs.groupBy("file_name", "earlier").agg(F.sum("n").alias("shared_lines"))
    best = Window.partitionBy("file_name").orderBy(F.desc("shared_lines"), "earlier")
    first = shared.withColumn("place", F.row_number().over(best)).where("place = 1")
    share = F.col("shared_lines") / F.col("own_lines")
    return first.join(own, "file_name").select(
        "file_name", F.col("earlier.file_name").alias("repeats_file"), "shared_lines", share.alias("share"), (share >= resent_from).alias("resent")
    )
