"""Scratch folders come from the session's checkpoint setting."""

from __future__ import annotations

from fieldbook.session import fresh_folder, shared_root


def test_fresh_folders_live_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = fresh_folder(spark, "job"), fresh_folder(spark, "job")
    assert first.startswith(root + "/fieldbook/job-") and first != second
