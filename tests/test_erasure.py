"""Erasing authors: what stays, and that nothing is left to erase."""

from __future__ import annotations

import pytest
from postlytics.plans.batch_jobs import erase_authors_job
from postlytics.streaming.commit import BatchLog

TABLES = ("post_store", "post_store_prev", "post_changes", "post_messages", "csv_posts")


def test_earlier_versions_are_not_left_beside_the_new_one(spark, odd_dir, tmp_path):
    BatchLog(spark, str(tmp_path)).write(0, {"post_store": spark.range(1)})
    with pytest.raises(ValueError, match="earlier versions"):
        erase_authors_job(spark, odd_dir, out_dir=str(tmp_path))
