"""Publishing replaces what a stopped run left behind."""

from __future__ import annotations

import os

from demandlab.sources.sinks import CatalogTarget, publish


def test_leftover_table_folder_does_not_block_publishing(spark, scratch):
    folder = os.path.join(scratch, "target")
    # A run that was stopped before it registered the table leaves its files only.
    spark.range(3).write.parquet(os.path.join(folder, "plan"))
    target = CatalogTarget("restarted", folder)
    try:
        for n in (5, 4):
            assert publish(spark, {"plan": spark.range(n)}, target).first()["rows"] == n
    finally:
        spark.sql("DROP DATABASE IF EXISTS restarted CASCADE")
