"""The shared folder comes from the session's checkpoint setting."""

from __future__ import annotations

from audience_lake.session import run_folder, shared_folder


def test_shared_folder_is_the_configured_checkpoint_dir(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_folder(spark) == configured.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/") + "/job/")
