"""Session helpers: a tuned session builder and the shared work folder.

Jobs that write intermediate or landed tables (streams, extracts, checkpoints) need a
folder that every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never invented there. Only
a local-mode session without that setting gets a fresh temporary folder, which is
what tests and single-machine runs use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Local-mode fallback folders, one per running application.
_LOCAL_FOLDERS: dict[str, str] = {}


def build_session(app_name: str = "audience-lake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here assumes.

    UTC session time (all calendar logic is UTC), adaptive execution with partition
    coalescing and skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and landed tables.

    Taken from ``spark.checkpoint.dir`` (or, failing that, the checkpoint directory
    set on the Spark context). When neither is set and the session runs in local mode,
    a fresh temporary folder is created and registered as the checkpoint directory; on
    a cluster an unset value is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not base:
        base = _LOCAL_FOLDERS.get(sc.applicationId) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach")
    base = tempfile.mkdtemp(prefix="audience-lake-")
    _LOCAL_FOLDERS[sc.applicationId] = base
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
    return base


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/{job}/{uuid.uuid4().hex}"
