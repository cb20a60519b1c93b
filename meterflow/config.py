"""Session settings and shared work folders.

Every job here that writes intermediate or final data (lake objects, managed
tables, streaming checkpoints, embedded databases) writes below the folder the
cluster names in ``spark.checkpoint.dir``. That folder is shared by all
executors and survives the loss of any one of them, unlike a machine-local
temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on. Timestamps in the trip data carry no zone;
# keeping the session in UTC makes every zoned helper agree with them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to a running session and return it."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine that names none gets a temporary folder, which all
    its tasks can read. On a cluster that would lose data, so it raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="meterflow-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root.

    Each call gets its own folder so that concurrent runs never share files.
    """
    safe = re.sub(r"[^A-Za-z0-9_.-]", "_", job)
    return f"{shared_root(spark)}/meterflow/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, prefix: str, location: str) -> str:
    """Create a catalog database stored at ``location`` and return its name.

    Managed tables of the database then live in the shared folder rather than
    in the session's default warehouse.
    """
    name = f"{re.sub(r'[^a-z0-9_]', '_', prefix.lower())}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{location}'")
    return name
