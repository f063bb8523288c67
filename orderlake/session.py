"""Session settings and shared storage locations.

The caller owns the session. ``build_session`` is a convenience for scripts
and tests; library code only reads settings from the session it is given.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime coalescing,
# skew-join splitting, broadcast conversion from measured sizes) and UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "orderlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must cut lineage or stage intermediate tables write below it. It is read
    from the session. Only a session whose tasks all run in one process (a ``local``
    master) may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        root = context.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(or call spark.sparkContext.setCheckpointDir)")
    return root.rstrip("/")


def fresh_workspace(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/orderlake/{name}-{uuid.uuid4().hex[:12]}"


#: Codec of the tables that jobs keep for themselves: a third smaller than Spark's default, and as fast to write.
COMPACT = {"compression": "zstd"}


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from stored files: nothing is computed twice, and a lost
    executor costs only its running tasks.
    """
    path = fresh_workspace(df.sparkSession, name)
    df.write.options(**COMPACT).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(base_dir: str, table: str) -> str:
    """Path of a landed Parquet table inside a base folder."""
    return f"{base_dir.rstrip('/')}/{table}.parquet"
