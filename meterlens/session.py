"""Session settings the jobs rely on.

The library never picks a master: a submitted job gets its cluster from
``spark-submit``.  ``build_session`` only exists for command-line runs and
tests; ``prepare`` pins what the data contract needs on any session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs need on every session: wall-clock times of the data
# contract are read as UTC, and adaptive execution re-plans joins from
# measured sizes (broadcast or shuffle) and splits skewed partitions.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, which the parsers and calendar
    parts assume."""
    for k, v in REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def build_session(app_name: str = "meterlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the required and recommended settings.  ``master`` is
    only set when given, so ``spark-submit`` keeps control of the cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return prepare(builder.getOrCreate())


_LOCAL_CHECKPOINTS: dict = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Stateful jobs keep their checkpoints and tables under it, so a lost
    executor or a restarted job finds them again.  Only a local session
    without the setting gets a fresh private folder, as tests need.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if path:
        return path
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    key = sc.applicationId
    if key not in _LOCAL_CHECKPOINTS:
        _LOCAL_CHECKPOINTS[key] = tempfile.mkdtemp(prefix="meterlens-checkpoints-")
        sc.setCheckpointDir(_LOCAL_CHECKPOINTS[key])
    return _LOCAL_CHECKPOINTS[key]


def fresh_state_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a stateful job."""
    return os.path.join(checkpoint_dir(spark), name, uuid.uuid4().hex)


def state_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), *parts)


def materialize(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept as Parquet under the shared
    checkpoint folder.

    Compared with a checkpoint this is several times smaller, later passes
    read only the columns they need, and joins know the table's real size.
    """
    path = fresh_state_path(df.sparkSession, "materialized")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
