"""Session settings the jobs rely on, and fresh output locations.

Outputs and lineage cuts go under the shared folder the cluster names in
``spark.checkpoint.dir``; a job never writes into a path it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    It is ``spark.checkpoint.dir`` when the session names one; otherwise a
    folder under the session's warehouse directory, which a cluster keeps on
    shared storage.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_kassa_checkpoints"
        sc.setCheckpointDir(configured)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, never-used location for one output of one run."""
    return f"{checkpoint_root(spark)}/kassa-out/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` into the checkpoint directory (reliable, survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Shared folder of results that later sessions find by name.

    It is ``spark.kassa.output.dir``; without it, the folder configured for checkpoints, or the warehouse.
    """
    root = spark.conf.get("spark.kassa.output.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/kassa-named"


def lasting_location(spark: SparkSession, job: str, source: str) -> str:
    """The folder where a job keeps its progress on one input, the same for every session that shares its storage."""
    return f"{output_root(spark)}/{job}/{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings for the actions run inside the block, then restore the previous values."""
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
