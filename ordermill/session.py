"""Where jobs keep what they write.

Stored layers and lineage cuts live under the shared folder the cluster names in
``spark.checkpoint.dir``; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session on a cluster must name one. A local session that names none uses a
    folder under its SQL warehouse, since all of its tasks share this machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local") or context.master.startswith("local-cluster"):
                raise RuntimeError("spark.checkpoint.dir is not set: jobs store tables and cut lineage under it, "
                                   "so point it at a folder that every executor can reach")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ordermill_checkpoints"
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that later
    steps neither repeat its work nor depend on the executors that did it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of steps that are done and no longer referred to.

    It does so only after the JVM has collected their objects, which may otherwise be long after the next steps have filled the disk.
    """
    spark.sparkContext._jvm.System.gc()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ordermill/{label}-{uuid.uuid4().hex[:12]}"
