"""Session settings and storage locations.

Every job writes below one output root so that a data team can point the
library at shared storage. The root is resolved from the session:

1. ``starline.output.dir`` if the user set it;
2. otherwise ``<spark.checkpoint.dir>/starline`` - the shared folder the
   cluster names for lineage cuts;
3. otherwise the session's SQL warehouse directory.

Checkpoints (used to freeze sampled range bounds and to cut lineage before
overwriting a table that a plan still reads) go to ``spark.checkpoint.dir``.
A session that has none gets a folder under the output root.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "starline.output.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all times here are UTC wall time."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def output_root(spark: SparkSession) -> str:
    root = _conf(spark, OUTPUT_DIR_KEY)
    if root:
        return root.rstrip("/")
    chk = _conf(spark, "spark.checkpoint.dir")
    if chk:
        return chk.rstrip("/") + "/starline"
    return _conf(spark, "spark.sql.warehouse.dir").rstrip("/") + "/starline"


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Folder for one job's tables.

    ``source`` (the input location) is folded into the folder name so that
    runs over different inputs never read each other's stored tables; reruns
    over the same input land in the same place, which is what the append and
    replace semantics of the loads are about.
    """
    path = f"{output_root(spark)}/{job}"
    if source is not None:
        tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
        path = f"{path}/{tag}"
    return path


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    chk = _conf(spark, "spark.checkpoint.dir") or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(chk)
    return sc.getCheckpointDir()


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a plan must not be recomputed differently (sampled range
    bounds, ids from partition positions) or where a result is written over
    a table it was read from.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on local or mounted disks; None on any other file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None
