"""Session settings and small execution helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    All dates, hours and weekdays are UTC, so the session zone is UTC; the
    expressions in ``airstar.functions`` are also written to be zone-free.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode
    session without it gets a fresh private folder, so tests and single-node
    runs work unconfigured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    root = tempfile.mkdtemp(prefix="airstar-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/airstar-{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


class Scratch:
    """Intermediate tables of one run, removed when the run is done.

    Only folders this object created are ever removed: each is a fresh,
    uniquely named folder under the checkpoint root.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self.spark = spark
        self.label = label
        self._paths: list[str] = []

    def put(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as Parquet in a new folder of this run and read it back.

        Cuts the lineage (a lost executor recomputes from these files) and, unlike an
        RDD checkpoint, keeps column pruning and filter pushdown for later reads.
        """
        path = work_dir(self.spark, f"{self.label}-{label}")
        df.write.mode("overwrite").parquet(path)
        self._paths.append(path)
        return self.spark.read.parquet(path)

    def release(self) -> None:
        """Remove every folder this run created."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for path in self._paths:
            p = jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(conf).delete(p, True)
        self._paths.clear()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc) -> None:
        self.release()


def run_together(*actions):
    """Run independent Spark actions (writes to different tables) as concurrent jobs.

    Each action is a no-argument callable; the scheduler interleaves their
    tasks, so small jobs do not wait on one another. Errors are re-raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
