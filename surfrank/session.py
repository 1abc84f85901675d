"""Session helpers: checkpoint and work folders taken from the Spark session."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder of the session, setting it from the config.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``; it is
    never invented there. Only a local-mode session without that setting gets a fresh
    folder of its own under the system temporary directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage"
            )
        configured = tempfile.mkdtemp(prefix="surfrank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for a job's written tables, beside the session's checkpoints."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/surfrank-work/{job}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so that a local folder can be listed from Python."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, used to hash-partition edges and ranks alike."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def materialize(df, job: str):
    """Write ``df`` as Parquet under a fresh work folder and return it read back.

    Used where a plan reads one intermediate result in several branches and every branch
    must see the same rows (for example a range partitioning whose sampled bounds could
    otherwise differ between two evaluations).
    """
    path = f"{work_dir(df.sparkSession, job)}/data"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Workspace:
    """Intermediate tables of one job, kept in a fresh folder beside the session's checkpoints.

    Saving a table and reading it back cuts the lineage, so a lost executor costs one step,
    and gives the planner exact sizes. ``drop`` deletes tables that this object wrote, once
    nothing reads them any more.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = work_dir(spark, job)
        self._tables: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under a name not used before in this workspace and read it back."""
        path = f"{self.path}/{name}"
        df.write.parquet(path)
        self._tables[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        for name in names:
            delete_path(self.spark, self._tables.pop(name))


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the caller wrote in this run, on any Hadoop file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
