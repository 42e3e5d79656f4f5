"""Where jobs put what they write: the cluster's shared checkpoint folder.

Jobs never use a machine-local temporary folder. Outputs, lineage cuts and
streaming checkpoints go under ``spark.checkpoint.dir`` as the session names
it. Only when a session has none does the job pick a folder under the
warehouse directory, which is shared storage on a cluster.
"""

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_cobuy_work"
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job``; nothing is created yet."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-supported file system."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right under ``path``; none if it does not exist."""
    fs, p = _hadoop_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []
