"""Where jobs write their tables.

Jobs write their outputs (prepared feature tables, fitted statistics, quarantine tables,
stream checkpoints) below the shared folder that the cluster names in ``spark.checkpoint.dir``.
The setting is read from the session; the library never invents a machine-local folder.

Batch jobs write each run to a new folder, so nothing earlier is ever overwritten or deleted.
Streams use a stable folder per source, so a rerun resumes where the last
run stopped.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = root.get() if root.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster "
            "(for example spark.conf.set('spark.checkpoint.dir', 'hdfs:///tmp/featurewright'))"
        )
    return root.rstrip("/")


def source_tag(*parts: str) -> str:
    """A short stable tag for a set of input paths, so one source maps to one folder."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:12]


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, never reused folder for one run of a batch job."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/featurewright/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stable_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder an incremental job keeps for the given sources across runs."""
    return f"{checkpoint_root(spark)}/featurewright/state/{job}/{source_tag(*sources)}"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh folder and return the table read back, which cuts the lineage."""
    df.write.mode("errorifexists").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that Spark has finished writing."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks)
    return sorted(s.getPath().getParent().getName() for s in found or [])
