"""Session settings and the shared output folder for jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: run stamps and hour keys are UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir`` or the context's.

    Jobs write intermediate and output tables under it. Only a local-mode session
    without one gets a fresh folder of its own; a cluster session without it is an
    error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="smogcell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store its scheme names."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/smogcell/{name}-{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return os.path.join(folder, f"{name}.parquet") if "://" not in folder else f"{folder.rstrip('/')}/{name}.parquet"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """The fixed output folder of ``job`` over input ``source`` under the shared root.

    Jobs that replace their outputs in full reuse it, so a re-run overwrites the
    previous result instead of adding another copy.
    """
    import hashlib

    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/smogcell/{job}/{digest}"


def cut_lineage(df):
    """Reliably checkpoint ``df`` into the shared folder and read it back from there.

    The eager checkpoint runs the plan once and writes its rows as files; the
    result's lineage starts at those files, so later jobs neither recompute the
    plan nor depend on any executor that has since been lost.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_once(df, name: str):
    """Write ``df`` to a fresh folder under the shared root and read it back.

    For inputs that a job reads several times, such as whole feeds: they are computed once,
    and as Parquet they take far less room than a checkpoint.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
