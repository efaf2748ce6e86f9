"""Session helpers: building a session and locating the shared storage folder.

Jobs that store intermediate or final tables put them under the folder named by
``spark.checkpoint.dir`` (the cluster's shared, fault-tolerant storage).  Only a
session without that setting, such as a local test session, gets a private
folder created here.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "firescope",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.  The
    driver memory applies when this call starts the JVM (local runs)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared storage folder, from ``spark.checkpoint.dir``.

    When the session has none (local runs and tests), a fresh private folder is
    created and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="firescope-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def input_key(*paths: str) -> str:
    """Short stable key for a set of input locations, so stored tables of
    different inputs never overwrite each other."""
    digest = hashlib.sha1("|".join(os.path.abspath(p) for p in paths).encode())
    return digest.hexdigest()[:12]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def folder_state(spark: SparkSession, folder: str) -> str:
    """Names, sizes and times of all files under ``folder``, as a short key that
    changes with them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    state = []
    while files.hasNext():
        file = files.next()
        state.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(state)).encode()).hexdigest()[:12]


def table_path(spark: SparkSession, name: str, *inputs: str) -> str:
    """Location of a stored table ``name`` computed from ``inputs`` by this
    application.  The application id is part of the path, so replacing a
    stored table only ever touches folders this run created."""
    app = spark.sparkContext.applicationId
    return f"{shared_root(spark).rstrip('/')}/tables/{app}/{name}/{input_key(*inputs)}"


def store(df: DataFrame, spark: SparkSession, name: str, *inputs: str,
          partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table (replacing an earlier write of the same
    stage in this run) and return it read back.  Reading back cuts the lineage, so later stages restart from the
    stored files rather than recomputing after an executor loss."""
    path = table_path(spark, name, *inputs)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    out = spark.read.parquet(path)
    return out.select(*df.columns)


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder (cutting its lineage) while
    computing it only once: it is cached for the checkpoint write, then
    released."""
    shared_root(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out
