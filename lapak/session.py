"""Session and storage helpers.

Jobs that publish tables or cut lineage write under the shared folder named
by ``spark.checkpoint.dir``. Each write goes to a fresh version folder, so a
job never overwrites a table its own plan is still reading.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lapak",
                  checkpoint_dir: str | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs are written for (UTC, AQE, Arrow)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and published tables.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session without
    that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="lapak-")
        _LOCAL_ROOTS[sc.applicationId] = root
    root = root.rstrip("/")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root + "/checkpoints")
    return root


def new_version_dir(spark: SparkSession, table: str) -> str:
    """A folder no earlier run has used, for one version of ``table``.

    Names start with the creation time in nanoseconds, zero-padded, so
    they sort in the order the versions were made.
    """
    return f"{storage_root(spark)}/tables/{table}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete published version of ``table``, or None.

    Spark writes ``_SUCCESS`` last; folders without it are unfinished.
    """
    files = spark._jvm.org.apache.hadoop.fs
    marks = files.Path(f"{storage_root(spark)}/tables/{table}/v-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    complete = [status.getPath().getParent().toString() for status in found or ()]
    return spark.read.format(fmt).load(max(complete)) if complete else None


def publish(df: DataFrame, table: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return it read back.

    The read-back plan starts from the written files, which both cuts lineage
    and keeps costly Python stages from running again. Spark's committer
    writes ``_SUCCESS`` last, so a reader can tell a complete version.
    """
    spark = df.sparkSession
    path = new_version_dir(spark, table)
    df.write.mode("errorifexists").format(fmt).options(**options).save(path)
    return spark.read.format(fmt).options(**options).load(path)


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    storage_root(df.sparkSession)
    return df.checkpoint(eager=True)
