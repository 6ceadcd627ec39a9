"""Session settings the jobs rely on, and the shared work folder.

The jobs assume UTC session time (timestamps are read as TIMESTAMP_NTZ, so this only
matters for formatting), ANSI arithmetic (divisions use try_divide), and adaptive query
execution so that join strategy, partition coalescing and skew splitting are decided from
runtime sizes rather than guesses.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job expects; applied by build_session and checked by ensure_settings.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}
# Saved rows are removed once nothing refers to them; takes effect when the session starts.
START_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def build_session(master: str = "local[*]", app_name: str = "shopmetrics",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    On a cluster pass the master of the resource manager and leave shuffle_partitions to
    AQE (set spark.sql.shuffle.partitions high, e.g. 4-8x the total cores, and let
    coalescing shrink it). The Spark UI stays off: batch jobs do not need it.
    """
    builder = (SparkSession.builder.master(master).appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in (SESSION_CONF | START_CONF).items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_settings(spark)
    return spark


def submitted_session(app_name: str = "shopmetrics") -> SparkSession:
    """Session for a job started with spark-submit: master, resources and
    spark.checkpoint.dir come from the submit command; the job settings are applied on top."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    for key, value in (SESSION_CONF | START_CONF).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings on an existing session (idempotent)."""
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)


SHUFFLE_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
BYTES_PER_PARTITION = 2 << 20  # of table files, which hold rows several times smaller than tasks do
MOST_PARTITIONS = 4000  # beyond, the blocks that tasks exchange get too small
JOINED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SCANNED_BYTES = "spark.sql.files.maxPartitionBytes"


def fit_shuffles(spark: SparkSession, data_dir: str, tables: list[str]) -> None:
    """Let shuffles start with as many partitions as the size of the tables asks for.

    With a fixed number, a task's memory grows with the tables. Adaptive execution joins partitions that turn out small,
    up to 8 MB unless the session sets another size: 64 MB of shuffled keys, Spark's own size, take gigabytes once hashed.
    For the same reason a task reads at most 16 MB of files: it holds the rows, many times larger, until they are shuffled.
    The number is only raised, as frames over larger tables may still wait for their action."""
    for key, size in ((JOINED_BYTES, "8m"), (SCANNED_BYTES, "16m")):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, size)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return
    files = {f"{name}.parquet" for name in tables}
    size = sum(fs.getContentSummary(t.getPath()).getLength() for t in fs.listStatus(folder) if t.getPath().getName() in files)
    wanted = min(MOST_PARTITIONS, -(-size // BYTES_PER_PARTITION))
    if wanted > int(spark.conf.get(SHUFFLE_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(SHUFFLE_PARTITIONS, str(wanted))


# Work folders of local-mode sessions started without spark.checkpoint.dir, per application.
_LOCAL_WORK_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession, *parts: str) -> str:
    """Shared folder for tables, models and checkpoints written by the jobs.

    It is the cluster's spark.checkpoint.dir (a shared file system path on a cluster). Only a
    local-mode session without that setting gets a fresh folder of its own, which is then
    registered as its checkpoint directory; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_WORK_DIRS.get(sc.applicationId)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder; jobs write there")
        base = tempfile.mkdtemp(prefix="shopmetrics-")
        _LOCAL_WORK_DIRS[sc.applicationId] = base
    if not sc.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base.removeprefix("file:"), "checkpoints"))
    base = base.removeprefix("file:")
    return os.path.join(base, *parts) if parts else base


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Unlike a cache, the result belongs to this frame alone: a later query over the same path reads its tables
    anew. Shuffle files behind the rows go at once, the rows themselves when the frame is no longer referenced
    (spark.cleaner.referenceTracking.cleanCheckpoints)."""
    spark = df.sparkSession
    work_dir(spark)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        return df.select("*").checkpoint()  # a new plan, which takes the setting up
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def data_tag(spark: SparkSession, data_dir: str) -> str:
    """Short tag of a data folder's present contents: names, sizes and times of its tables. Saved results are
    looked up by it, so they are never taken for results of other or changed data."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tables = sorted((t.getPath().getName(), fs.getContentSummary(t.getPath()).getLength(), t.getModificationTime())
                    for t in fs.listStatus(folder))
    return hashlib.md5(repr((data_dir.rstrip("/"), tables)).encode()).hexdigest()[:12]


def new_run_id() -> str:
    """Sortable id of one run: UTC timestamp then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh ``run=<id>`` folder below the work folder. Jobs write new runs next to old ones
    and never overwrite or delete earlier output."""
    return work_dir(spark, *parts, f"run={new_run_id()}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def latest_run_dir(spark: SparkSession, *parts: str, marker: str) -> str | None:
    """The newest ``run=<id>`` folder below the work folder that contains ``marker`` (a file
    written last, so its presence means the run completed); None when there is none."""
    base = work_dir(spark, *parts)
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    runs = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("run="))
    for name in reversed(runs):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{base}/{name}/{marker}")):
            return f"{base}/{name}"
    return None
