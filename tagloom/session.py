"""Spark session settings used by the jobs.

Everything here is ordinary Spark configuration.  The jobs themselves do not
depend on the session time zone: all calendar logic works on epoch
milliseconds with an explicit UTC offset (see ``functions.calendar``).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins with the
# sizes seen at run time, coalesces small shuffle partitions and splits skewed
# ones; broadcast joins stay behind Spark's size threshold.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tagloom",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def cluster_conf(total_cores: int, input_bytes: int) -> dict[str, str]:
    """Partition sizing for a cluster run.

    Adaptive execution only merges small shuffle partitions (and splits
    skewed ones), so the initial count must be large enough that a partition
    of the biggest shuffle fits a task: about 128 MiB per partition of input,
    and at least three waves of the cluster's cores.  Scans split files at
    256 MiB.
    """
    target = 128 * 1024 * 1024
    partitions = max(3 * total_cores, -(-input_bytes // target))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.files.maxPartitionBytes": str(2 * target),
        "spark.default.parallelism": str(3 * total_cores),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints and lineage cuts go below this folder, which on a
    cluster must be shared storage visible to every executor.  A session that
    runs in one process may leave it unset and gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root and context.master.startswith("local") and "cluster" not in context.master:
            root = tempfile.mkdtemp(prefix="checkpoints-")
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        context.setCheckpointDir(root)
    return context.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` below the checkpoint folder and go on from the files, which
    outlive the executors that wrote them."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
