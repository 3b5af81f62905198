"""Session construction and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Target size of one shuffle partition and one file split; large enough to keep task
# overhead small, small enough to sort and aggregate in executor memory without spilling much.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Shuffle partitions for a job reading ``input_bytes``: about one per ``target_bytes``.

    This is the starting number; adaptive execution coalesces partitions
    that turn out small and splits skewed join partitions.
    """
    return max(1, -(-input_bytes // target_bytes))


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(target).getLength()


def build_session(
    master: str | None = "local[*]",
    app_name: str = "tessera",
    shuffle_partitions: int | None = None,
    rocksdb_state: bool = False,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with adaptive execution and UTC time.

    On a cluster leave ``master`` to spark-submit (pass ``None``) and size
    ``shuffle_partitions`` with :func:`shuffle_partitions_for`.  Adaptive
    execution then coalesces small partitions towards
    ``TARGET_PARTITION_BYTES`` and splits skewed join partitions at runtime.
    ``rocksdb_state`` keeps streaming state (deduplication sets, per-key
    totals) in RocksDB, off the JVM heap, which large streams need.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs cut lineage and stage intermediate tables there, because it is the
    location every executor can reach.  Only a local-mode session without the
    setting gets a private temporary folder; a cluster session without it is
    an error rather than a silent fall-back to a machine-local path.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/tessera/{label}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the checkpoint root and read back.

    For loops: unlike a checkpoint, the new plan keeps nothing of what Spark inferred about the old
    one, which would grow with every turn, and it knows its size, so that a small table is broadcast.
    """
    path = scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
