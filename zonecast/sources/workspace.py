"""Working storage that outlives any executor: the shared folder in ``spark.checkpoint.dir``."""

import atexit
import io
import math
import shutil
import tempfile
import threading
import uuid
import zipfile
from importlib import resources

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.files import HadoopFiles

MAX_BROADCAST_BYTES = 32 * 2**20

_TASKS_PER_CORE = 4
_ROWS_PER_TASK = 2**18
_ARCHIVE_NAME = "zonecast-modules.zip"
_SHIP_PACKAGE_LOCK = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, setting it as the checkpoint directory if none is set.

    Only local mode falls back to a temporary folder, since no other machine needs access. That
    folder is deleted on exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="zonecast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return f"{get_shared_folder(spark)}/zonecast/{prefix}-{uuid.uuid4().hex}"


def materialize(table: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder to avoid recomputation and truncate its lineage."""
    get_shared_folder(table.sparkSession)
    return table.checkpoint()


def estimate_size_bytes(table: DataFrame) -> int:
    """Return a DataFrame's size serialized as JSON, a conservative estimate of its broadcast size."""
    return table.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]


def broadcast_if_small(
    table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the smaller side of a join and add a broadcast hint if it fits within ``max_bytes``.

    Spark cannot estimate the size of an aggregate, so it would shuffle the large side before
    finding out. A table over the limit gets a sort-merge join, whose skewed partitions Spark can split.
    """
    checkpointed = materialize(table)
    return (
        F.broadcast(checkpointed)
        if estimate_size_bytes(checkpointed) <= max_bytes
        else checkpointed.hint("merge")
    )


def spread(table: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Repartition a DataFrame by ``keys`` before a step that fans out rows or is compute-heavy.

    By default, Spark coalesces partitions based on their size before that step, leaving too few tasks.
    Pass the expected output row count as ``rows`` to scale the partition count and keep tasks small.
    """
    return table.repartition(compute_num_partitions(table.sparkSession, rows), *keys)


def compute_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return the smallest multiple of the shuffle partition count that fits ``rows`` at ``_ROWS_PER_TASK`` each."""
    base_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    multiplier = max(math.ceil(rows / (base_partitions * _ROWS_PER_TASK)), 1)
    return multiplier * base_partitions


def distribute_groups_round_robin(
    table: DataFrame, group_id_col: str, num_groups: int
) -> GroupedData:
    """Assign groups to partitions round-robin by group ID. Hash partitioning would distribute them unevenly."""
    num_partitions = min(
        num_groups, _TASKS_PER_CORE * table.sparkSession.sparkContext.defaultParallelism
    )
    return table.repartitionById(max(num_partitions, 1), group_id_col).groupBy(
        group_id_col
    )


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` if it has so few partitions that most cores would be idle.

    Compressed text costs far more to parse than its size suggests. Larger scans are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if 2 * df.rdd.getNumPartitions() < num_cores
        else df
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors where it is not installed."""
    sc = spark.sparkContext
    with _SHIP_PACKAGE_LOCK:
        if not any(path.endswith(_ARCHIVE_NAME) for path in sc.listFiles):
            path = f"{new_scratch_path(spark, 'package')}/{_ARCHIVE_NAME}"
            fs = HadoopFiles(spark, path)
            fs.create(path, _zip_modules())
            sc.addPyFile(fs.uri(path))


def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [("zonecast", resources.files("zonecast"))]
        while pending:
            name, entry = pending.pop()
            if entry.is_dir():
                pending.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()
