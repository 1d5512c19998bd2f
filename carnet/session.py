"""Session helpers: a local session for development and the shared scratch folder.

Jobs that must write intermediate or output tables write under the folder the
cluster names in ``spark.checkpoint.dir``; it is read from the running session.
Only a local session (tests, a laptop) without that setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import atexit
import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "carnet", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new temporary one only on
    a local master where none is configured."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="carnet-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root, removed by ``release_scratch``."""
    path = f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
    if not _scratch:
        atexit.register(release_scratch, spark)
    _scratch.append(path)
    return path


_scratch: list[str] = []


def release_scratch(spark: SparkSession) -> None:
    """Removes the scratch folders of this process. Call it once no result that reads them is still to be
    run; at the latest it runs when the process ends."""
    context = spark.sparkContext
    while _scratch and context._jsc is not None:
        path = context._jvm.org.apache.hadoop.fs.Path(_scratch.pop())
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def output_dir(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """Where a job keeps its outputs for one folder of raw tables: the same at every run, so that they are replaced.

    The root is the setting ``spark.carnet.output.dir``, by default ``carnet`` in the warehouse folder.
    """
    root = spark.conf.get("spark.carnet.output.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/carnet"
    return f"{root}/{hashlib.sha256(source_dir.encode()).hexdigest()[:12]}/{purpose}"
