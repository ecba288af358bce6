"""Session helpers: the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
#: Written tables of each open ``passing_tables`` block, the innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    In local mode, when the setting is absent, a fresh folder is created for this session
    and registered; on a cluster the setting must be given, since executors need a folder
    they all share.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    current = sc._jsc.sc().getCheckpointDir()
    if not root and current.isDefined():
        root = current.get()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tessera-checkpoints-")
    if current.isEmpty():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Removes the tables that ``cut_lineage`` writes in this block when the block ends.

    Frames that are still read afterwards must not depend on them; ``keep`` spares a table.
    """
    made: list[str] = []
    token = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(token)
        for name in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def cut_lineage(df: DataFrame, keep: bool = False) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    One job computes the frame once (a plain ``checkpoint()`` of an unpersisted frame
    computes it twice); the returned frame's plan starts at the written files, which
    survive the loss of any executor. With ``keep``, the table outlives the innermost
    ``passing_tables`` block and belongs to the one around it, if any.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "materialised")
    blocks = _passing.get()[:-1] if keep else _passing.get()
    if blocks:
        blocks[-1].append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)
