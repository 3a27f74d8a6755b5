"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from wardtally import settings
from wardtally.operators.frames import rebind_to_session
from wardtally.session import clone_session
from wardtally.sources.filesystem import Location

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ROOT_LOCK = threading.Lock()

Result = TypeVar("Result")


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a folder that goes when the session ends.
    """
    sc = spark.sparkContext
    with _ROOT_LOCK:
        current_checkpoint_dir = sc.getCheckpointDir()
        root = spark.conf.get(CHECKPOINT_DIR, None) or current_checkpoint_dir
        if not root:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise ValueError(
                    f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
                )
            root = _create_folder(spark, tempfile.gettempdir())
        if not current_checkpoint_dir:
            sc.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the shared root that is deleted when the application ends."""
    return _create_folder(spark, shared_root(spark))


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a :func:`scratch_folder` and delete it when the block exits, even on error."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        Location(spark, folder).remove_temporary_folder()


def _create_folder(spark: SparkSession, parent: str) -> str:
    folder = Location(spark, f"{parent}/wardtally-{uuid.uuid4().hex}")
    folder.make_temporary_folder()
    return folder.path


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    shared_root(frame.sparkSession)
    return frame.checkpoint()


def stage(
    frame: DataFrame, folder: str | None = None, flags: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame as Parquet to ``folder`` or a new :func:`scratch_folder` and read it back.

    Unlike a checkpoint, staged data is always deleted when the application ends and has accurate
    size statistics. Iterative self-joins need these: a checkpoint keeps its plan's size estimate,
    and each self-join would square it until query planning takes longer than execution.

    ``flags`` optionally names a few boolean columns to partition by, so that filters on them
    benefit from partition pruning. These columns come last in the returned DataFrame.
    """
    spark = frame.sparkSession
    path = f"{folder or scratch_folder(spark)}/rows-{uuid.uuid4().hex}"
    writer = _partitioned_writer(frame, flags) if flags else frame.write
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def _partitioned_writer(frame: DataFrame, flags: Sequence[str]) -> DataFrameWriter:
    """Return a writer whose tasks keep one file open per flag combination to avoid a sort.

    The row group buffer normally used by a single file is split across the open files.
    """
    spark = frame.sparkSession
    max_open_files = 2 ** len(flags)
    # Spark falls back to sorting as soon as the limit is reached, not when it is exceeded.
    writer_conf = {"spark.sql.maxConcurrentOutputFileWriters": str(max_open_files + 1)}
    writer = rebind_to_session(
        clone_session(spark, writer_conf), frame
    ).write.partitionBy(*flags)
    return writer.option(
        settings.ROW_GROUP_BYTES, settings.row_group_bytes(spark) // max_open_files
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
