"""Helpers for checkpointing intermediate results to shared storage and running steps concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from tillbook.folders import COMPRESSION, literally, get_fs_and_path, qualify_path

_checkpoint_paths: list[str] = []
_checkpoint_path_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillbook-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique, unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillbook-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a fully qualified `new_checkpoint_path` for tasks' scratch files. It is cleaned up like a checkpoint."""
    _checkpoint_paths.append(folder := qualify_path(spark, new_checkpoint_path(spark)))
    return folder


def checkpoint(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Eagerly materialize `rows` as a Parquet table in the checkpoint directory, where it survives executor loss.

    Unlike `DataFrame.checkpoint`, a Parquet table allows column pruning in later steps and gives the
    optimizer its actual size instead of an estimate inflated by every upstream join.
    """
    spark = rows.sparkSession
    folder = new_checkpoint_path(spark)
    rows.write.parquet(folder, partitionBy=list(partition_by), compression=COMPRESSION)
    _checkpoint_paths.append(folder)
    checkpointed_df = spark.read.schema(rows.schema).parquet(literally(folder))
    _checkpoint_path_by_df[checkpointed_df] = folder
    return checkpointed_df


def checkpoint_with_counts(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint `rows` and return the result with a row count per condition, collected during the write."""
    observation = Observation()
    counts = (
        count_if(condition).alias(str(index))
        for index, condition in enumerate(conditions)
    )
    checkpointed_df = checkpoint(rows.observe(observation, *counts))
    return checkpointed_df, *(
        observation.get[str(index)] for index in range(len(conditions))
    )


def delete_checkpoints(*checkpointed_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `checkpoint`. They must not be read afterwards."""
    for df in checkpointed_dfs:
        fs, path = get_fs_and_path(df.sparkSession, _checkpoint_path_by_df.pop(df))
        fs.delete(path, True)


@contextmanager
def discarding_checkpoints(
    spark: SparkSession, keep_last: bool = False
) -> Iterator[None]:
    """On exit, delete the checkpoints that this process wrote during the block.

    DataFrames built in the block may depend on them, so consume or save those before exiting, or checkpoint
    the result last and pass `keep_last=True`.
    """
    initial_count = len(_checkpoint_paths)
    try:
        yield
    finally:
        while len(_checkpoint_paths) > initial_count + keep_last:
            fs, path = get_fs_and_path(spark, _checkpoint_paths.pop(initial_count))
            fs.delete(path, True)


def run_concurrently(spark: SparkSession, *steps: Callable) -> list:
    """Run independent steps concurrently so that one step's straggler tasks do not leave the cluster idle.

    Returns the results in input order. If a step fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
