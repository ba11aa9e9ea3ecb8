"""Spark session helpers for checkpointing, lookup tables, concurrent jobs and error classification."""

import re
import tempfile
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.errors import ArithmeticException, PythonException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, creating one under `spark.checkpoint.dir` if none is set.

    The setting is optional only in local mode; on a cluster, a temporary directory on one node would not
    be accessible to the others.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="haulcast-"))
    return sc.getCheckpointDir()


def create_lookup_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose size depends on the schema, calendar or settings, never on data volume.

    Going through Arrow embeds the rows in the query plan with accurate size statistics. A plain list would
    become a Python RDD of unknown size, and every query on it would start Python workers.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession, funcs: Iterable[Callable], max_workers: int = 8
) -> list:
    """Run independent chains of Spark jobs in a thread pool and return their results in order.

    Each function inherits the caller's job group and scheduler pool. Each is wrapped separately, because
    functions that share a wrapper also share, and overwrite, each other's job properties.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def is_data_error(error: Exception) -> bool:
    """Return whether `error` is a numerical failure, which would recur on retry and affects only one response.

    Any other error, such as a lost executor or running out of memory, is unrelated to the model and must fail the job.
    """
    if isinstance(error, PythonException):
        return (
            re.search(
                r"^[\w.]*(Arithmetic|Overflow|FloatingPoint|LinAlg)Error: ",
                str(error),
                re.M,
            )
            is not None
        )
    return isinstance(
        error, (ArithmeticError, ArithmeticException, np.linalg.LinAlgError)
    )
