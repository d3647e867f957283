"""Intermediate tables in the shared folder, and joins that check sizes first.

A job with several dependent steps writes its intermediate results as Parquet
under the folder named by ``spark.checkpoint.dir`` and reads them back. A lost
executor then costs only the tasks it was running, and later steps read only the
columns they need.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgerlens.session import ensure_checkpoint_dir

SLICE_ROWS = 256
# A join side is sent to every executor only when its measured size is below this.
BROADCAST_BYTES = 32 * 1024 * 1024


class Workspace:
    """A fresh folder for one run's intermediate tables; removed when the process ends."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._tables: list[DataFrame] = []
        atexit.register(self._remove, self.folder)

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` once and return it as read from the written files."""
        path = f"{self.folder}/{len(self._tables) + 1:03d}"
        df.write.parquet(path)
        self._tables.append(self.spark.read.schema(df.schema).parquet(path))
        return self._tables[-1]

    def release(self, *tables: DataFrame) -> None:
        """Delete written tables that nothing will read again."""
        for i, known in enumerate(self._tables, start=1):
            if any(known is t for t in tables):
                self._remove(f"{self.folder}/{i:03d}")

    def close(self) -> None:
        """Delete all tables of this workspace; what comes of them must be written elsewhere by now."""
        atexit.unregister(self._remove)
        self._remove(self.folder)

    def _remove(self, folder: str) -> None:
        try:
            path = self._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self._conf).delete(path, True)
        except Exception:  # the JVM may be gone already
            return


def arrow_function(function: Callable[..., pa.Array], returns: str | DataType) -> Callable[..., Column]:
    """A column function that runs ``function`` on a few hundred rows at a time.

    Arrow hands over thousands of texts at once. Only one slice of them exists as Python
    objects at any moment, which keeps the memory of the Python workers small.
    """
    def run(*columns: pa.Array) -> pa.Array:
        starts = range(0, max(1, len(columns[0])), SLICE_ROWS)
        parts = [function(*[c.slice(at, SLICE_ROWS) for c in columns]) for at in starts]
        return pa.concat_arrays(parts)

    return F.arrow_udf(run, returns)


def sorted_distinct(x: np.ndarray) -> np.ndarray:
    """The distinct numbers of ``x`` in ascending order; sorting beats the hash table of ``np.unique``."""
    x = np.sort(x)
    return x[np.concatenate([[True], x[1:] != x[:-1]])] if len(x) else x


def small_side(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a written table for broadcast when its counted rows fit the bound.

    Larger tables are returned unmarked, and Spark shuffles both sides.
    """
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def fresh_name(df: DataFrame, wish: str) -> str:
    """A column name that ``df`` does not have yet, whatever the letter case."""
    taken = {c.lower() for c in df.columns}
    name = wish
    while name.lower() in taken:
        name = f"_{name}"
    return name
