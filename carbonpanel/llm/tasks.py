"""Helpers for NumPy code that runs inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh64_intdigest

ROW_BATCH_SIZE = 256
SEED = 42


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap a per-row function as an Arrow UDF, for work that is vectorized within each row.

    Rows are converted to Python objects only `ROW_BATCH_SIZE` at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array([func(*row) for row in rows], arrow_type)
            for rows in iter_row_chunks(*columns)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(apply, spark_type)


def iter_row_chunks(*columns: pa.Array) -> Iterator[list[tuple]]:
    """Yield the rows of an Arrow batch as lists of up to `ROW_BATCH_SIZE` tuples."""
    for offset in range(0, len(columns[0]), ROW_BATCH_SIZE):
        yield list(
            zip(
                *(
                    column.slice(offset, ROW_BATCH_SIZE).to_pylist()
                    for column in columns
                )
            )
        )


class Words:
    """The words of a UTF-8 text, joined by single spaces so that any word span is one slice."""

    def __init__(self, text: bytes | None):
        self.joined = b" ".join((text or b"").split())
        space_offsets = np.flatnonzero(np.frombuffer(self.joined, np.uint8) == ord(" "))
        self.count = len(space_offsets) + 1 if self.joined else 0
        self._starts = np.concatenate(([0], space_offsets + 1, [len(self.joined) + 1]))

    def hashes(
        self, starts: np.ndarray, stops: np.ndarray, seed: int = SEED
    ) -> np.ndarray:
        """Return the XXH64 hash of each [start, stop) word span as a signed 64-bit integer."""
        joined = self.joined
        slices = zip(self._starts[starts].tolist(), (self._starts[stops] - 1).tolist())
        digests = [xxh64_intdigest(joined[start:end], seed) for start, end in slices]
        return np.array(digests, np.uint64).view(np.int64)
