"""Utilities for running Python inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2**20


def iter_batch_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of at most `max_bytes`, excluding each slice's first text."""
    return runs(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices with a total size of at most `limit`, excluding each slice's first item."""
    starts = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // limit, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def sanitize_utf8(texts: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, so that Python can decode the text."""
    return make_valid_utf8(coalesce(texts, lit("")))


def map_texts(
    texts: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to small Arrow arrays of complete texts, after cleaning them with `sanitize_utf8`."""

    def map_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                yield func(batch[batch_slice])

    # Mark the UDF as nondeterministic so the optimiser does not duplicate the call in every filter on its result.
    return arrow_udf(map_slices, return_type).asNondeterministic()(sanitize_utf8(texts))


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by `starts` and `sizes` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self):
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
