"""Vectorized text processing over size-bounded Arrow chunks. A text never spans two chunks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseloom.session import ship_package

CHUNK_BYTES = 2 << 20

Columns = Mapping[str, Iterable]


def sanitized_text() -> Column:
    return make_valid_utf8(coalesce(col("text"), lit(""))).alias("text")


def select_texts_with_hash(df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, sanitized ``text`` and any extra columns.

    The hash distinguishes rows with duplicate or null IDs.
    """
    return df.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        sanitized_text(),
        *extra_cols,
    )


def iter_chunks(batch: pa.RecordBatch, payload: str | None) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch, sized by the ``payload`` column if given, else by mean row size."""
    if payload:
        sizes = pc.binary_length(batch[payload]).fill_null(0).to_numpy()
    else:
        sizes = np.full(len(batch), batch.nbytes // len(batch))
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    )
    for start, stop in pairwise([0, *boundaries, len(batch)]):
        yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns | list[tuple]],
    ddl: str,
    payload: str | None = "text",
) -> DataFrame:
    """Apply ``func`` to each chunk and return a DataFrame with the schema ``ddl``.

    ``func`` returns either a mapping of columns or a list of row tuples. A chunk holds about
    ``CHUNK_BYTES`` of the ``payload`` column, unless a single value is larger.
    """
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for chunk in iter_chunks(batch, payload):
                if result := func(chunk):
                    if isinstance(result, list):
                        result = dict(
                            zip(arrow_schema.names, zip(*result), strict=True)
                        )
                    yield pa.RecordBatch.from_pydict(result, arrow_schema)

    ship_package(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def to_list_array(vectors: np.ndarray) -> pa.ListArray:
    offsets = np.arange(0, vectors.size + 1, vectors.shape[1])
    return pa.ListArray.from_arrays(offsets, vectors.ravel())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. An empty segment sums to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded parts of several texts, so expensive work runs once per ``distinct`` part.

    Text ``k`` consists of ``distinct[ids[offsets[k]:offsets[k + 1]]]``.
    """

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, parts: pa.Array, offsets: np.ndarray) -> "Parts":
        encoded = parts.dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.intp), offsets
        )

    def sum_by_text(self, part_values: pa.Array | np.ndarray) -> np.ndarray:
        return sum_segments(np.asarray(part_values)[self.ids], self.offsets)


def flatten_non_empty(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists and drop empty strings, returning the values and adjusted list offsets."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[lists.offsets.to_numpy()],
    )


def split_words(texts: pa.Array) -> Parts:
    """Split each text into words on ASCII whitespace."""
    return Parts.of(*flatten_non_empty(pc.ascii_split_whitespace(texts)))
