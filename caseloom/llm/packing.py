"""Pack documents into training sequences: concatenate token IDs, then split at a fixed length.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums of
the partition totals convert these to global offsets, and the second pass splits at every multiple
of the sequence length. Tokens are never shuffled, and only the final sequence needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    transform,
    unhex,
)

from caseloom.llm.batches import (
    as_bytes,
    map_chunks,
    lengths_to_offsets,
    sanitized_text,
)
from caseloom.llm.pretokens import Vocabulary, pretokenize
from caseloom.session import materialize

ID_TYPE = np.dtype("<u4")

_ENCODED_SCHEMA = "doc_id long, doc_tokens long, ids binary, part int, part_offset long"
_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
    "offset long"
)


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize documents, split them at sequence boundaries and return one row per piece.

    Each document is encoded as its token IDs followed by ``separator_id``, for ``doc_tokens`` tokens
    in total. A piece contains ``length`` of them, beginning at ``start``, and is placed at ``offset``
    in sequence ``sequence_id``. ``ids`` stores them as little-endian 32-bit integers. Documents stay
    in partition order. All rows are packed, including duplicates, and an empty text produces only
    the separator.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    sc = documents.sparkSession.sparkContext
    texts = documents.select(col("doc_id").cast("long"), sanitized_text())
    encoder = _PartitionEncoder(
        sc.broadcast(Vocabulary.read(tokenizer_path)), separator_id
    )
    # Materialize so that the totals and the split see the same partitions even if a task is retried.
    encoded = materialize(map_chunks(texts, encoder, _ENCODED_SCHEMA))

    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total")).toArrow()
    tokens_per_partition = np.zeros(
        np.max(totals["part"].to_numpy(), initial=0) + 1, np.int64
    )
    tokens_per_partition[totals["part"].to_numpy()] = totals["total"].to_numpy()
    partition_offsets = sc.broadcast(lengths_to_offsets(tokens_per_partition))

    def split_documents(chunk: pa.RecordBatch) -> list[tuple]:
        global_offsets = (
            partition_offsets.value[chunk["part"].to_numpy()]
            + chunk["part_offset"].to_numpy()
        )
        columns = (chunk[name].to_pylist() for name in ("doc_id", "doc_tokens", "ids"))
        rows = zip(*columns, global_offsets.tolist())
        return [piece for row in rows for piece in _pieces(*row, sequence_length)]

    return map_chunks(encoded, split_documents, _PIECE_SCHEMA, payload="ids")


@dataclass
class _PartitionEncoder:
    """Encodes a partition's chunks in order. Each task gets its own copy, starting at offset 0."""

    vocabulary: Broadcast
    separator_id: int
    n_before: int = 0

    def __call__(self, chunk: pa.RecordBatch) -> dict:
        encoder = self.vocabulary.value.encoder()
        pretokens = pretokenize(chunk["text"])
        encoded_pretokens = pa.array(
            encoder.encode(as_bytes(pretokens.distinct)), pa.binary()
        ).take(pretokens.ids)
        encoded_texts = pc.binary_join(
            pa.ListArray.from_arrays(pretokens.offsets, encoded_pretokens), b""
        )
        separator = np.array(self.separator_id, encoder.id_type).tobytes()
        ids = pc.binary_join_element_wise(encoded_texts, separator, b"")
        offsets = self.n_before + lengths_to_offsets(
            pc.binary_length(ids).to_numpy() // len(separator)
        )
        self.n_before = offsets[-1]
        return {
            "doc_id": chunk["doc_id"],
            "doc_tokens": np.diff(offsets),
            "ids": ids,
            "part": np.full(len(chunk), TaskContext.get().partitionId()),
            "part_offset": offsets[:-1],
        }


def _pieces(
    doc_id: int | None,
    n_tokens: int,
    id_bytes: bytes,
    global_offset: int,
    sequence_length: int,
) -> Iterator[tuple]:
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // n_tokens}").astype(ID_TYPE)
    start = 0
    while start < n_tokens:
        sequence_id, offset = divmod(global_offset + start, sequence_length)
        piece = ids[start : start + sequence_length - offset]
        yield doc_id, start, len(piece), piece.tobytes(), n_tokens, sequence_id, offset
        start += len(piece)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ordered ``boundaries``.

    A sequence has at most ``sequence_length`` pieces, which bounds the size of each group.
    """
    piece_struct = struct("offset", "doc_id", "start", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(piece_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    padding = unhex(repeat(pad_hex, (sequence_length - col("n_tokens")).cast("int")))
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
    )
