"""Split texts into pre-tokens and cache their encodings in each Python worker.

A BPE tokenizer first splits a text into pre-tokens and never merges across their boundaries. A
text's token IDs are therefore the concatenated IDs of its pre-tokens, which can be cached. This
module uses a subset of the tokenizer's boundaries that can be found in raw bytes without its regex.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from caseloom.llm.batches import Parts, as_bytes

CACHE_GENERATION_BYTES = 40 << 20
_BYTES_PER_ENTRY = 120

# The second-to-last byte of each multi-byte UTF-8 whitespace character.
_UNICODE_SPACE_BYTES = (0xC2, 0x9A, 0xA0, 0x80, 0x81)
# Sample texts used to validate that a tokenizer respects the pre-token boundaries.
_PROBE_TEXTS = (
    "It's 12,500.50 km, isn't it?\n\n  No.\tDon't  go\r\n",
    " étés. 漢字 ΟΔΟΣ, a.b... ",
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def pretokenize(texts: pa.Array) -> Parts:
    """Split texts before runs of whitespace and between an ASCII letter and a period or comma."""
    texts = texts.cast(pa.binary())
    _, offsets, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_boundary = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    is_space_start = ((curr == 0x20) | ((curr >= 0x09) & (curr <= 0x0D))) & (
        prev > 0x20
    )
    non_ascii_indices = np.flatnonzero(is_space_start & (prev >= 0x80))
    is_space_start[
        non_ascii_indices[np.isin(data[non_ascii_indices - 1], _UNICODE_SPACE_BYTES)]
    ] = False
    prev_lower = prev | 0x20
    follows_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    is_boundary[1:-1] = is_space_start | (
        follows_letter & ((curr == ord(".")) | (curr == ord(",")))
    )
    is_boundary[offsets] = True

    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pretokens = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)
    return Parts.of(pretokens, np.searchsorted(boundaries, offsets))


class CachedEncoder:
    """A tokenizer with a bounded, two-generation cache of pre-token encodings.

    When the current generation fills up, it replaces the previous one, so a pre-token is evicted
    only after going unused for a full generation.
    """

    def __init__(self, tokenizer_json: str):
        # Spark allocates one core per task, so the tokenizer must not start a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() < 2**16 else "<u4"
        )
        self._recent: dict[bytes, bytes] = {}
        self._old: dict[bytes, bytes] = {}
        self._recent_bytes = 0

    def encode(self, pretokens: Sequence[bytes]) -> list[bytes]:
        """Return each pre-token's token IDs as the raw bytes of an ``id_type`` array."""
        if self._recent_bytes > CACHE_GENERATION_BYTES:
            self._old, self._recent, self._recent_bytes = self._recent, {}, 0
        encoded = list(map(self._recent.get, pretokens))
        recent_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i in recent_misses:
            encoded[i] = self._old.get(pretokens[i])
        cache_misses = [i for i in recent_misses if encoded[i] is None]
        for i, ids in zip(
            cache_misses, self.encode_afresh([pretokens[i] for i in cache_misses])
        ):
            encoded[i] = ids
        for i in recent_misses:
            self._recent[pretokens[i]] = encoded[i]
            self._recent_bytes += _BYTES_PER_ENTRY + len(pretokens[i]) + len(encoded[i])
        return encoded

    def encode_afresh(
        self, texts: Sequence[bytes], batch_size: int = 4096
    ) -> list[bytes]:
        encoded = []
        for start in range(0, len(texts), batch_size):
            batch = [text.decode() for text in texts[start : start + batch_size]]
            results = self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            encoded += [
                np.array(result.ids, self.id_type).tobytes() for result in results
            ]
        return encoded

    def count(self, pretokens: Sequence[bytes]) -> np.ndarray:
        byte_lengths = np.fromiter(
            map(len, self.encode(pretokens)), np.int64, len(pretokens)
        )
        return byte_lengths // self.id_type.itemsize


_worker_encoder: dict[int, CachedEncoder] = {}


@dataclass(frozen=True)
class Vocabulary:
    """A serialized ``tokenizers`` definition that can be broadcast to executors."""

    definition: str
    digest: int

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a local tokenizer file, rejecting tokenizers that merge across pre-token boundaries."""
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        encoder = CachedEncoder(tokenizer_json)
        pretokens = pretokenize(pa.array(_PROBE_TEXTS))
        encoded_pretokens = encoder.encode_afresh(
            as_bytes(pretokens.distinct.take(pretokens.ids))
        )
        if b"".join(encoded_pretokens) != b"".join(
            encoder.encode_afresh(as_bytes(pa.array(_PROBE_TEXTS)))
        ):
            raise ValueError(
                f"The tokenizer {path} does not encode words independently"
            )
        return cls(tokenizer_json, xxhash.xxh64_intdigest(tokenizer_json.encode()))

    def encoder(self) -> CachedEncoder:
        """Return this process's encoder, reused across tasks. Only the latest vocabulary is cached."""
        if self.digest not in _worker_encoder:
            _worker_encoder.clear()
            _worker_encoder[self.digest] = CachedEncoder(self.definition)
        return _worker_encoder[self.digest]
