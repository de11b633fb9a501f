"""Vectorized byte and word operations on Arrow strings that avoid creating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from corate.functions.batches import Batches

# Target bytes of text per batch. A single longer text is never split.
SLICE_BYTES = 2 << 20


class Words(NamedTuple):
    """Tokenized texts. The words of text ``i`` span indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets from the start of the first text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices holding about ``SLICE_BYTES`` of ``column`` each."""
    for batch in filter(len, batches):
        offsets = sizes_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )[:-1]
        starts = np.flatnonzero(np.diff(offsets // SLICE_BYTES, prepend=-1))
        yield from (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each start offset, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy view of ``data`` split at the given byte ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def bytes_isin(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes that are in ``members``."""
    return translate(data, bytes(value in members for value in range(256))).view(bool)


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ``separators``, lowercase ASCII letters and hash each word to 64 bits."""
    data, offsets = flatten(texts)
    is_word_byte = ~bytes_isin(data, separators)
    in_word = np.append(is_word_byte, False)
    prev_in_word = np.append(False, is_word_byte)
    is_continuation = in_word & prev_in_word
    is_continuation[offsets] = False
    starts = np.flatnonzero(in_word & ~is_continuation)
    ends = np.flatnonzero(prev_in_word & ~is_continuation)
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, separators).lower(), np.uint8
    )
    encoded = split_at_offsets(
        word_bytes, sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    return Words(
        hashes[encoded.indices.to_numpy()],
        starts,
        ends,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count]
    for shift in range(1, width):
        combined = combined * 0x9E3779B97F4A7C15 + hashes[shift : shift + count]
    return mix64(combined)
