"""Encodes texts as token ids using a tokenizer file from the ``tokenizers`` library.

Tokenizing is far more expensive than a cache lookup, and most words repeat. Texts are therefore split
into parts where the tokenizer would split them anyway, and each worker encodes a part only on a cache miss.
"""

import os
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import lru_cache
from itertools import accumulate, batched, pairwise
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corate.functions.batches import release_memory
from corate.llm.texts import split_at_offsets, flatten, bytes_isin

# Token id columns are binary, with each id stored as a little-endian unsigned 32-bit integer.
ID_TYPE = np.dtype("<u4")
# Per-worker cache limits: the maximum number of parts, and the maximum size of a part in bytes.
REMEMBERED_PARTS = 690_000
LONGEST_REMEMBERED = 48
# The cache is cleared after this idle timeout to free memory for other work.
IDLE_SECONDS = 20
WORDS_PER_CALL = 48

_LETTERS_AND_DIGITS = bytes(value for value in range(128) if chr(value).isalnum())
# Bytes that can start a UTF-8 whitespace character or a special token.
_UNSAFE_STARTS = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3<"
_WORD = re.compile(
    rb"[ \n][^%b].{0,%d}" % (re.escape(_UNSAFE_STARTS), LONGEST_REMEMBERED), re.DOTALL
)
# Covers every kind of split point. Splitting is disabled if it changes how the tokenizer encodes this text.
_PROBE = "It's 3.14, e.g. of the  www.example.com,\n\nor 1,000 cafés.\n Next \nline\t of it...\nEnd "


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer definition from a file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def vocabulary_size(tokenizer: str) -> int:
    """Return the highest token id in a tokenizer definition plus one."""
    return max(Tokenizer.from_str(tokenizer).get_vocab().values()) + 1


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = _to_cache_batch({})
        self._may_cut = True
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self._may_cut = (
            self.encode(pa.array([_PROBE]), 0)[0][:-1].tolist() == expected_ids
        )
        self._known = _to_cache_batch({})

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the texts' offsets into them."""
        data, text_offsets = flatten(texts)
        split_points = (
            _part_bounds(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        parts = split_at_offsets(data, split_points).dictionary_encode()
        ids, part_offsets = flatten(self._recall(parts.dictionary).take(parts.indices))
        id_offsets = (
            part_offsets[np.searchsorted(split_points, text_offsets)]
            // ID_TYPE.itemsize
        )
        terminated_ids = np.insert(ids.view(np.uint32), id_offsets[1:], end_id).astype(
            ID_TYPE, copy=False
        )
        return terminated_ids, id_offsets + np.arange(len(text_offsets))

    def _recall(self, parts: pa.Array) -> pa.Array:
        cache_hits = self._known.filter(pc.is_in(self._known["part"], parts))
        cache_misses = parts.filter(pc.invert(pc.is_in(parts, cache_hits["part"])))
        encoded = _to_cache_batch(
            dict(self._run(cache_misses.to_numpy(zero_copy_only=False).tolist()))
        )
        cacheable = encoded.filter(
            pc.less_equal(pc.binary_length(encoded["part"]), LONGEST_REMEMBERED)
        )
        # Evict the newest entries first, since frequent parts tend to be cached early.
        self._known = pa.concat_batches(
            [self._known[: max(REMEMBERED_PARTS - len(cacheable), 0)], cacheable]
        )
        lookup = pa.concat_batches([cache_hits, encoded])
        return lookup["ids"].take(pc.index_in(parts, lookup["part"]))

    def _run(self, parts: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each part with its token ids. Parts that start at a split point can share a tokenizer call."""
        words = []
        for part in parts:
            if self._may_cut and _WORD.fullmatch(part):
                words.append(part)
            else:
                (part_encoding,) = self._tokenizer.encode_batch_fast(
                    [part.decode(errors="replace")], add_special_tokens=False
                )
                yield part, array("I", part_encoding.ids).tobytes()
        for batch in batched(words, WORDS_PER_CALL):
            texts = [word.decode(errors="replace") for word in batch]
            encoding = self._tokenizer.encode("".join(texts), add_special_tokens=False)
            ids, token_ends = array("I", encoding.ids), [
                end for _, end in encoding.offsets
            ]
            split_points = [
                0,
                *(bisect_right(token_ends, end) for end in accumulate(map(len, texts))),
            ]
            yield from zip(
                batch,
                [ids[start:end].tobytes() for start, end in pairwise(split_points)],
            )


class _EncoderCache:
    """Reuses an encoder and its cache across tasks, and evicts it after an idle timeout."""

    def __init__(self):
        self._load = lru_cache(maxsize=1)(Encoder)
        self._expiry: Timer | None = None

    @contextmanager
    def lend(self, tokenizer: str) -> Iterator[Encoder]:
        if self._expiry:
            self._expiry.cancel()
        try:
            yield self._load(tokenizer)
        finally:
            self._expiry = Timer(IDLE_SECONDS, self._forget)
            self._expiry.daemon = True
            self._expiry.start()

    def _forget(self) -> None:
        self._load.cache_clear()
        release_memory()


_WORKER = _EncoderCache()


def worker_encoder(tokenizer: str) -> AbstractContextManager[Encoder]:
    """Return a context manager that provides this worker's encoder for the duration of a task."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WORKER.lend(tokenizer)


def id_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split token ids at ``offsets`` into a binary column."""
    return split_at_offsets(ids.astype(ID_TYPE, copy=False), offsets * ID_TYPE.itemsize)


def _to_cache_batch(ids: dict[bytes, bytes]) -> pa.RecordBatch:
    """Build a ``part, ids`` record batch, which uses far less memory than Python objects."""
    schema = pa.schema({"part": pa.large_binary(), "ids": pa.large_binary()})
    return pa.record_batch(
        {"part": list(ids), "ids": list(ids.values())}, schema=schema
    )


def _part_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find split points before the space or newline preceding a word, and between a word and a full stop or comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = bytes_isin(data[:-1], b" \n") & ~bytes_isin(
        data[1:], _UNSAFE_STARTS
    )
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= bytes_isin(data[:-1], _LETTERS_AND_DIGITS) & bytes_isin(
        data[1:], b".,"
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
