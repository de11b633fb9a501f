"""Minimal perfect hash function for 128-bit digests (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Each level is a bit array in which a bit is set if exactly one key hashes to it. Colliding keys move
to the next level. A key's slot is its rank (the number of set bits before its own), so ``n`` keys
map to slots 0 to ``n - 1``. A lookup probes fewer than two levels on average.
"""

from dataclasses import dataclass

import numpy as np

from corate.llm.texts import sizes_to_offsets, mix64

DIGEST = np.dtype([("hash", "<u8"), ("fingerprint", "<u8")])
# 64 bits of a level, plus the cumulative popcount of all preceding blocks.
BLOCK = np.dtype([("bits", "<u8"), ("rank", "<u4")])
BITS_PER_KEY = 2
# A billion distinct digests need only a third of this limit.
MAX_LEVELS = 64


@dataclass(frozen=True)
class PerfectHash:
    """Minimal perfect hash function. ``levels`` holds the number of ``blocks`` per level."""

    levels: list[int]
    blocks: np.ndarray

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function from an array of distinct ``DIGEST`` values."""
        bitmaps: list[np.ndarray] = []
        while len(digests):
            if len(bitmaps) == MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            n_blocks = BITS_PER_KEY * len(digests) // 64 + 1
            positions = _bit_positions(digests, len(bitmaps), n_blocks)
            is_unique = np.bincount(positions, minlength=64 * n_blocks) == 1
            bitmaps.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            digests = digests[~is_unique[positions]]
        blocks = np.zeros(sum(map(len, bitmaps)), BLOCK)
        blocks["bits"] = np.concatenate(bitmaps) if bitmaps else 0
        blocks["rank"] = sizes_to_offsets(np.bitwise_count(blocks["bits"]))[:-1]
        return cls([len(bitmap) for bitmap in bitmaps], blocks)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. Unknown digests map to -1 or to another key's slot."""
        slots = np.full(len(digests), -1)
        pending, block_offset = np.arange(len(digests)), 0
        for level, n_blocks in enumerate(self.levels):
            positions = _bit_positions(digests[pending], level, n_blocks)
            blocks = self.blocks[block_offset + positions // 64]
            bit_mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            found = (blocks["bits"] & bit_mask) != 0
            slots[pending[found]] = (
                blocks["rank"] + np.bitwise_count(blocks["bits"] & (bit_mask - 1))
            )[found]
            pending = pending[~found]
            block_offset = block_offset + n_blocks
            if not len(pending):
                break
        return slots


def _bit_positions(digests: np.ndarray, level: int, n_blocks: int) -> np.ndarray:
    return (
        mix64(mix64(digests["hash"] + level) ^ digests["fingerprint"]) % (64 * n_blocks)
    ).astype(np.int64)
