"""A wavelet matrix: a sequence of ids stored as bit planes that support access, rank and select queries.

Plane 0 holds each id's most significant bit. The ids are then stably sorted by that bit, plane 1 holds their next
bit in the new order, and so on (Claude, Navarro and Ordóñez, "The Wavelet Matrix", 2015). The planes take
the same space as the ids, and a cumulative popcount for every 512 bits adds 1/16 overhead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Ids are reordered between planes in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15


class WaveletMatrix:
    """Stores one row of 64-bit words per bit in ``planes``, and per-block cumulative popcounts in ``ones_before``."""

    def __init__(
        self, length: int, planes: np.ndarray, ones_before: np.ndarray
    ) -> None:
        num_blocks = length // _BLOCK_BITS + 1
        self.length = length
        self.planes = planes.reshape(-1, num_blocks * _BLOCK_WORDS)
        self.ones_before = ones_before.reshape(-1, num_blocks)
        self._levels = range(len(self.planes))
        self._zeros = [
            length - int(self._ones(level, np.array([length]))[0])
            for level in self._levels
        ]

    @classmethod
    def build(cls, ids: np.ndarray, num_bits: int) -> WaveletMatrix:
        """Build a matrix from fewer than 2 ** 32 ``ids``, each below ``2 ** num_bits``."""
        num_blocks = len(ids) // _BLOCK_BITS + 1
        planes = np.zeros((num_bits, num_blocks * _BLOCK_WORDS), "<u8")
        current = ids.astype(np.min_scalar_type(2**num_bits - 1))
        buffer = np.empty_like(current)
        for level, plane in enumerate(planes):
            is_one = current & (1 << (num_bits - 1 - level)) != 0
            packed = np.packbits(is_one, bitorder="little")
            plane.view(np.uint8)[: len(packed)] = packed
            for chunk, sources, targets in _iter_stable_sort_moves(is_one):
                current[chunk].take(sources, out=buffer[targets], mode="clip")
            current, buffer = buffer, current
        popcounts = (
            np.bitwise_count(planes)
            .reshape(num_bits, num_blocks, _BLOCK_WORDS)
            .sum(axis=2)
        )
        return cls(
            len(ids), planes, (popcounts.cumsum(axis=1) - popcounts).astype("<u4")
        )

    def decode(self) -> np.ndarray:
        """Reconstruct the original id sequence by inverting each plane's sort, from last to first."""
        current = np.zeros(self.length, np.min_scalar_type(2 ** len(self.planes) - 1))
        buffer = np.empty_like(current)
        for bit, plane in enumerate(self.planes[::-1]):
            is_one = np.unpackbits(
                plane.view(np.uint8), count=self.length, bitorder="little"
            ).view(bool)
            current[self._zeros[-1 - bit] :] |= 1 << bit
            for chunk, sources, targets in _iter_stable_sort_moves(is_one):
                buffer[chunk][sources] = current[targets]
            current, buffer = buffer, current
        return current

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for level in self._levels:
            bits = (
                self.planes[level].view(np.uint8)[positions >> 3] >> (positions & 7) & 1
            )
            ids = 2 * ids + bits
            positions = self._descend(level, positions, bits)
        return ids

    def rank(self, token: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position in ``ends``."""
        if not 0 <= token < 2 ** len(self.planes):
            return np.zeros(len(ends), np.int64)
        positions = self._follow(token, np.append(ends, 0))
        return positions[:-1] - positions[-1]

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based ``occurrences`` of ``token``, all of which must exist."""
        positions = self._follow(token, np.zeros(1, np.int64)) + occurrences
        for level in reversed(self._levels):
            bit = self._bit(token, level)
            positions = self._position_of(
                level, bit, positions - bit * self._zeros[level]
            )
        return positions

    def _bit(self, token: int, level: int) -> int:
        return token >> (len(self.planes) - 1 - level) & 1

    def _follow(self, token: int, positions: np.ndarray) -> np.ndarray:
        for level in self._levels:
            positions = self._descend(level, positions, self._bit(token, level))
        return positions

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = self._ones(level, positions)
        return np.where(bits, self._zeros[level] + ones, positions - ones)

    def _ones(self, level: int, ends: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in ``ends`` (rank on one plane)."""
        blocks, bit_offsets = np.divmod(ends, _BLOCK_BITS)
        words = self.planes[level].reshape(-1, _BLOCK_WORDS)[blocks]
        is_full_word = np.arange(_BLOCK_WORDS) < bit_offsets[:, None] >> 6
        popcount = np.bitwise_count(words).sum(
            axis=1, dtype=np.int64, where=is_full_word
        )
        low_mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return (
            popcount
            + self.ones_before[level, blocks]
            + np.bitwise_count(self.planes[level, ends >> 6] & low_mask)
        )

    def _position_of(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Find the position of ``bit`` for each zero-based rank in ``ranks`` (select on one plane)."""
        ones = self.ones_before[level].astype(np.int64)
        block_ranks = ones if bit else np.arange(len(ones)) * _BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        for shift in range(1, _BLOCK_BITS.bit_length()):
            midpoints = positions + (_BLOCK_BITS >> shift)
            popcount = self._ones(level, midpoints)
            positions = np.where(
                (popcount if bit else midpoints - popcount) <= ranks,
                midpoints,
                positions,
            )
        return positions


def _iter_stable_sort_moves(
    is_one: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield (chunk slice, source indices within the chunk, target slice) tuples for a stable sort by one bit."""
    write_offsets = [0, len(is_one) - np.count_nonzero(is_one)]
    for start in range(0, len(is_one), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~is_one[chunk], is_one[chunk])):
            (sources,) = mask.nonzero()
            yield chunk, sources, slice(
                write_offsets[bit], write_offsets[bit] + len(sources)
            )
            write_offsets[bit] += len(sources)
