"""An FM-index (Ferragina and Manzini, 2000) over the word codes of one shard, with batched phrase queries."""

import numpy as np

from ridelog.llm.batches import is_run_start


class BitVector:
    """A bit vector with constant-time access and rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit. Each level concatenates its nodes, left children first."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels = []
        for level in range((alphabet - 1).bit_length()):
            is_set = symbols & (1 << level) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Count all smaller symbols plus the equal symbols before each position (the LF mapping).

        ``symbols`` defaults to the symbol stored at each position.
        """
        for level, (bits, left_size) in enumerate(self._levels):
            is_set = bits.get(positions) if symbols is None else symbols >> level & 1
            n_ones = bits.rank(positions)
            positions = np.where(is_set, left_size + n_ones, positions - n_ones)
        return positions


class FmIndex:
    """An FM-index over ``text``, whose symbols must be less than ``alphabet`` and end with a unique 0 terminator."""

    def __init__(self, text: np.ndarray, alphabet: int, sample_rate: int = 8):
        suffixes = suffix_array(text, alphabet)
        is_sampled = suffixes % sample_rate == 0
        self._length = len(text)
        self._preceding = WaveletTree(text[suffixes - 1], alphabet)
        self._sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, phrases: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open suffix array range matching the first ``lengths`` symbols of each phrase."""
        ranges = np.tile([[0], [self._length]], len(phrases))
        active = np.arange(len(phrases))
        for suffix_len in range(1, phrases.shape[1] + 1):
            active = active[
                (lengths[active] >= suffix_len)
                & (ranges[0, active] < ranges[1, active])
            ]
            ranges[:, active] = self._preceding.rank(
                ranges[:, active], phrases[active, lengths[active] - suffix_len]
            )
        return ranges[0], ranges[1]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Map suffix array rows to text positions by following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._sampled.get(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            rows = self._preceding.rank(rows[~is_sampled])
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def suffix_array(text: np.ndarray, alphabet: int) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    n_bits = max(len(text), alphabet).bit_length()
    suffixes = np.empty(len(text), np.int32)
    ranks = np.empty(len(text), np.int32)
    rows = tied = np.arange(len(text))
    keys = np.left_shift(text, n_bits, dtype=np.int64) | np.roll(text, -1)
    prefix_len = 2
    while len(tied):
        keys, tied = _sort_by_key(keys, tied, n_bits)
        start_mask = is_run_start(keys)
        suffixes[rows], ranks[tied] = tied, np.maximum.accumulate(rows * start_mask)
        still_tied = np.flatnonzero(~(start_mask & np.roll(start_mask, -1)))
        rows, tied = rows[still_tied], tied[still_tied]
        keys = (
            np.left_shift(ranks[tied], n_bits, dtype=np.int64)
            | ranks[tied + prefix_len]
        )
        prefix_len = 2 * prefix_len
    return suffixes


def _sort_by_key(
    keys: np.ndarray, values: np.ndarray, n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys of width ``2 * n_bits`` with their values. As a fast path, pack each pair into an int64 if it fits."""
    if 3 * n_bits > 63:
        order = np.argsort(keys)
        return keys[order], values[order]
    packed = keys << n_bits | values
    packed.sort()
    return packed >> n_bits, packed & ((1 << n_bits) - 1)
