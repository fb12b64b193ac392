"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): an integer sequence stored as a stack of bit planes.

The first plane holds the most significant bit of every symbol. The symbols are then stably partitioned by that
bit, and the next plane holds their next bit in the new order. Rank queries map a position to the plane below,
and select queries map it to the plane above. All operations are vectorised over arrays of positions.
"""

from dataclasses import dataclass

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_STEP = 2**16


@dataclass(frozen=True)
class BitPlane:
    """Packed bit vector with a cumulative popcount before each 512-bit block (1/16 space overhead)."""

    words: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.packbits(bits, bitorder="little")
        words = np.pad(
            packed, (0, (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8 - len(packed))
        ).view("<u8")
        popcounts = np.bitwise_count(words).reshape(-1, _BLOCK_WORDS).sum(axis=1)
        return cls(words, (np.cumsum(popcounts) - popcounts).astype("<u4"))

    @classmethod
    def from_bytes(cls, data: bytes) -> "BitPlane":
        n_words = len(data) // (8 * _BLOCK_WORDS + 4) * _BLOCK_WORDS
        return cls(
            np.frombuffer(data, "<u8", n_words),
            np.frombuffer(data, "<u4", offset=8 * n_words),
        )

    def to_bytes(self) -> bytes:
        return self.words.tobytes() + self.ones_before.tobytes()

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (self.words.view(np.uint8)[positions >> 3] >> (positions & 7)) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position."""
        blocks, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_ones = self.ones_before[blocks].astype(np.int64)
        for word_index in range(_BLOCK_WORDS):
            shift = 64 - np.clip(bit_offsets - 64 * word_index, 0, 64).astype(np.uint64)
            n_ones += np.bitwise_count(
                self.words[blocks * _BLOCK_WORDS + word_index] << shift
            )
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the n-th occurrence of `bit` for each zero-based n in `ranks`."""
        block_ranks = (
            self.ones_before
            if bit
            else _BLOCK_BITS * np.arange(len(self.ones_before)) - self.ones_before
        )
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        stride = _BLOCK_BITS
        while stride := stride // 2:
            positions += stride * (self.rank(bit, positions + stride) <= ranks)
        return positions


class WaveletMatrix:
    """A sequence of `length` symbols, encoded as indices into `alphabet`."""

    def __init__(self, length: int, alphabet: np.ndarray, planes: list[BitPlane]):
        self.length = length
        self.alphabet = alphabet
        self.planes = planes
        self._n_zeros = [int(plane.rank(0, np.array([length]))[0]) for plane in planes]

    @classmethod
    def of(cls, symbols: np.ndarray) -> "WaveletMatrix":
        """Build the matrix. Frequent symbols get small codes, so the upper planes compress well."""
        counts = np.zeros(int(symbols.max(initial=0)) + 1, np.int64)
        np.add.at(counts, symbols, 1)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        symbol_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        symbol_to_code[alphabet] = np.arange(len(alphabet))
        codes = _lookup(symbol_to_code, symbols)
        planes = []
        buffer = np.empty_like(codes)
        bits = np.empty(len(codes), bool)
        for level in reversed(range(max(len(alphabet) - 1, 0).bit_length())):
            for chunk in _chunk_slices(len(codes)):
                np.not_equal(codes[chunk] & (1 << level), 0, out=bits[chunk])
            planes.append(BitPlane.of(bits))
            if level:
                for chunk, positions, destination in _partition(bits):
                    codes[chunk].take(positions, out=buffer[destination], mode="wrap")
                codes, buffer = buffer, codes
        return cls(len(symbols), alphabet.astype(np.int32), planes)

    def symbols(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's partition, starting from the last plane."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        buffer = np.empty_like(codes)
        for level, (plane, n_zeros) in enumerate(
            zip(self.planes[::-1], self._n_zeros[::-1], strict=True)
        ):
            codes[n_zeros:] |= 1 << level
            bits = np.unpackbits(
                plane.words.view(np.uint8), count=self.length, bitorder="little"
            )
            for chunk, positions, source in _partition(bits.view(bool)):
                buffer[chunk][positions] = codes[source]
            codes, buffer = buffer, codes
        return _lookup(self.alphabet, codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbols at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane, n_zeros in zip(self.planes, self._n_zeros, strict=True):
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.rank(bits, positions) + bits * n_zeros
        return self.alphabet[codes]

    def rank(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `symbol` before each position."""
        if symbol not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(symbol, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def occurrences(self, symbol: int) -> np.ndarray:
        """Return all positions of `symbol` in ascending order."""
        if symbol not in self.alphabet:
            return np.zeros(0, np.int64)
        positions = np.arange(*self._descend(symbol, np.array([0, self.length])))
        for plane, n_zeros, bit in reversed(self._path(symbol)):
            positions = plane.select(bit, positions - bit * n_zeros)
        return positions

    def _path(self, symbol: int) -> list[tuple[BitPlane, int, int]]:
        code = int(np.argmax(self.alphabet == symbol))
        bits = [code >> level & 1 for level in reversed(range(len(self.planes)))]
        return list(zip(self.planes, self._n_zeros, bits, strict=True))

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        for plane, n_zeros, bit in self._path(symbol):
            positions = plane.rank(bit, positions) + bit * n_zeros
        return positions


def _partition(bits: np.ndarray):
    """Yield (chunk, positions in chunk, destination slice) for a stable partition: each chunk's zeros, then its ones."""
    offsets = [0, len(bits) - np.count_nonzero(bits)]
    for chunk in _chunk_slices(len(bits)):
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            (positions,) = mask.nonzero()
            yield chunk, positions, slice(offsets[bit], offsets[bit] + len(positions))
            offsets[bit] += len(positions)


def _lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    values = np.empty(len(indices), table.dtype)
    for chunk in _chunk_slices(len(indices)):
        # Use mode="wrap" because `take` buffers its output in the default mode.
        table.take(indices[chunk], out=values[chunk], mode="wrap")
    return values


def _chunk_slices(length: int) -> list[slice]:
    """Split a sequence into slices small enough to fit in the CPU cache."""
    return [slice(start, start + _STEP) for start in range(0, length, _STEP)]
