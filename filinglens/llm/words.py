"""Vectorized word splitting and 64-bit fingerprints of word n-grams."""

import numpy as np
import pyarrow as pa

from filinglens.llm.arrays import lengths_to_offsets, pad_texts, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_WORD_BYTE_TABLE = bytes(byte not in WHITE_SPACE for byte in range(256))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace. Null texts have no words.

    Word i is `data[starts[i]:ends[i]]`. Text t contains words `offsets[t]:offsets[t + 1]`
    and occupies `data[bounds[t]:bounds[t + 1]]`, including one trailing space.
    """

    def __init__(self, texts: pa.Array, fold_case: bool):
        data, self.bounds = pad_texts(texts, b"", b" ")
        self.data = data.tobytes().lower() if fold_case else data.tobytes()
        in_word = np.frombuffer(self.data.translate(_WORD_BYTE_TABLE), bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        )
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.starts))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))

        def hash_chunks(pos: np.ndarray, n_left: np.ndarray) -> np.ndarray:
            return mix_hash64(
                (chunks[pos] & _LOW_BYTE_MASKS[np.minimum(n_left, 8)])
                + n_left.view(np.uint64) * np.uint64(_GOLDEN)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
        )
        return hashes


class RollingHash:
    """A polynomial rolling hash over word hashes that fingerprints an n-gram of any length in constant time."""

    def __init__(self, hashes: np.ndarray):
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), _GOLDEN, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._unshift = np.full(
            len(hashes), pow(_GOLDEN, -1, 2**64), np.uint64
        ).cumprod()

    def of(self, starts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Return the fingerprints of the n-grams of `n_words` words beginning at the word indices `starts`."""
        return mix_hash64(
            (self._sums[starts + n_words] - self._sums[starts]) * self._unshift[starts]
        )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers in place."""
    values ^= values >> np.uint64(30)
    values *= np.uint64(_MIX_1)
    values ^= values >> np.uint64(27)
    values *= np.uint64(_MIX_2)
    values ^= values >> np.uint64(31)
    return values
