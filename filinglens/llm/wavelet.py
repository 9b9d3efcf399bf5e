"""Token shard file format: a wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Tokens are dictionary-encoded in descending frequency order. Bit plane 0 holds the most significant
bit of every code; before each subsequent plane, the codes are stably partitioned by the previous bit.
Planes are split into independently compressed blocks, and a rank directory counts the set bits before
each block, so rank and select queries read only the blocks they need.

    header   magic, token count, document count, distinct token count, bits per block, index size in bytes
    index    one zstandard frame of little-endian 64-bit integers: the distinct tokens; each document's
             id, validity flag and length; each block's popcount; each block's compressed size
    blocks   zstandard frames, ordered by plane
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

from filinglens.llm.arrays import mark_group_starts, lengths_to_offsets
from filinglens.llm.tokenizing import TOKEN_ID_DTYPE

BLOCK_BITS = 2**16

_MAGIC = b"WAVELET1"
_HEADER_FORMAT = "<8s5q"


def encode_shard(
    ids: np.ndarray,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> list[bytes]:
    """Serialize the token ids of one or more documents into the byte chunks of a shard file."""
    counts = np.bincount(ids)
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
    token_to_code[alphabet] = np.arange(len(alphabet))
    codes = token_to_code[ids]

    compress = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
    blocks, popcounts = [], []
    for shift in reversed(range(_count_bit_planes(len(alphabet)))):
        bits = codes & (1 << shift) != 0
        for block in np.split(bits, range(block_bits, len(bits), block_bits)):
            blocks.append(compress(np.packbits(block)))
            popcounts.append(np.count_nonzero(block))
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    sections = [
        alphabet,
        doc_ids.fill_null(0).to_numpy(),
        has_id,
        lengths,
        popcounts,
        list(map(len, blocks)),
    ]
    index = compress(np.concatenate(sections).astype("<i8").tobytes())
    return [
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(ids),
            len(lengths),
            len(alphabet),
            block_bits,
            len(index),
        ),
        index,
        *blocks,
    ]


class ShardReader:
    """Reader for a shard file. Document i has id `doc_ids[i]` and spans positions `offsets[i]:offsets[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        header_size = struct.calcsize(_HEADER_FORMAT)
        header = struct.unpack(_HEADER_FORMAT, file.read_at(header_size, 0))
        magic, self.n_tokens, n_docs, n_distinct, self._block_bits, index_size = header
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        self._planes = range(_count_bit_planes(n_distinct))
        self._n_blocks = -(-self.n_tokens // self._block_bits)

        index = np.frombuffer(
            self._decompress(file.read_at(index_size, header_size)), "<i8"
        )
        section_sizes = [
            n_distinct,
            n_docs,
            n_docs,
            n_docs,
            len(self._planes) * self._n_blocks,
        ]
        alphabet, doc_ids, has_id, lengths, popcounts, block_sizes = np.split(
            index, np.cumsum(section_sizes)
        )
        self._alphabet = alphabet.astype(TOKEN_ID_DTYPE)
        self.doc_ids = pa.array(doc_ids, mask=has_id == 0)
        self.offsets = lengths_to_offsets(lengths)
        self._ones_before = np.array(
            [
                lengths_to_offsets(plane)
                for plane in popcounts.reshape(len(self._planes), -1)
            ]
        )
        self._zeros = self.n_tokens - self._ones_before[:, -1]
        self._addresses = header_size + index_size + lengths_to_offsets(block_sizes)

    def tokens(self) -> np.ndarray:
        """Decode all token ids by inverting the stable partitions from the last plane to the first."""
        codes = np.zeros(self.n_tokens, np.min_scalar_type(len(self._alphabet)))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = np.concatenate(
                [self._block(plane, block) for block in range(self._n_blocks)]
            )
            zeros, ones = np.split(codes, [self._zeros[plane]])
            codes = np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = zeros
            codes[np.flatnonzero(bits)] = ones | (1 << shift)
        return self._alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token id at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, next_ranks = np.split(
                self._rank(plane, np.concatenate([positions, positions + 1])), 2
            )
            codes = 2 * codes + next_ranks - ranks
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token: int) -> int:
        """Return the number of occurrences of the token."""
        start, end = self._final_range(token)
        return int(end - start)

    def occurrences(self, token: int) -> np.ndarray:
        """Return the positions of the token in ascending order."""
        positions = np.arange(*self._final_range(token))
        for plane, bit in reversed(self._path(token)):
            positions = self._select(plane, bit, positions - bit * self._zeros[plane])
        return positions

    def _path(self, token: int) -> list[tuple[int, int]]:
        """Return the (plane, bit) pairs of the token's code, or an empty list if it is not in the shard."""
        codes = np.flatnonzero(self._alphabet == token).tolist()
        return [
            (plane, code >> (self._planes[-1] - plane) & 1)
            for code in codes
            for plane in self._planes
        ]

    def _final_range(self, token: int) -> np.ndarray:
        """Return the half-open range that holds the token's occurrences after the last stable partition."""
        path = self._path(token)
        bounds = np.array([0, self.n_tokens if path else 0])
        for plane, bit in path:
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bounds

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks = np.minimum(positions // self._block_bits, self._n_blocks - 1)
        ranks = self._ones_before[plane, blocks]
        for block, rows in _group_rows_by_value(blocks):
            ranks[rows] += lengths_to_offsets(self._block(plane, block))[
                positions[rows] - block * self._block_bits
            ]
        return ranks

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th (0-based) occurrence of `bit` for each k in `ranks`."""
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before
            if bit
            else np.arange(self._n_blocks) * self._block_bits - ones_before
        )
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        positions = blocks * self._block_bits
        for block, rows in _group_rows_by_value(blocks):
            positions[rows] += np.flatnonzero(self._block(plane, block) == bit)[
                ranks[rows] - block_ranks[block]
            ]
        return positions

    def _block(self, plane: int, block: int) -> np.ndarray:
        start, end = self._addresses[plane * self._n_blocks + block :][:2].tolist()
        packed = np.frombuffer(
            self._decompress(self._file.read_at(end - start, start)), np.uint8
        )
        return np.unpackbits(
            packed,
            count=min(self._block_bits, self.n_tokens - block * self._block_bits),
        ).view(bool)


def _count_bit_planes(n_distinct: int) -> int:
    return max(1, (n_distinct - 1).bit_length())


def _group_rows_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    group_starts = np.flatnonzero(mark_group_starts(values[order]))
    return zip(values[order[group_starts]].tolist(), np.split(order, group_starts[1:]))
