"""Parse a SentencePiece model file into the arrays that tasks use for encoding and decoding."""

import re
import struct
from collections.abc import Iterator
from pathlib import Path
from types import SimpleNamespace

import numpy as np

WHITE_SPACE_MARKER = "▁".encode()

# Piece types and field numbers from the SentencePiece protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _TYPE = 1, 2, 3
_MODEL_TYPE, _MARKER_AS_SUFFIX = 3, 24
_BPE_MODEL_TYPE = 2
_CHARACTER_MAP, _ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITE_SPACE = 2, 3, 4
# The unknown piece's penalty relative to the lowest score, and the text it decodes to.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ ".encode()
# Derived scores are quantized to this step so that their sums are exact and ties do not depend on rounding.
_SCORE_STEP = 2**-16


def read_piece_model(path: str, use_raw_scores: bool = False) -> SimpleNamespace:
    """Load the model as plain data that can be broadcast, replacing whitespace markers in pieces with spaces.

    `base`, `check` and `piece` come from `build_double_array_trie`; `scores` and `surfaces` are indexed by id.
    `byte_ids` is None without byte fallback. `rules` holds the file's content if the model normalizes text.
    BPE scores only rank the merges, so they are converted with `zipf_log_scores` unless `use_raw_scores` is set.
    """
    content = Path(path).read_bytes()
    fields = list(_iter_protobuf_fields(content))
    trainer_spec, normalizer_spec = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    if trainer_spec.get(_MARKER_AS_SUFFIX):
        raise ValueError("models that mark the ends of words are not supported")
    pieces = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    piece_types = [piece.get(_TYPE, _NORMAL) for piece in pieces]
    scores = np.array(
        [struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces]
    )
    surfaces = [
        _get_surface_form(piece[_TEXT], piece_type)
        for piece, piece_type in zip(pieces, piece_types)
    ]

    surface_to_id = {
        surfaces[piece_id]: piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type in (_NORMAL, _USER_DEFINED)
    }
    byte_to_id = {
        surfaces[piece_id][0]: piece_id
        for piece_id, piece_type in enumerate(piece_types)
        if piece_type == _BYTE
    }
    if trainer_spec.get(_MODEL_TYPE) == _BPE_MODEL_TYPE and not use_raw_scores:
        is_normal = np.equal(piece_types, _NORMAL)
        scores[is_normal] = zipf_log_scores(scores[is_normal])
    unknown_id = piece_types.index(_UNKNOWN)
    scores[unknown_id] = scores.min() - _UNKNOWN_PENALTY
    base, check, piece = build_double_array_trie(surface_to_id)
    return SimpleNamespace(
        base=base,
        check=check,
        piece=piece,
        scores=scores,
        surfaces=surfaces,
        unknown_id=unknown_id,
        byte_ids=(
            [byte_to_id[byte] for byte in range(256)]
            if len(byte_to_id) == 256
            else None
        ),
        dummy_prefix=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, 1)),
        rules=(
            content
            if normalizer_spec.get(_CHARACTER_MAP)
            or normalizer_spec.get(_REMOVE_EXTRA_WHITE_SPACE, 1)
            else None
        ),
        spans_words=any(re.search(b"[^ ] ", surface) for surface in surface_to_id),
    )


def zipf_log_scores(priorities: np.ndarray) -> np.ndarray:
    """Convert priorities to Zipf log probabilities: the r-th highest priority gets probability proportional to 1 / r.

    Equal priorities share a rank. Summing raw ranks would over-segment words into short, early-merged pieces.
    """
    weights = 1 / (np.searchsorted(np.sort(-priorities), -priorities) + 1)
    return np.rint(np.log(weights / weights.sum()) / _SCORE_STEP) * _SCORE_STEP


def build_double_array_trie(
    key_to_value: dict[bytes, int],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a double-array trie (Aoe, 1989) and return its `base`, `check` and `value` arrays.

    The root is state 0. Byte c transitions from state s to t = base[s] + c if check[t] = s. `value[t]`
    is the value of the key that ends at t, or -1 if there is none.
    """
    occupied, first_free = bytearray(b"\x01"), 1
    bases, parents, values = {}, {}, {}
    stack = [(0, 0, sorted(key_to_value))]
    while stack:
        state, depth, keys = stack.pop()
        children: dict[int, list[bytes]] = {}
        for key in keys:
            if len(key) == depth:
                values[state] = key_to_value[key]
            else:
                children.setdefault(key[depth], []).append(key)
        if not children:
            continue
        min_byte = min(children)
        # A single child fits any free slot; for multiple children, search only the sparse tail of the array.
        slot = (
            max(min_byte, first_free if len(children) == 1 else len(occupied) - 1024)
            - 1
        )
        while True:
            occupied.extend(bytes(max(0, slot + 512 - len(occupied))))
            slot = occupied.find(0, slot + 1)
            occupied.extend(bytes(max(0, slot + 512 - len(occupied))))
            if not any(occupied[slot - min_byte + byte] for byte in children):
                break
        first_free = slot if len(children) == 1 else first_free
        bases[state] = slot - min_byte
        for byte, child_keys in children.items():
            child = bases[state] + byte
            occupied[child], parents[child] = 1, state
            stack.append((child, depth + 1, child_keys))

    arrays = tuple(
        np.full(len(occupied) + 256, fill_value, np.int32) for fill_value in (0, -1, -1)
    )
    for array, entries in zip(arrays, (bases, parents, values)):
        array[list(entries)] = list(entries.values())
    return arrays


def _get_surface_form(text: bytes, piece_type: int) -> bytes:
    if piece_type == _BYTE:
        return bytes([int(text[1:-1], 16)])
    return {_UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: b""}.get(
        piece_type, text.replace(WHITE_SPACE_MARKER, b" ")
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            pos += size
            yield field_number, message[pos - size : pos]
