"""SentencePiece unigram (Viterbi) encoding and decoding.

Text is segmented into the pieces with the highest total log score. Traversing the double-array trie
from all positions at once builds the lattice of candidate pieces, and Viterbi finds the best path.
Out-of-vocabulary characters fall back to one piece per byte. Unless a piece spans word boundaries,
words are encoded independently, so frequent words are cached and encoded only once per task.

Unigram models store log scores, and their encoding matches the SentencePiece library. BPE models only
rank their pieces, so log scores are derived from the ranks using Zipf's law. The result is a valid,
reversible encoding of about the same length as BPE merging, though some words are segmented differently.
"""

import array
import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame

from filinglens.llm.arrays import (
    Batches,
    from_binary,
    lengths_to_offsets,
    pad_texts,
    split_text_batches,
    to_binary,
    to_list_array,
)
from filinglens.llm.piece_model import WHITE_SPACE_MARKER, read_piece_model
from filinglens.llm.tokenizing import BATCH_BYTES, WordCache

_LATTICE_BYTES = 2**15
# Delimits the words in a batch. This byte never occurs in valid UTF-8, so no piece contains it.
_SEPARATOR_BYTE = b"\xff"


def encode_documents(
    docs_df: DataFrame, model_path: str, verify: bool = False, raw_scores: bool = False
) -> DataFrame:
    """Encode each row's `text`, returning `doc_id`, `ids`, `n_tokens` and `n_byte_tokens` (byte fallback count).

    Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD. Ties between paths
    are broken in favor of the longer last piece. `verify` decodes the ids and adds a `round_trip` column
    indicating whether the result equals the text. This always holds if the model has byte fallback and
    no normalization, even when the text contains the whitespace marker. `raw_scores` uses the stored
    scores unchanged, even for a BPE model. Does not shuffle.
    """
    model = _broadcast_model(docs_df, read_piece_model(model_path, raw_scores))

    def encode(batches: Batches) -> Batches:
        codec = _get_cached_codec(model)
        for batch in split_text_batches(batches, BATCH_BYTES):
            ids = codec.encode(batch["text"])
            offsets = ids.offsets.to_numpy().astype(np.int64)
            byte_token_positions = np.flatnonzero(codec.is_byte[ids.values.to_numpy()])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": np.diff(offsets),
            }
            columns["n_byte_tokens"] = np.diff(
                np.searchsorted(byte_token_positions, offsets)
            )
            if verify:
                columns["round_trip"] = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(columns)

    schema = (
        "doc_id bigint, ids array<int>, n_tokens bigint, n_byte_tokens bigint"
        + ", round_trip boolean" * verify
    )
    texts_df = docs_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(coalesce(string(text), '')) AS text",
    )
    return texts_df.mapInArrow(encode, schema)


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `ids`, returning `doc_id` and `text`. A null array is treated as empty.

    Whitespace markers become spaces, and the dummy prefix is removed. Control ids produce no output,
    null or out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """
    model = _broadcast_model(encoded_df, read_piece_model(model_path))

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": _get_cached_codec(model).decode(batch["ids"]),
                }
            )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id",
        "coalesce(try_cast(ids AS array<int>), array()) AS ids",
    )
    return ids_df.mapInArrow(decode, "doc_id bigint, text string")


class UnigramCodec:
    """Batch encoder and decoder for a model loaded by `read_piece_model`."""

    def __init__(self, model: SimpleNamespace):
        self._model, self._cache = model, WordCache(self._viterbi)
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self.is_byte = np.isin(np.arange(len(model.surfaces)), model.byte_ids or [])
        self._normalizer = model.rules and sentencepiece.SentencePieceProcessor(
            model_proto=model.rules
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = from_binary(self._normalize(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._model.spans_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_list_array(
            *self._cache.encode(
                to_binary(data, word_offsets), np.searchsorted(word_offsets, bounds)
            )
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        model = self._model
        ids = id_lists.flatten().fill_null(model.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
        pieces = to_list_array(
            self._surfaces.take(ids),
            lengths_to_offsets(id_lists.value_lengths().to_numpy()),
        )
        prefix = b" " * model.dummy_prefix
        contents = pc.binary_join(pieces, pa.scalar(b"")).to_pylist()
        return pa.array(
            [
                content.removeprefix(prefix).decode(errors="replace")
                for content in contents
            ],
            pa.string(),
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            normalized = (
                self._normalizer.normalize(text).encode() for text in texts.to_pylist()
            )
            return pa.array(
                [content.replace(WHITE_SPACE_MARKER, b" ") for content in normalized],
                pa.binary(),
            )
        if not self._model.dummy_prefix:
            return texts
        return pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )

    def _viterbi(self, words: pa.Array) -> pa.ListArray:
        """Return the piece ids of the highest-scoring segmentation of each word."""
        data, bounds = pad_texts(words, b"", _SEPARATOR_BYTE)
        word_starts = bounds[:-1].tolist()
        word_ends = (bounds[1:] - 1).tolist()
        best_score = array.array("d", [-math.inf]) * len(data)
        best_start = array.array("i", [0]) * len(data)
        best_piece = array.array("i", [0]) * len(data)
        for word_start in word_starts:
            best_score[word_start] = 0.0
        for edges in self._lattice(data):
            for start, end, piece, score in edges:
                score += best_score[start]
                if score > best_score[end]:
                    best_score[end], best_start[end], best_piece[end] = (
                        score,
                        start,
                        piece,
                    )

        unknown_id = self._model.unknown_id
        byte_ids = self._model.byte_ids
        ids, offsets = [], [0]
        for word_start, pos in zip(word_starts, word_ends):
            path = []
            while pos > word_start:
                if best_piece[pos] != unknown_id:
                    path.append(best_piece[pos])
                elif byte_ids:
                    path.extend(
                        byte_ids[byte] for byte in data[best_start[pos] : pos][::-1]
                    )
                elif path[-1:] != [unknown_id]:
                    path.append(unknown_id)
                pos = best_start[pos]
            ids.extend(reversed(path))
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.int32), offsets)

    def _lattice(
        self, data: np.ndarray
    ) -> Iterator[Iterator[tuple[int, int, int, float]]]:
        """Yield chunks of lattice edges as (start, end, piece id, score), sorted by start."""
        model = self._model
        char_starts = np.flatnonzero(data & 0xC0 != 0x80)
        for chunk_start in range(0, len(char_starts) - 1, _LATTICE_BYTES):
            chunk = char_starts[chunk_start : chunk_start + _LATTICE_BYTES + 1]
            starts, next_starts = chunk[:-1], chunk[1:]
            is_unknown = data[starts] != _SEPARATOR_BYTE[0]
            active = np.arange(len(starts))
            positions = starts
            states = np.zeros(len(starts), np.int32)
            edges = []
            while len(active):
                next_states = model.base[states] + data[positions]
                valid = np.flatnonzero(model.check[next_states] == states)
                active = active[valid]
                positions = positions[valid] + 1
                states = next_states[valid]
                matches = np.flatnonzero(model.piece[states] >= 0)
                start_idx = active[matches]
                ends = positions[matches]
                edges.append((starts[start_idx], ends, model.piece[states[matches]]))
                is_unknown[start_idx[ends == next_starts[start_idx]]] = False
            edges.append(
                (
                    starts[is_unknown],
                    next_starts[is_unknown],
                    np.full(is_unknown.sum(), model.unknown_id),
                )
            )
            edge_table = np.concatenate(edges, axis=1)
            edge_table = edge_table[:, np.argsort(edge_table[0], kind="stable")]
            yield zip(*edge_table.tolist(), model.scores[edge_table[2]].tolist())


def _broadcast_model(df: DataFrame, model: SimpleNamespace) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(model)


def _get_cached_codec(model: Broadcast) -> UnigramCodec:
    """Return the worker's codec, stored on the broadcast value so that it and its cache are reused across tasks."""
    if not hasattr(model.value, "codec"):
        model.value.codec = UnigramCodec(model.value)
    return model.value.codec
