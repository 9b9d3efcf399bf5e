"""Executor-side tokenization, with a cache so that frequent words are encoded only once."""

import itertools
import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from filinglens.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    pad_texts,
    slice_by_bytes,
    to_binary,
    to_list_array,
)
from filinglens.llm.words import WHITE_SPACE

# Bytes of text encoded per batch; large enough to amortize the cost of scanning the cache.
BATCH_BYTES = 8 * 2**20
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 48
# Storage type of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 2**15
_WORDS_PER_LINE = 64
_PROBE_TEXT = " One two,\tTHREE?!\n\n42nd  it's\x0b.\x0c. e.g. (straße) café-au-lait x1 a_b www.example.com/a&b! \r"
_PLAIN_WORD_PATTERN = "^ ?[a-zß-öø-ÿ]+$"
_CASE_FOLD_TABLE = bytes(
    ord(" ") if byte in WHITE_SPACE else byte for byte in range(256)
).lower()
# Byte classes. Apostrophes (which may attach to the next letter) and non-ASCII bytes are left unclassified.
_LETTER, _SIGN, _SPACE = 1, 2, 4
_CHAR_CLASSES = {" ": _SPACE} | dict.fromkeys(string.ascii_letters, _LETTER)
_CHAR_CLASSES |= dict.fromkeys(
    string.digits + string.punctuation.replace("'", ""), _SIGN
)
_BYTE_CLASS_TABLE = bytes(_CHAR_CLASSES.get(chr(byte), 0) for byte in range(256))
# Lowest UTF-8 lead byte of any combining mark.
_FIRST_ACCENT_BYTE = 0xCC


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """LFU cache around `encode`, a function that maps words to lists of token ids."""

    def __init__(
        self, encode: Callable[[pa.Array], pa.Array], capacity: int = WORD_CACHE_SIZE
    ):
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> RaggedArray:
        """Return the token ids of pre-split texts, given their flattened words and per-text offsets."""
        n_cached = len(self._words)
        dict_array = pa.concat_arrays(
            [self._words, words.cast(pa.binary())]
        ).dictionary_encode()
        misses = dict_array.dictionary[n_cached:]
        word_indices = dict_array.indices[n_cached:]
        ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._encode(misses[rows])
                    for rows in slice_by_bytes(misses, _SLICE_BYTES)
                ),
            ]
        )

        counts = np.bincount(word_indices.to_numpy(), minlength=len(ids))
        counts[:n_cached] += self._uses
        keep_idx = np.flatnonzero(
            pc.binary_length(dict_array.dictionary).to_numpy() <= MAX_CACHED_WORD_LENGTH
        )
        keep_idx = np.sort(
            keep_idx[np.argsort(-counts[keep_idx], kind="stable")[: self._capacity]]
        )
        self._words, self._ids, self._uses = (
            dict_array.dictionary.take(keep_idx),
            ids.take(keep_idx),
            counts[keep_idx],
        )

        ids_per_word = ids.take(word_indices)
        return ids_per_word.values.to_numpy(), ids_per_word.offsets.to_numpy()[
            offsets
        ].astype(np.int64)


class BroadcastTokenizer:
    """A `tokenizers` definition that is read on the driver and broadcast for use in tasks.

    Special token strings in the text are encoded as special tokens unless `literal_specials` is set.
    Each worker caches the token ids of up to `cached` words.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        literal_specials: bool = False,
        cached: int = WORD_CACHE_SIZE,
    ):
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._literal_specials = literal_specials
        self._cached = cached

    def encode(self, texts: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text followed by `end_id`. Null texts are treated as empty."""
        # Workers reuse broadcast values across tasks, so the encoder and its cache stored here are reused too.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _build_encoder(
                state["definition"], self._literal_specials, self._cached
            )
        ids, offsets = state["encoder"](texts.fill_null(""))
        return np.insert(
            ids.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))


def _build_encoder(
    definition: str, literal_specials: bool, cached: int
) -> Callable[[pa.Array], RaggedArray]:
    """Return the most cache-friendly encoding strategy that reproduces the tokenizer's ids on a probe text.

    Encoding whole texts always works. Encoding by word works if the tokenizer discards whitespace.
    Encoding by lowercase run yields the fewest distinct words, and works if the tokenizer also folds case,
    splits letters from digits and punctuation, and uses an end-of-word suffix.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = literal_specials
    special_tokens = [
        token.content.encode().lower()
        for token in tokenizer.get_added_tokens_decoder().values()
    ]
    word_cache = WordCache(lambda words: _encode_each(tokenizer, words), cached)
    run_cache = WordCache(_build_batched_word_encoder(tokenizer), cached)

    def encode_texts(texts: pa.Array) -> RaggedArray:
        ids = pa.concat_arrays(
            [
                _encode_each(tokenizer, texts[rows])
                for rows in slice_by_bytes(texts, _SLICE_BYTES)
            ]
        )
        return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)

    def encode_words(texts: pa.Array) -> RaggedArray:
        words = pc.ascii_split_whitespace(texts)
        return word_cache.encode(words.values, words.offsets.to_numpy())

    def encode_runs(texts: pa.Array) -> RaggedArray:
        data, bounds = pad_texts(texts, b" ", b"")
        folded = bytearray(data).translate(_CASE_FOLD_TABLE)
        if any(token in folded for token in special_tokens):
            return encode_words(texts)
        folded, classes = np.frombuffer(folded, np.uint8), np.frombuffer(
            folded.translate(_BYTE_CLASS_TABLE), np.uint8
        )
        # Preserve case before a possible combining mark: uppercase and lowercase letters may compose differently.
        accented = np.flatnonzero(data >= _FIRST_ACCENT_BYTE) - 1
        folded[accented] = data[accented]
        is_boundary = np.append(classes == _SPACE, True)
        is_boundary[1:-1] |= classes[1:] + classes[:-1] == _LETTER + _SIGN
        run_offsets = np.flatnonzero(is_boundary)
        return run_cache.encode(
            to_binary(folded, run_offsets), np.searchsorted(run_offsets, bounds)
        )

    probe = pa.array([_PROBE_TEXT])
    return next(
        fn
        for fn in (encode_runs, encode_words, encode_texts)
        if np.array_equal(fn(probe)[0], encode_texts(probe)[0])
    )


def _build_batched_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build an equivalent of `_encode_each` that encodes plain lowercase words in batches, skipping normalization."""
    bare_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    bare_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ()
    word_end_ids = np.array(
        [id_ for token, id_ in tokenizer.get_vocab().items() if token.endswith(suffix)],
        np.int32,
    )

    def encode(runs: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(runs.view(pa.string()), _PLAIN_WORD_PATTERN)
        plain = runs.filter(is_plain)
        lines = pc.binary_join(
            to_list_array(plain, [*range(0, len(plain), _WORDS_PER_LINE), len(plain)]),
            b" ",
        )
        ids = _encode_each(bare_tokenizer, lines).values
        word_ends = np.flatnonzero(np.isin(ids.to_numpy(), word_end_ids)) + 1
        if len(word_ends) != len(plain):
            return _encode_each(tokenizer, runs)
        non_plain_ids = _encode_each(tokenizer, runs.filter(pc.invert(is_plain)))
        encoded = pa.concat_arrays(
            [non_plain_ids, to_list_array(ids, np.append(0, word_ends))]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(is_plain)))

    return encode


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    strings = [
        content.decode(errors="replace")
        for content in texts.cast(pa.binary()).to_pylist()
    ]
    ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ]
    return to_list_array(
        np.fromiter(itertools.chain.from_iterable(ids), np.int32),
        lengths_to_offsets(list(map(len, ids))),
    )
