"""Find and remove exact and near-duplicate passages across documents using seed-chain-align.

1. Every n-gram of `seed_words` words is a seed, and is joined to its first occurrence in the corpus (its
   origin). Even a passage shared by a third of all documents therefore costs only one match per document.
2. A span whose seeds have non-contiguous origins, as in frequent lines and templates, also becomes a long
   seed, at several lengths up to `min_words`. It maps to the first document that contains the whole span.
3. The matches between a document and one source are chained with gap costs; see `chaining`.
4. Each chain, however short, is aligned with the words of its source.

An exact duplicate of `min_words` words is found at any position. A near-duplicate is aligned if its source
is the origin of at least one of its unchanged seeds, of any length. A passage of n words with e edits has at
least `n + 1 - (e + 1) * seed_words` unchanged short seeds.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.llm.arrays import (
    Batches,
    RaggedArray,
    mark_group_starts,
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_bytes,
    concat_ranges,
    to_binary,
)
from filinglens.llm.chaining import align_chain, chain_matches
from filinglens.llm.chunks import (
    CHUNK_BYTES,
    ChunkedCorpus,
    LookupRequest,
    count_document_frequencies,
)
from filinglens.llm.staging import broadcast_if_small, checkpoint_to_parquet
from filinglens.llm.words import RollingHash, WordSpans
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.sources.files import temporary_folder

_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("word", "<i4")])
_CANDIDATE_NUMERIC_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "first",
    "source_first",
    "source_words",
)
_CANDIDATE_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _CANDIDATE_NUMERIC_COLUMNS),
        "matches binary",
        "codes binary",
    ]
)
_PASSAGE_COLUMNS = (
    "doc_id",
    "source_doc_id",
    "start",
    "end",
    "source_start",
    "source_end",
    "n_edits",
)
# Candidates per prefilter batch, and slots in each candidate's bigram hash table (must be a power of two).
_ALIGNED_ROWS, _PAIR_SLOTS = 256, 4096

# The unique fingerprints of a set of n-grams, then each n-gram's index into them, start and length.
_Runs = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PassageRules:
    """Matching thresholds. A passage has at least `min_words` words and at most `1 - min_identity` edits per word."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 0.1
    max_gap: int = 64

    def __post_init__(self):
        if not 0 < self.min_identity < 1 or not 0 < self.seed_words <= self.min_words:
            raise ValueError(
                "min_identity must lie between 0 and 1, and a passage must hold a seed"
            )

    @property
    def stretch_words(self) -> list[int]:
        """The long seed lengths, obtained by repeatedly halving `min_words`."""
        lengths = {
            math.ceil(self.min_words / 2**exponent)
            for exponent in range(self.min_words.bit_length())
        }
        return sorted(length for length in lengths if length > self.seed_words)


def find_repeated_passages(
    docs_df: DataFrame,
    rules: PassageRules = PassageRules(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find the passages in each document that duplicate a passage in a document with a smaller id.

    Returns `doc_id`, `source_doc_id`, the half-open word ranges [`start`, `end`) and [`source_start`,
    `source_end`), and `n_edits`. Passages can overlap. Words are split on ASCII whitespace, with A to Z
    lowercased; null text is treated as empty. Repeats within one document are ignored. Rows with a
    null id are dropped, and rows sharing an id are deduplicated to the lexicographically greatest
    text, which `text_hash` identifies.
    """
    corpus = ChunkedCorpus(docs_df, chunk_bytes)
    # The intermediate tables are larger than the input texts, so delete them as soon as the passages are written.
    with temporary_folder(docs_df.sparkSession) as temp_dir:
        candidates_df = _candidates(corpus, rules, temp_dir)
        encoded_df = _encode_candidate_documents(docs_df, candidates_df, temp_dir)
        sources_df = encoded_df.filter("is_source").selectExpr(
            "doc_id AS source_doc_id", "codes AS whole"
        )
        # Process the sources in two hash buckets to halve the peak shuffle size on disk.
        bucket_filters = (
            f"pmod(xxhash64(source_doc_id), 2) = {bucket}" for bucket in range(2)
        )
        first_df, second_df = (
            _align_candidates(
                candidates_df.filter(condition),
                sources_df.filter(condition),
                rules,
                temp_dir,
            )
            for condition in bucket_filters
        )
        return checkpoint_to_parquet(
            lookup_join(
                first_df.union(second_df).distinct(),
                encoded_df.select("doc_id", "text_hash"),
                ["doc_id"],
            ),
            "passages",
        )


def remove_passages(
    docs_df: DataFrame,
    passages: DataFrame,
    report: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the passages returned by `find_repeated_passages` from the `text` column of `docs_df`.

    Each passage is removed along with its trailing whitespace. Other columns and texts without
    passages, including nulls, are unchanged. `report` names a column to add or replace with the row's
    passages. `drop_emptied` drops rows whose words are all removed.
    """
    passage_struct = F.struct(
        "start", "end", "source_doc_id", "source_start", "source_end", "n_edits"
    )
    doc_passages_df = passages.groupBy("doc_id", "text_hash").agg(
        F.sort_array(F.collect_list(passage_struct)).alias("found")
    )
    nested_df = docs_df.select(F.struct("*").alias("row"))
    doc_passages_df = broadcast_if_small(
        doc_passages_df, passages.count() * len(_PASSAGE_COLUMNS)
    )
    joined_df = nested_df.join(doc_passages_df, F.expr("row.doc_id = doc_id"), "left")
    has_passages = F.expr("found IS NOT NULL AND xxhash64(row.text) = text_hash")
    row_passages = F.when(has_passages, F.col("found")).otherwise(F.array())
    # Marked nondeterministic only to stop the filter below from evaluating the UDF a second time.
    strip_udf = F.arrow_udf(_strip_passages, "string").asNondeterministic()
    stripped_text = strip_udf(
        F.when(has_passages, F.expr("string(row.text)")), row_passages
    )
    result_df = joined_df.select(
        "row", row_passages.alias("found"), stripped_text.alias("rest")
    )
    if drop_emptied:
        result_df = result_df.filter(
            (F.size("found") == 0) | F.col("rest").rlike(r"\S")
        )
    columns = {name: F.col("row")[name] for name in docs_df.columns}
    columns |= {"text": F.expr("IF(size(found) > 0, rest, row.text)")} | (
        {report: F.col("found")} if report else {}
    )
    return result_df.select(*(column.alias(name) for name, column in columns.items()))


class _SeedIndex:
    """Index of the seeds in one chunk of documents. Word positions are relative to the start of the chunk."""

    def __init__(self, docs: pa.Table, rules: PassageRules):
        words = WordSpans(docs["text"], fold_case=True)
        hashes = words.hashes()
        self._rules = rules
        self._doc_ids = docs["doc_id"].to_numpy()
        self._offsets = words.offsets
        self._doc = offsets_to_row_indices(words.offsets)
        self._remaining = words.remaining()
        self._codes = hashes.astype(np.uint32)
        self._fingerprints = RollingHash(hashes)
        self._starts = np.flatnonzero(self._remaining >= rules.seed_words)
        self._keys = self._fingerprints.of(self._starts, rules.seed_words)

    def counts(self) -> LookupRequest:
        return count_document_frequencies(self._keys, self._doc[self._starts])

    def first_places(
        self, frequency_levels: np.ndarray, origins: np.ndarray | None = None
    ) -> LookupRequest:
        """Return the first position in the chunk of each shared seed or, if `origins` is given, of each long seed."""
        unique_keys, key_idx, starts, _ = self._shared(frequency_levels)
        if origins is not None:
            unique_keys, key_idx, starts, _ = self._pieced(
                starts, origins.view(_POSITION_DTYPE)[key_idx]
            )
        first_positions = np.full(len(unique_keys), len(self._doc))
        np.minimum.at(first_positions, key_idx, starts)
        doc_idx = self._doc[first_positions]
        return unique_keys, _build_positions(
            self._doc_ids[doc_idx], first_positions - self._offsets[doc_idx]
        )

    def candidates(self, *lookup_results: np.ndarray) -> pa.Table:
        """Return one row per run of nearby matches with one source, with word `codes` for `max_gap` more on each side."""
        max_gap = self._rules.max_gap
        pair_id, source_id, start, source_start, length = self._matches(*lookup_results)
        run_starts = np.flatnonzero(
            mark_group_starts(pair_id) | (start - np.roll(start + length, 1) > max_gap)
        )
        doc_idx = self._doc[start[run_starts]]
        run_offsets = np.append(run_starts, len(pair_id))
        window_start = np.maximum(start[run_starts] - max_gap, self._offsets[doc_idx])
        n_words = (
            np.minimum(
                np.maximum.reduceat(start + length, run_starts) + max_gap,
                self._offsets[doc_idx + 1],
            )
            - window_start
        )
        source_window_start = np.maximum(
            np.minimum.reduceat(source_start, run_starts) - max_gap, 0
        )
        n_source_words = (
            np.maximum.reduceat(source_start + length, run_starts)
            + max_gap
            - source_window_start
        )

        numeric_cols = (
            self._doc_ids[doc_idx],
            source_id[run_starts],
            window_start - self._offsets[doc_idx],
            source_window_start,
            n_source_words,
        )
        run_idx = offsets_to_row_indices(run_offsets)
        matches = np.column_stack(
            [
                start - window_start[run_idx],
                source_start - source_window_start[run_idx],
                length,
            ]
        )
        codes = to_binary(
            self._codes[concat_ranges(window_start, n_words)],
            lengths_to_offsets(n_words),
        )
        return pa.table(
            [*numeric_cols, to_binary(matches.ravel(), 3 * run_offsets), codes],
            [*_CANDIDATE_NUMERIC_COLUMNS, "matches", "codes"],
        )

    def _shared(self, frequency_levels: np.ndarray) -> _Runs:
        """Return the seeds that also occur in other documents."""
        unique_keys, key_idx = np.unique(self._keys, return_inverse=True)
        is_shared = frequency_levels > 0
        shared_idx = np.flatnonzero(is_shared[key_idx])
        lengths = np.full(len(shared_idx), self._rules.seed_words)
        return (
            unique_keys[is_shared],
            lengths_to_offsets(is_shared)[key_idx[shared_idx]],
            self._starts[shared_idx],
            lengths,
        )

    def _pieced(self, shared_starts: np.ndarray, origins: np.ndarray) -> _Runs:
        """Return the long seeds: spans of shared seeds whose origins are not contiguous.

        Any other span first occurs where its seeds do, so it needs no lookup.
        """
        fragment_id = np.cumsum(
            mark_group_starts(origins["doc_id"], origins["word"] - shared_starts)
        )
        lengths = np.array(self._rules.stretch_words, np.int64)
        is_fragmented = np.zeros((len(lengths), len(shared_starts)), bool)
        for length_idx, step in enumerate(lengths - self._rules.seed_words):
            is_fragmented[length_idx, :-step] = (
                shared_starts[step:] - shared_starts[:-step] == step
            ) & (fragment_id[step:] != fragment_id[:-step])
        length_idx, seed_idx = np.nonzero(
            is_fragmented & (self._remaining[shared_starts] >= lengths[:, None])
        )
        unique_keys, key_idx = np.unique(
            self._fingerprints.of(shared_starts[seed_idx], lengths[length_idx]),
            return_inverse=True,
        )
        return unique_keys, key_idx, shared_starts[seed_idx], lengths[length_idx]

    def _matches(
        self,
        frequency_levels: np.ndarray,
        origins: np.ndarray,
        long_seed_origins: np.ndarray,
    ) -> np.ndarray:
        """Merge seeds into maximal exact matches, sorted by (document, source) pair and then by start."""
        unique_keys, key_idx, start, length = self._shared(frequency_levels)
        _, long_key_idx, *long_seeds = self._pieced(
            start, origins.view(_POSITION_DTYPE)[key_idx]
        )
        key_idx, start, length = np.hstack(
            [[key_idx, start, length], [len(unique_keys) + long_key_idx, *long_seeds]]
        )
        origin = np.concatenate([origins, long_seed_origins]).view(_POSITION_DTYPE)[
            key_idx
        ]
        seeds = np.stack(
            [self._doc[start], origin["doc_id"], start, origin["word"], length, key_idx]
        )
        seeds = seeds[:, origin["doc_id"] < self._doc_ids[self._doc[start]]]

        # Where a seed overlaps itself in periodic text, keep only the outer occurrences, which cover the inner ones.
        doc_idx, source_id, start, source_start, length, key_idx = seeds = seeds[
            :, np.argsort(seeds[5] << 32 | seeds[2])
        ]
        is_first = mark_group_starts(key_idx, start // length)
        doc_idx, source_id, start, source_start, length = seeds = seeds[
            :5, is_first | np.roll(is_first, -1)
        ]

        # Merge adjacent or overlapping seeds on the same diagonal into one match.
        order = np.lexsort((start, source_start - start, source_id, doc_idx))
        doc_idx, source_id, start, source_start, length = seeds[:, order]
        pair_id = np.cumsum(mark_group_starts(doc_idx, source_id))
        end = start + length
        first_seed_idx = np.flatnonzero(
            start
            > _get_max_preceding_end(
                end, mark_group_starts(pair_id, source_start - start)
            )
        )
        matches = np.stack([pair_id, source_id, start, source_start, length])[
            :, first_seed_idx
        ]
        matches[4] = np.maximum.reduceat(end, first_seed_idx) - start[first_seed_idx]

        # Drop redundant matches that are contained in another match with the same source.
        pair_id, _, start, _, length = matches = matches[
            :, np.lexsort((-matches[4], matches[2], matches[0]))
        ]
        return matches[
            :,
            start + length
            > _get_max_preceding_end(start + length, mark_group_starts(pair_id)),
        ]


def _get_max_preceding_end(ends: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    """Return the maximum end over the preceding rows in each group, or -1 for a group's first row."""
    group_offset = np.cumsum(is_first) << 32
    return np.where(
        is_first,
        -1,
        np.roll(np.maximum.accumulate(ends + group_offset) - group_offset, 1),
    )


def _build_positions(doc_ids: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    positions = np.empty(len(doc_ids), _POSITION_DTYPE)
    positions["doc_id"], positions["word"] = doc_ids, word_indices
    return positions


def _get_earliest_positions(places: np.ndarray, starts: np.ndarray) -> np.ndarray:
    doc_ids = np.minimum.reduceat(places["doc_id"], starts)
    in_first_doc = places["doc_id"] == np.repeat(
        doc_ids, np.diff(starts, append=len(places))
    )
    return _build_positions(
        doc_ids,
        np.minimum.reduceat(np.where(in_first_doc, places["word"], 2**31 - 1), starts),
    )


def _rows_to_columns(
    names: tuple[str, ...], rows: list[tuple]
) -> dict[str, np.ndarray]:
    return dict(zip(names, np.array(rows, np.int64).reshape(-1, len(names)).T))


def _candidates(corpus: ChunkedCorpus, rules: PassageRules, temp_dir: str) -> DataFrame:
    # Checkpoint each result so that only one lookup's shuffle files are on disk at a time.
    levels_df = checkpoint_to_parquet(
        corpus.ask_frequencies(lambda chunk: _SeedIndex(chunk, rules).counts()),
        "seed-levels",
        temp_dir,
    )
    lookup_dfs = [levels_df]
    for checkpoint_name in ("seed-origins", "stretch-origins"):
        origins_df = corpus.ask(
            lambda chunk, *results: _SeedIndex(chunk, rules).first_places(*results),
            _POSITION_DTYPE,
            _get_earliest_positions,
            *lookup_dfs,
        )
        lookup_dfs.append(checkpoint_to_parquet(origins_df, checkpoint_name, temp_dir))
    candidates_df = corpus.map(
        lambda chunk, *results: _SeedIndex(chunk, rules).candidates(*results),
        _CANDIDATE_SCHEMA,
        *lookup_dfs,
    )
    return checkpoint_to_parquet(candidates_df, "candidates", temp_dir)


def _encode_candidate_documents(
    docs_df: DataFrame, candidates_df: DataFrame, temp_dir: str
) -> DataFrame:
    """Return each candidate document's `text_hash` and, where `is_source`, its four-byte word hashes as `codes`."""
    roles_df = candidates_df.selectExpr(
        "stack(2, doc_id, false, source_doc_id, true) AS (doc_id, is_source)"
    )
    ids_df = checkpoint_to_parquet(
        roles_df.groupBy("doc_id").agg(F.max("is_source").alias("is_source")),
        "candidate-ids",
        temp_dir,
    )
    texts_df = docs_df.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    texts_df = deduplicate_by_key(
        texts_df.join(broadcast_if_small(ids_df, ids_df.count()), "doc_id"),
        ["doc_id"],
        ["text DESC"],
    )
    codes = F.arrow_udf(_hash_words, "binary")(F.expr("IF(is_source, text, '')")).alias(
        "codes"
    )
    encoded_df = texts_df.select(
        "doc_id", "is_source", F.xxhash64("text").alias("text_hash"), codes
    )
    return checkpoint_to_parquet(encoded_df, "word-codes", temp_dir)


def _hash_words(texts: pa.Array) -> pa.Array:
    batches = (
        WordSpans(texts[rows], fold_case=True)
        for rows in slice_by_bytes(texts, CHUNK_BYTES)
    )
    return pa.concat_arrays(
        [
            to_binary(words.hashes().astype(np.uint32), words.offsets)
            for words in batches
        ]
    )


def _align_candidates(
    candidates_df: DataFrame, sources_df: DataFrame, rules: PassageRules, temp_dir: str
) -> DataFrame:
    excerpts_df = lookup_join(candidates_df, sources_df, ["source_doc_id"]).selectExpr(
        "* EXCEPT (whole)",
        "substring(whole, int(4 * source_first + 1), int(4 * source_words)) AS source_codes",
    )
    schema = ", ".join(f"{name} bigint" for name in _PASSAGE_COLUMNS)
    return checkpoint_to_parquet(
        excerpts_df.mapInArrow(lambda batches: _align_batches(batches, rules), schema),
        "aligned",
        temp_dir,
    )


def _align_batches(batches: Batches, rules: PassageRules) -> Batches:
    edit_cost = 1 / (1 - rules.min_identity)
    for batch in (
        input_batch[i : i + _ALIGNED_ROWS]
        for input_batch in batches
        for i in range(0, len(input_batch), _ALIGNED_ROWS)
    ):
        passages = []
        numeric_rows = np.column_stack(
            [batch[name].to_numpy() for name in _CANDIDATE_NUMERIC_COLUMNS]
        )
        ragged_arrays = [
            from_binary(batch[name], np.uint32)
            for name in ("codes", "source_codes", "matches")
        ]
        for row in np.flatnonzero(_may_share_passage(*ragged_arrays[:2], rules)):
            doc_id, source_doc_id, window_start, source_window_start, _ = numeric_rows[
                row
            ].tolist()
            codes, source_codes, matches = (
                values[offsets[row] : offsets[row + 1]]
                for values, offsets in ragged_arrays
            )
            codes = codes.tolist()
            source_codes = source_codes.tolist()
            matches = matches.view(np.int64).reshape(-1, 3).tolist()
            for chain in chain_matches(
                matches, rules.gap_cost, rules.max_gap, rules.seed_words - 1
            ):
                for start, end, *source_span, n_edits in align_chain(
                    codes, source_codes, chain, edit_cost, rules.max_gap
                ):
                    if end - start >= rules.min_words:
                        source_span = [source_window_start + pos for pos in source_span]
                        passages.append(
                            (
                                doc_id,
                                source_doc_id,
                                window_start + start,
                                window_start + end,
                                *source_span,
                                n_edits,
                            )
                        )
        yield pa.record_batch(_rows_to_columns(_PASSAGE_COLUMNS, passages))


def _may_share_passage(
    texts: RaggedArray, sources: RaggedArray, rules: PassageRules
) -> np.ndarray:
    """Prefilter rows by shared word bigrams, returning False only if no alignment can produce a passage.

    Each edit changes at most two bigrams. Hash collisions and bigrams that span two rows can only
    increase the count, so there are no false negatives.
    """

    def hash_bigrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        table_offsets = np.repeat(
            np.arange(len(offsets) - 1, dtype=np.uint32) * _PAIR_SLOTS, np.diff(offsets)
        )
        return table_offsets | (3 * codes + np.roll(codes, -1)) & (_PAIR_SLOTS - 1)

    starts = texts[1][:-1]
    in_source = np.zeros(len(starts) * _PAIR_SLOTS, bool)
    in_source[hash_bigrams(*sources)] = True
    min_shared_bigrams = math.floor(rules.min_words * (2 * rules.min_identity - 1)) - 1
    return (
        np.add.reduceat(in_source[hash_bigrams(*texts)], starts, dtype=np.int32)
        >= min_shared_bigrams
    )


def _strip_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
    """Return each text with its passages removed. Passages must be sorted by ascending start."""
    results = []
    for rows in slice_by_bytes(texts, CHUNK_BYTES):
        words = WordSpans(texts[rows], fold_case=False)
        for doc_idx, doc_passages in enumerate(passages[rows].to_pylist()):
            pos = words.bounds[doc_idx]
            end = words.bounds[doc_idx + 1] - 1
            parts = []
            starts = words.starts[words.offsets[doc_idx] : words.offsets[doc_idx + 1]]
            for passage in doc_passages:
                parts.append(words.data[pos : starts[passage["start"]]])
                pos = max(
                    pos, starts[passage["end"]] if passage["end"] < len(starts) else end
                )
            results.append(b"".join([*parts, words.data[pos:end]]))
    return pa.array(results, pa.binary()).view(pa.string())
