"""Exact Jaccard self-join of word shingles by grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

Shingles are sorted by ascending document frequency. Two similar sets must then have a shingle in
common among their first few shingles (their prefixes). The steps are:

1. Profile each document. Shingles unique to one document are only counted, and a document whose
   prefix contains only such shingles is pruned. Identical sets are deduplicated.
2. Group the sets by prefix and size, cluster groups that share prefix shingles into locality groups
   (the `family` column), and partition these into blocks of bounded size.
3. Replicate each group to the block pairs (tiles) in which it shares a prefix shingle.
4. In each tile, apply the size and prefix filters to pairs of groups, expand the remaining pairs to
   their members, and verify those. Each task emits only a spanning forest and link counts.

Shingles are compared by 64-bit fingerprints.
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binary,
    to_list_array,
)
from filinglens.llm.chunks import (
    CHUNK_BYTES,
    ChunkedCorpus,
    count_document_frequencies,
    build_postings,
)
from filinglens.llm.components import union_components, find_connected_components
from filinglens.llm.staging import broadcast_if_small, checkpoint_to_parquet
from filinglens.llm.words import RollingHash, WordSpans
from filinglens.operators.keyed import lookup_join

# Target block size in sets. Every `SHINGLES_PER_SET` shingles in a set count as one additional set.
SETS_PER_BLOCK = 1024
SHINGLES_PER_SET = 512

_PROFILE_SCHEMA = "doc_id bigint, n_rows bigint, n_shingles bigint, digest binary, prefix array<bigint>, shared binary"
_BATCH_WORDS = 2**18


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_sets: int = SETS_PER_BLOCK,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find connected components of documents, linking those with a shingle Jaccard similarity of at least `threshold`.

    Returns one row per `doc_id` with `n_shingles`, `component_id` (the smallest id in the component)
    and `n_rows`. Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than one
    shingle forms a single shingle; a null text or one without words has no links. Rows with a null id
    are dropped, and the `n_rows` rows that share an id are deduplicated, keeping the maximum text.

    Pairs that are already connected are not verified, so a cluster of near-duplicates takes time
    linear in its size. `count_links` verifies all pairs and adds `n_links`, the number of directly
    linked documents, which takes time linear in the number of links between distinct sets.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    join = _TileJoin(Fraction(threshold).limit_denominator(10**6))
    profiles = checkpoint_to_parquet(
        _build_shingle_profiles(ChunkedCorpus(docs, chunk_bytes), shingle_words, join),
        "shingle-profiles",
    )
    sets = checkpoint_to_parquet(_deduplicate_sets(profiles), "shingle-sets")
    groups = sets.select("group_id", "n_shingles", "prefix").filter("set_id = group_id")
    shingles = profiles.filter("digest IS NOT NULL").selectExpr(
        "doc_id AS set_id", "shared"
    )

    members = checkpoint_to_parquet(
        _assign_locality_groups(sets, groups).withColumn("label", F.col("set_id")),
        "families",
    )
    if not count_links:
        members = _label_dense_clusters(members, shingles, join, block_sets)
    block_members = checkpoint_to_parquet(
        _assign_blocks_by_label(members, block_sets), "blocks"
    )
    forest = _verify(_tiles(block_members, groups, join.threshold), shingles, join)

    edges = forest.selectExpr("label AS src", "root AS dst")
    components = find_connected_components(edges).withColumnRenamed("node", "label")
    set_components = lookup_join(
        sets.join(members.select("set_id", "label"), "set_id", "left"),
        components,
        ["label"],
    )
    output_exprs = ["digest", "coalesce(component_id, label, set_id) AS component_id"]
    if count_links:
        set_components = set_components.join(
            forest.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        output_exprs.append("coalesce(n_links, 0) + copies - 1 AS n_links")
    return lookup_join(
        profiles.drop("prefix", "shared"),
        set_components.selectExpr(*output_exprs),
        ["digest"],
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *(["coalesce(n_links, 0) AS n_links"] if count_links else []),
        "n_rows",
    )


def _build_shingle_profiles(
    corpus: ChunkedCorpus, shingle_words: int, join: "_TileJoin"
) -> DataFrame:
    """Return each document's set size and, for join candidates, the set's `digest`, `prefix` and `shared` shingles."""

    def hash_shingles(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(docs["text"], fold_case=True)
        widths = np.clip(words.counts, 1, shingle_words)
        counts = words.counts - widths + 1
        doc_indices = offsets_to_row_indices(lengths_to_offsets(counts))
        return (
            RollingHash(words.hashes()).of(
                concat_ranges(words.offsets[:-1], counts), widths[doc_indices]
            ),
            doc_indices,
        )

    def profile_chunk(docs: pa.Table, frequency_levels: np.ndarray) -> pa.Table:
        unique_shingles, doc_indices, ranks = build_postings(*hash_shingles(docs))
        is_shared = frequency_levels[ranks] > 0
        sizes = np.bincount(doc_indices, minlength=len(docs))
        n_shared = np.bincount(doc_indices[is_shared], minlength=len(docs))
        prefix_lengths = join.prefix_lengths(sizes, n_shared)
        is_candidate = prefix_lengths > 0
        keep_mask = is_shared & is_candidate[doc_indices]
        sorted_keys = np.sort(
            doc_indices[keep_mask] << 40
            | frequency_levels[ranks[keep_mask]].astype(np.int64) << 32
            | ranks[keep_mask]
        )
        shingles = unique_shingles[sorted_keys & 0xFFFFFFFF]
        offsets = lengths_to_offsets(n_shared * is_candidate)
        doc_offsets = lengths_to_offsets(sizes)
        digests = [None] * len(docs)
        for row in np.flatnonzero(is_candidate):
            digests[row] = xxhash.xxh3_128_digest(
                unique_shingles[
                    ranks[doc_offsets[row] : doc_offsets[row + 1]]
                ].tobytes()
            )
        prefixes = shingles[concat_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_rows": docs["n_rows"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
                "shared": to_binary(shingles, offsets),
            }
        )

    return corpus.map(
        profile_chunk,
        _PROFILE_SCHEMA,
        corpus.ask_frequencies(
            lambda docs: count_document_frequencies(*hash_shingles(docs))
        ),
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate candidate sets and count their `copies`. The id of a set or group is its smallest `doc_id`."""
    sets = (
        profiles.filter("digest IS NOT NULL")
        .groupBy("digest", "n_shingles", "prefix")
        .agg(F.min("doc_id").alias("set_id"), F.count("*").alias("copies"))
    )
    groups = sets.groupBy("n_shingles", "prefix").agg(F.min("set_id").alias("group_id"))
    return lookup_join(sets, groups, ["n_shingles", "prefix"])


def _assign_locality_groups(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Assign each set a `family`: the smallest group id sharing one of its prefix shingles. Affects only data locality."""
    postings = groups.selectExpr("group_id", "explode(prefix) AS shingle")
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("group_id").alias("family"), F.count("*").alias("n_groups")
    )
    shared_postings = lookup_join(
        postings, shingle_stats.filter("n_groups > 1"), ["shingle"], "inner"
    )
    locality_groups = shared_postings.groupBy("group_id").agg(
        F.min("family").alias("family")
    )
    return lookup_join(sets, locality_groups, ["group_id"]).selectExpr(
        "set_id",
        "group_id",
        "copies",
        "n_shingles",
        "coalesce(family, group_id) AS family",
        f"n_shingles + {SHINGLES_PER_SET} AS weight",
    )


def _assign_blocks(
    members: DataFrame, key: Sequence[str], block_sets: int
) -> DataFrame:
    """Hash-partition the members of each key into `n_blocks` blocks of bounded weight."""
    target_weight = block_sets * SHINGLES_PER_SET
    block_counts = members.groupBy(*key).agg(
        F.ceil(F.sum("weight") / target_weight).alias("n_blocks")
    )
    bucket = F.pmod(F.xxhash64("set_id", "n_blocks"), F.col("n_blocks"))
    return lookup_join(members, block_counts, key).withColumn(
        "block", F.xxhash64(*key, bucket)
    )


def _label_dense_clusters(
    members: DataFrame, shingles: DataFrame, join: "_TileJoin", block_sets: int
) -> DataFrame:
    """Pre-cluster multi-block locality groups, setting `label` to the smallest connected set id found cheaply.

    Each iteration self-joins every block, then repartitions the resulting roots into new blocks, which
    at least halves the number of active sets. Any links missed here are found by the full join.
    """
    active = members
    while True:
        candidates = _assign_blocks(active, ["family"], block_sets)
        candidates = (
            candidates.filter("n_blocks > 1") if active is members else candidates
        )
        if not (n_candidates := candidates.count()):
            return members
        tile_members = broadcast_if_small(
            candidates.withColumn("other", F.col("block")),
            n_candidates * len(candidates.columns),
        )
        forest = _verify(tile_members, shingles, join)
        if forest.isEmpty():
            return members
        members_with_roots = lookup_join(
            members, forest.select("label", "root"), ["label"]
        )
        members = checkpoint_to_parquet(
            members_with_roots.withColumn("label", F.coalesce("root", "label")).drop(
                "root"
            ),
            "families",
        )
        active = members.join(forest.filter("set_id = root"), "set_id", "left_semi")


def _assign_blocks_by_label(members: DataFrame, block_sets: int) -> DataFrame:
    """Assign blocks, giving each label that exceeds one block (a `crowd`) dedicated blocks that need no mutual join."""
    label_weights = members.groupBy("label").agg(F.sum("weight").alias("total"))
    large_clusters = label_weights.filter(
        F.col("total") > block_sets * SHINGLES_PER_SET
    ).selectExpr("label", "label AS crowd")
    return _assign_blocks(
        lookup_join(members, large_clusters, ["label"]), ["family", "crowd"], block_sets
    )


def _tiles(
    block_members: DataFrame, groups: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replicate each member once per `other` block that may contain a match, including its own block."""
    multi_label_blocks = (
        block_members.groupBy("block")
        .agg(F.expr("min(label) < max(label) AS mixed"))
        .filter("mixed")
    )
    intra_block_members = lookup_join(
        block_members,
        multi_label_blocks.selectExpr("block", "block AS other"),
        ["block"],
        "inner",
    )

    postings = lookup_join(
        block_members.select("group_id", "block", "crowd").distinct(),
        groups,
        ["group_id"],
    ).selectExpr(
        "group_id", "block", "crowd", "n_shingles", "explode(prefix) AS shingle"
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.expr("min(block) < max(block) AS spread"), F.min("crowd").alias("main")
    )
    postings = checkpoint_to_parquet(
        lookup_join(postings, shingle_stats.filter("spread"), ["shingle"], "inner"),
        "spread-prefixes",
    )
    shingle_blocks = postings.groupBy("shingle", "block", "crowd", "main").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most")
    )
    # Keep the blocks of a shingle's `main` cluster on one side of the join, so they are never paired with each other.
    other_blocks = shingle_blocks.filter("crowd IS NULL OR crowd != main").selectExpr(
        "shingle",
        "block AS other",
        "crowd AS other_crowd",
        "least AS other_least",
        "most AS other_most",
    )
    numerator, denominator = threshold.as_integer_ratio()
    block_pairs = (
        lookup_join(shingle_blocks, other_blocks, ["shingle"], "inner")
        .filter(
            "block != other AND (crowd = other_crowd) IS NOT TRUE AND (block < other OR crowd = main)"
        )
        .filter(
            f"least * {numerator} <= other_most * {denominator} AND other_least * {numerator} <= most * {denominator}"
        )
        .selectExpr("shingle", "stack(2, block, other, other, block) AS (block, other)")
        .groupBy("shingle", "block", F.expr("pmod(other, 16) AS share"))
        .agg(F.sort_array(F.collect_list("other")).alias("others"))
    )
    # Most shingles in a prefix map to the same blocks, so deduplicate the lists before exploding them.
    target_lists = (
        lookup_join(postings, block_pairs, ["shingle", "block"], "inner")
        .select("group_id", "block", "others")
        .distinct()
    )
    target_blocks = target_lists.selectExpr(
        "group_id", "block", "explode(others) AS other"
    ).distinct()
    return intra_block_members.unionByName(
        lookup_join(block_members, target_blocks, ["group_id", "block"], "inner")
    )


def _verify(visitors: DataFrame, shingles: DataFrame, join: "_TileJoin") -> DataFrame:
    """Verify candidate pairs per tile, returning each linked set's `label`, `root` and `n_links`.

    `root` is the smallest label connected to the set within that tile.
    """
    tiles = visitors.join(shingles, "set_id").selectExpr(
        "least(block, other) AS first_block",
        "greatest(block, other) AS second_block",
        *("block", "set_id", "group_id", "label", "copies", "n_shingles", "shared"),
    )
    schema = "set_id bigint, label bigint, root bigint, n_links bigint"
    forest = tiles.groupBy("first_block", "second_block").applyInArrow(
        lambda tile: join.run(tile), schema
    )
    return checkpoint_to_parquet(forest, "links")


class _TileJoin:
    """Filters and verifies candidate pairs at a fixed Jaccard threshold, using exact integer arithmetic."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold

    def prefix_lengths(self, sizes: np.ndarray, n_shared: np.ndarray) -> np.ndarray:
        """Return the number of shared shingles in each set's prefix. Shared shingles sort after unshared ones."""
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    def run(self, tile: pa.Table) -> pa.Table:
        sizes, blocks, copies = (
            tile[name].to_numpy() for name in ("n_shingles", "block", "copies")
        )
        labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
        shingles, offsets = from_binary(tile["shared"], np.uint64)
        _, first_rows, group_indices = np.unique(
            tile["group_id"].to_numpy(), return_index=True, return_inverse=True
        )

        lengths = self.prefix_lengths(sizes, np.diff(offsets))[first_rows]
        prefixes = _build_bitsets(
            shingles[concat_ranges(offsets[first_rows], lengths)],
            lengths_to_offsets(lengths),
        )
        size_mask = self._reaches(sizes[first_rows, None], sizes[first_rows])
        left_groups, right_groups = np.nonzero(np.triu(size_mask & size_mask.T))
        candidate_mask = np.zeros_like(size_mask)
        candidate_mask[left_groups, right_groups] = candidate_mask[
            right_groups, left_groups
        ] = (_count_overlaps(prefixes, left_groups, right_groups) > 0)

        order = (
            np.arange(len(tile))
            if tile["first_block"][0] == tile["second_block"][0]
            else blocks
        )
        left, right = np.nonzero(
            candidate_mask[group_indices][:, group_indices]
            & (order[:, None] < order)
            & (label_indices[:, None] != label_indices)
        )
        overlaps = _count_overlaps(_build_bitsets(shingles, offsets), left, right)
        is_match = self._reaches(overlaps, sizes[left] + sizes[right] - overlaps)
        left, right = left[is_match], right[is_match]

        n_links = np.bincount(left, copies[right], len(tile)) + np.bincount(
            right, copies[left], len(tile)
        )
        roots = labels[
            union_components(
                np.arange(len(labels)), label_indices[left], label_indices[right]
            )[label_indices]
        ]
        columns = {
            "set_id": tile["set_id"],
            "label": tile["label"],
            "root": roots,
            "n_links": n_links.astype(np.int64),
        }
        return pa.table(columns).filter(n_links > 0)

    def _reaches(self, part: np.ndarray, total: np.ndarray) -> np.ndarray:
        return part * self.threshold.denominator >= total * self.threshold.numerator


def _build_bitsets(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each set as a bitset row, with one bit per distinct shingle in the input."""
    unique_shingles, bit_indices = np.unique(shingles, return_inverse=True)
    n_words = len(unique_shingles) // 64 + 1
    bits = np.zeros((len(offsets) - 1) * n_words, np.uint64)
    np.add.at(
        bits,
        offsets_to_row_indices(offsets) * n_words + bit_indices // 64,
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bits.reshape(-1, n_words)


def _count_overlaps(
    bitsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of bitsets indexed by `left` and `right`."""
    overlaps = np.empty(len(left), np.int64)
    batch_size = max(1, _BATCH_WORDS // bitsets.shape[1])
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        overlaps[batch] = np.bitwise_count(
            bitsets[left[batch]] & bitsets[right[batch]]
        ).sum(axis=1)
    return overlaps
