"""Build fuzzy passages from exact matches between two texts using collinear chaining and alignment."""

import bisect
import math
from collections.abc import Iterator, Sequence

# (start in the later text, start in the source, length), all measured in words.
Match = tuple[int, int, int]
# (start, end, source start, source end, edit count). Offsets are in words and ends are exclusive.
Passage = tuple[int, int, int, int, int]

# Stop extending an alignment once its score drops below the best by more than the cost of this many edits.
_X_DROP_EDITS = 4


def chain_matches(
    matches: Sequence[Match], gap_cost: float, max_gap: int, max_overlap: int
) -> Iterator[list[Match]]:
    """Group matches, sorted by ascending start, into collinear chains and yield the best chain first.

    A chain's score is its number of matched words minus `gap_cost` per word skipped in either text.
    The gap cost separates into one term for each of the two matches, so the best predecessor is a
    prefix maximum over source positions, maintained in a Fenwick tree while sweeping the later text
    (Abouelhoda and Ohlebusch, 2005). Adjacent matches may overlap by `max_overlap` words, which must
    be less than the length of any match. Chains are split at gaps longer than `max_gap`.
    """
    ends = [
        (start + length - max_overlap, source_start + length - max_overlap)
        for start, source_start, length in matches
    ]
    pending = sorted(range(len(matches)), key=ends.__getitem__, reverse=True)
    source_ends = sorted({source_end for _, source_end in ends})
    tree = _MaxFenwickTree(len(source_ends))
    scores, predecessors = [], []
    for start, source_start, length in matches:
        while pending and ends[pending[-1]][0] <= start:
            ended_idx = pending.pop()
            rank = bisect.bisect_left(source_ends, ends[ended_idx][1])
            tree.raise_to(
                rank, (scores[ended_idx] + gap_cost * sum(ends[ended_idx]), ended_idx)
            )
        best_score, predecessor = tree.maximum(
            bisect.bisect_right(source_ends, source_start)
        )
        gain = best_score - gap_cost * (start + source_start)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else None)

    visited = set()
    for match_idx in sorted(range(len(matches)), key=scores.__getitem__, reverse=True):
        chain = []
        while match_idx is not None and match_idx not in visited:
            start, source_start, length = matches[match_idx]
            if (
                chain
                and max(chain[-1][0] - start, chain[-1][1] - source_start) - length
                > max_gap
            ):
                yield chain[::-1]
                chain = []
            chain.append(matches[match_idx])
            visited.add(match_idx)
            match_idx = predecessors[match_idx]
        if chain:
            yield chain[::-1]


class _MaxFenwickTree:
    """Fenwick tree for prefix-maximum queries over (score, match index) entries."""

    _NOTHING = (-math.inf, -1)

    def __init__(self, size: int):
        self._nodes = [self._NOTHING] * (size + 1)

    def raise_to(self, index: int, entry: tuple[float, int]) -> None:
        node = index + 1
        while node < len(self._nodes) and self._nodes[node] < entry:
            self._nodes[node] = entry
            node += node & -node

    def maximum(self, prefix_length: int) -> tuple[float, int]:
        """Return the maximum entry in the first `prefix_length` positions."""
        best = self._NOTHING
        while prefix_length:
            best = max(best, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def align_chain(
    text: list, source: list, chain: Sequence[Match], edit_cost: float, reach: int
) -> Iterator[Passage]:
    """Yield the passages along a chain whose word count exceeds `edit_cost` times their edit count.

    Matches are verified word by word, the gaps between them are aligned by edit distance, and each
    passage is extended at both ends by up to `reach` words.
    """
    blocks, pos, source_pos = [], 0, 0
    for start, source_start, length in chain:
        overlap = max(pos - start, source_pos - source_start, 0)
        if (
            overlap < length
            and text[start : start + length]
            == source[source_start : source_start + length]
        ):
            gap_edits = (
                _edit_distance(
                    text[pos : start + overlap],
                    source[source_pos : source_start + overlap],
                )
                if blocks
                else 0
            )
            pos = start + length
            source_pos = source_start + length
            blocks.append(
                (start + overlap, pos, source_start + overlap, source_pos, gap_edits)
            )

    for start, end, source_start, source_end, edits in _merge_exact_blocks(
        blocks, edit_cost
    ):
        left_context = (
            text[max(start - reach, 0) : start][::-1],
            source[max(source_start - reach, 0) : source_start][::-1],
        )
        n_left, n_source_left, left_edits = _extend_alignment(*left_context, edit_cost)
        right_context = text[end : end + reach], source[source_end : source_end + reach]
        n_right, n_source_right, right_edits = _extend_alignment(
            *right_context, edit_cost
        )
        edits += left_edits + right_edits
        yield start - n_left, end + n_right, source_start - n_source_left, source_end + n_source_right, edits


def _merge_exact_blocks(blocks: list[Passage], edit_cost: float) -> Iterator[Passage]:
    """Merge consecutive exact blocks where that improves the score. Each block holds its preceding gap's edit count."""
    first = 0
    while first < len(blocks):
        start, end, source_start, _, _ = blocks[first]
        best_score = end - start
        last = first
        best_edits = 0
        edits = 0
        for i in range(first + 1, len(blocks)):
            edits += blocks[i][4]
            if blocks[i][0] - start < edit_cost * edits:
                break
            score = blocks[i][1] - start - edit_cost * edits
            if score > best_score:
                best_score, last, best_edits = score, i, edits
        yield start, blocks[last][1], source_start, blocks[last][3], best_edits
        first = last + 1


def _edit_distance(text: list, source: list) -> int:
    target_diagonal = len(source) - len(text)
    return next(
        edits
        for edits, wavefront in enumerate(_iter_wavefronts(text, source))
        if wavefront.get(target_diagonal) == len(text)
    )


def _extend_alignment(
    text: list, source: list, edit_cost: float
) -> tuple[int, int, int]:
    """Return the best prefix alignment as (text words consumed, source words consumed, edit count)."""
    best_score, best_alignment = 0, (0, 0, 0)
    for edits, wavefront in enumerate(_iter_wavefronts(text, source)):
        diagonal = max(wavefront, key=wavefront.get)
        score = wavefront[diagonal] - edit_cost * edits
        if score > best_score:
            best_score = score
            best_alignment = (
                wavefront[diagonal],
                wavefront[diagonal] + diagonal,
                edits,
            )
        if (
            wavefront[diagonal] == len(text)
            or score < best_score - _X_DROP_EDITS * edit_cost
        ):
            return best_alignment


def _iter_wavefronts(text: list, source: list) -> Iterator[dict[int, int]]:
    """Yield the furthest offset in `text` reached on each diagonal with 0, 1, 2, ... edits (Ukkonen, 1985)."""
    starts = {0: 0}
    while True:
        wavefront = {}
        for diagonal, pos in starts.items():
            limit = min(len(text), len(source) - diagonal)
            pos = min(pos, limit)
            if min(pos, pos + diagonal) >= 0:
                while pos < limit and text[pos] == source[pos + diagonal]:
                    pos += 1
                wavefront[diagonal] = pos
        yield wavefront
        starts = {
            diagonal: max(
                wavefront.get(diagonal, -2) + 1,
                wavefront.get(diagonal + 1, -2) + 1,
                wavefront.get(diagonal - 1, -1),
            )
            for diagonal in range(min(wavefront) - 1, max(wavefront) + 2)
        }
