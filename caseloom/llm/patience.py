"""Patience diff: align two sequences, anchoring on items that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> Iterator[range]:
    """Yield the index ranges in ``left`` that align with a contiguous block of ``right``."""
    indexed_matches = enumerate(align(left, right))
    for _, run in groupby(
        indexed_matches, lambda item: (item[1][0] - item[0], item[1][1] - item[0])
    ):
        left_indices = [i for _, (i, _) in run]
        yield range(left_indices[0], left_indices[-1] + 1)


def align(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matched items, in increasing order on both sides."""
    matches: list[Match] = []
    gaps = [(range(len(left)), range(len(right)))]
    while gaps:
        left_range, right_range = gaps.pop()
        for end, rest in ((0, slice(1, None)), (-1, slice(-1))):
            while (
                left_range
                and right_range
                and left[left_range[end]] == right[right_range[end]]
            ):
                matches.append((left_range[end], right_range[end]))
                left_range = left_range[rest]
                right_range = right_range[rest]
        if anchors := _longest_increasing_subsequence(
            _find_anchors(left, left_range, right, right_range)
        ):
            matches += anchors
            bounds = [
                (left_range.start - 1, right_range.start - 1),
                *anchors,
                (left_range.stop, right_range.stop),
            ]
            gaps += [
                (range(a + 1, b), range(c + 1, d))
                for (a, c), (b, d) in pairwise(bounds)
            ]
    return sorted(matches)


def _find_anchors(
    left: Sequence, left_range: range, right: Sequence, right_range: range
) -> list[Match]:
    """Match items that are unique in both ranges, falling back to first occurrences of common items."""
    left_first_index = {left[i]: i for i in reversed(left_range)}
    right_first_index = {right[i]: i for i in reversed(right_range)}
    counts = Counter(left[left_range.start : left_range.stop]) + Counter(
        right[right_range.start : right_range.stop]
    )
    common_items = [item for item in left_first_index if item in right_first_index]
    anchor_items = [item for item in common_items if counts[item] == 2] or common_items
    return sorted(
        (left_first_index[item], right_first_index[item]) for item in anchor_items
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return the longest subsequence with increasing right indices, using patience sorting."""
    pile_tops: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = []
    match = pile_tops[-1] if pile_tops else None
    while match:
        subsequence.append(match)
        match = predecessors[match]
    return subsequence[::-1]
