"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from bisect import bisect_left

import numpy as np

from gradewell.llm.words import rolling_hashes

# Tokens are hashes. Marked tokens are overwritten with a sentinel that does not occur in the other sequence.
_MARKED_IN_ITEM = 1
UNMATCHABLE = 2


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping tiles as `(item start, document start, length)`, longest first.

    Each tile is the longest match among the unmarked tokens, with ties broken by earliest position in the item and
    then in the document. Tile lengths never increase, so the search starts at the last length and bisects from there.
    """
    item, document = item.astype(np.uint64), document.astype(np.uint64)
    tiles = []
    length = n_unmarked = min(len(item), len(document))
    while length >= min_match:
        match = _find_first_match(item, document, length)
        if match is None:
            shorter_lengths = range(min_match, length)
            length = (
                min_match
                - 1
                + bisect_left(
                    shorter_lengths,
                    True,
                    key=lambda size: not _find_first_match(item, document, size),
                )
            )
            continue
        item_start, document_start = match
        item[item_start : item_start + length] = _MARKED_IN_ITEM
        document[document_start : document_start + length] = UNMATCHABLE
        tiles.append((item_start, document_start, length))
        n_unmarked -= length
        length = min(length, n_unmarked)
    return tiles


def _find_first_match(
    item: np.ndarray, document: np.ndarray, length: int
) -> tuple[int, int] | None:
    """Return the item and document start positions of the first match of `length` tokens, or None.

    Hash matches are verified against the tokens because a text can be crafted to cause collisions.
    """
    item_hashes = rolling_hashes(item, length)
    document_hashes = rolling_hashes(document, length)
    hash_order = np.argsort(document_hashes, kind="stable")
    lower, upper = (
        np.searchsorted(document_hashes, item_hashes, side, hash_order)
        for side in ("left", "right")
    )
    for item_start in np.flatnonzero(lower < upper).tolist():
        for document_start in hash_order[
            lower[item_start] : upper[item_start]
        ].tolist():
            if np.array_equal(
                item[item_start : item_start + length],
                document[document_start : document_start + length],
            ):
                return item_start, document_start
    return None
