"""Select the window widths used to index a benchmark item."""

from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate

# Items are bucketed into these widths. Each is about a third larger than the last, to keep the bucket count small.
WINDOW_WIDTHS = (1, 2, 3, 4, 5, 7, 9, 12, 16, 22, 30, 40, 54, 72, 96, 128, 170, 226)

_EPSILON = 1e-9


def stride(width: int) -> int:
    """Return the stride between a text's windows. Item windows start at every word, so one aligns with any copy."""
    return 1 + width // 6


def min_span_words(width: int) -> int:
    """Return the minimum span length, in words, that contains a full text window at any alignment."""
    return width + stride(width) - 1


def max_window_width(num_words: int) -> int:
    """Return the largest width for which a span of `num_words` words is guaranteed to contain a full window."""
    return max(width for width in WINDOW_WIDTHS if min_span_words(width) <= num_words)


@lru_cache(maxsize=1024)
def surviving_window(
    weights: tuple[float, ...], spare: float, shingle_words: int
) -> int:
    """Return the largest width that leaves an intact window in every copy that loses at most `spare` weight to edits.

    `weights` holds the cost of losing each of the item's shingles, in positional order.
    """

    def can_break(width: int) -> bool:
        return (
            min_weight_loss(weights, shingle_words, min_span_words(width) - 1)
            <= spare + _EPSILON
        )

    min_width_idx = WINDOW_WIDTHS.index(max_window_width(shingle_words))
    return WINDOW_WIDTHS[
        bisect_left(WINDOW_WIDTHS, True, min_width_idx + 1, key=can_break) - 1
    ]


def min_weight_loss(
    weights: tuple[float, ...], shingle_words: int, max_span: int
) -> float:
    """Return the minimum shingle weight lost by splitting an item into spans of at most `max_span` words.

    Substitutions, deletions and insertions all separate adjacent words, and each break loses the shingles crossing it.
    In the dynamic program, `min_loss[end]` is the minimum cost of the first `end` words followed by a break.
    """
    prefix_sums = [0.0, *accumulate(weights + (0.0,) * (shingle_words - 1))]
    min_loss = [0.0]
    for end in range(1, len(prefix_sums)):
        min_start, first_crossing = max(end - max_span, 0), max(
            end - shingle_words + 1, 0
        )
        disjoint_cost = (
            min(min_loss[min_start:first_crossing], default=float("inf"))
            - prefix_sums[first_crossing]
        )
        overlapping_costs = (
            min_loss[start] - prefix_sums[start]
            for start in range(max(min_start, first_crossing), end)
        )
        min_loss.append(prefix_sums[end] + min([disjoint_cost, *overlapping_costs]))
    return min_loss[-1]
