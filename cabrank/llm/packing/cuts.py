"""Choose the cut points that split a token stream into sequences."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from cabrank.llm.common.arrays import concat_ranges

# Long sentences get a candidate cut every `capacity // STEPS_PER_SEQUENCE` tokens.
STEPS_PER_SEQUENCE = 32


@dataclass(frozen=True)
class CutCosts:
    """Penalties for splitting a document, measured in padding tokens. Cuts at document boundaries have no penalty."""

    between_sentences: int = 32
    inside_sentence: int = 256


def find_candidate_cuts(
    document_bounds: np.ndarray,
    sentence_ends: np.ndarray,
    capacity: int,
    costs: CutCosts,
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted candidate cut positions, starting at 0 and at most `capacity` apart, and their penalties."""
    boundaries = np.sort(np.concatenate([document_bounds, sentence_ends]))
    step = max(1, capacity // STEPS_PER_SEQUENCE)
    mid_sentence_cuts = concat_ranges(
        boundaries[:-1] + step, np.maximum(np.diff(boundaries) - 1, 0) // step, step
    )
    cuts_by_type = [document_bounds, sentence_ends, mid_sentence_cuts]
    penalties = np.repeat(
        [0, costs.between_sentences, costs.inside_sentence],
        list(map(len, cuts_by_type)),
    )
    positions, first_indices = np.unique(
        np.concatenate(cuts_by_type), return_index=True
    )
    return positions, penalties[first_indices]


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the cuts, including the first and last positions, that minimize total padding plus penalties.

    Uses dynamic programming. A sequence from i to j costs `capacity - (positions[j] - positions[i]) + penalties[j]`.
    Adding `positions[j]` to the cumulative cost at j cancels the length term, so the best i is the lowest-cost position
    within `capacity` tokens. A monotonic queue gives this sliding-window minimum in amortized constant time. Ties go
    to the later cut.
    """
    position_list = positions.tolist()
    penalty_list = penalties.tolist()
    min_costs, predecessors = [0], [0]
    queue = deque([0])
    for end in range(1, len(position_list)):
        while position_list[end] - position_list[queue[0]] > capacity:
            queue.popleft()
        cost = min_costs[queue[0]] + capacity + penalty_list[end]
        min_costs.append(cost)
        predecessors.append(queue[0])
        while queue and min_costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(end)

    cut_indices = [len(position_list) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return positions[cut_indices[::-1]]
