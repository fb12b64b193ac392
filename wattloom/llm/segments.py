"""Maximal scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Segment(NamedTuple):
    """An inclusive index range from `first` to `last`, with the cumulative score before and after it."""

    first: int
    last: int
    before: float
    after: float

    @property
    def score(self) -> float:
        return self.after - self.before


def maximal_segments(
    positive_items: Iterable[tuple[int, float, float]],
) -> list[Segment]:
    """Find all maximal scoring segments in linear time (Ruzzo and Tompa, 1999).

    A segment starts and ends with a positive item, so only those are passed in, in order. Each is a tuple of
    its index and the cumulative sum of all scores before and after it.
    """
    segments: list[Segment] = []
    predecessors: list[int] = (
        []
    )  # for each segment, the nearest earlier one that starts at a lower cumulative score
    for index, before, after in positive_items:
        segment = Segment(index, index, before, after)
        candidate = len(segments) - 1
        while True:
            while candidate >= 0 and segments[candidate].before >= segment.before:
                candidate = predecessors[candidate]
            if candidate < 0 or segments[candidate].after >= after:
                break
            merge_from = candidate
            candidate = predecessors[candidate]
            segment = Segment(
                segments[merge_from].first, index, segments[merge_from].before, after
            )
            del segments[merge_from:], predecessors[merge_from:]
        segments.append(segment)
        predecessors.append(candidate)
    return segments


def log_p_value(normalized_scores: Sequence[float]) -> float:
    """Return the log p-value of a set of segments, using Karlin and Altschul's sum statistic.

    A normalized score is the negative log of the E-value, the number of segments with such a score expected by
    chance. The top segment alone follows a Gumbel distribution; the top several are tested jointly when that
    gives a smaller p-value.
    """
    min_log_p = total = 0.0
    for count, score in enumerate(sorted(normalized_scores, reverse=True), 1):
        total += score
        if count == 1:
            min_log_p = (
                -score if score > 30 else math.log(-math.expm1(-math.exp(-score)))
            )
        elif score > 0 and total > 2 * count:
            # The `count * log(2)` term is a multiple-testing correction for trying every number of segments.
            log_tail = (
                (count - 1) * math.log(total)
                - total
                - math.lgamma(count + 1)
                - math.lgamma(count)
            )
            min_log_p = min(min_log_p, log_tail + count * math.log(2))
    return min_log_p
