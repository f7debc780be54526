"""Data mixture planning: weighted target sizes, and a minimum-cost flow from membership patterns to sources.

All data structures scale with the number of patterns and sources, not the number of documents.
"""

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

SourceKey = Hashable
SourceSet = tuple[SourceKey, ...]


def allocate_capped_shares(
    total: float, weights: Mapping[SourceKey, float], caps: Mapping[SourceKey, int]
) -> dict[SourceKey, Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a source's cap to the others."""
    shares = dict.fromkeys(caps, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    remaining = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        shares[source] = min(
            Fraction(caps[source]),
            remaining * positive_weights[source] / remaining_weight,
        )
        remaining = remaining - shares[source]
        remaining_weight = remaining_weight - positive_weights[source]
    return shares


def route_tokens(
    sizes: Mapping[SourceSet, int],
    quotas: Mapping[SourceKey, int],
    max_repeats: int,
    steps_per_pass: int = 8,
) -> dict[SourceSet, dict[SourceKey, int]]:
    """Return the token count each pattern allocates to each of its sources, as a min-cost max-flow under `quotas`.

    A pattern supplies `max_repeats` passes over its tokens, through arcs of `1 / steps_per_pass` of a pass each. Its
    k-th arc costs k per token, so the repetition cost is convex. All other arcs have zero cost, so the successive
    shortest path algorithm reduces to augmenting from each supply arc in order of increasing cost.
    """
    network = _ResidualNetwork(sizes, quotas)
    for step in range(max_repeats * steps_per_pass):
        for pattern, size in sizes.items():
            supply = size * (step + 1) // steps_per_pass - size * step // steps_per_pass
            while supply and (flow := network.augment(pattern, supply)):
                supply -= flow
    return {
        pattern: {source: network.inflow[source][pattern] for source in pattern}
        for pattern in sizes
    }


class _ResidualNetwork:
    """Residual network tracking each source's remaining quota and its current inflow from each pattern."""

    def __init__(self, sizes: Mapping[SourceSet, int], quotas: Mapping[SourceKey, int]):
        self.lacking = dict(quotas)
        self.inflow: dict[SourceKey, dict[SourceSet, int]] = {
            source: {} for source in quotas
        }
        self._dead_ends: set[SourceKey] = set()
        for pattern in sizes:
            for source in pattern:
                self.inflow[source][pattern] = 0

    def augment(self, origin: SourceSet, supply: int) -> int:
        """Push tokens along one augmenting path, rerouting other patterns as needed, and return the number pushed."""
        if not (path := self._path(origin)):
            return 0
        start, reroutes, end = path
        flow = min(
            supply,
            self.lacking[end],
            *(self.inflow[old_source][pattern] for pattern, old_source, _ in reroutes),
        )
        self.inflow[start][origin] += flow
        for pattern, old_source, new_source in reroutes:
            self.inflow[old_source][pattern] -= flow
            self.inflow[new_source][pattern] += flow
        self.lacking[end] -= flow
        return flow

    def _path(
        self, origin: SourceSet
    ) -> (
        tuple[SourceKey, list[tuple[SourceSet, SourceKey, SourceKey]], SourceKey] | None
    ):
        """Find a path to a source with unmet quota by BFS. Dead ends are permanent, so later searches skip them."""
        predecessors = {
            source: None for source in origin if source not in self._dead_ends
        }
        queue = deque(sorted(predecessors, key=lambda source: -self.lacking[source]))
        while queue:
            source = queue.popleft()
            if self.lacking[source]:
                start, reroutes = source, []
                while predecessors[start]:
                    reroutes.append(predecessors[start])
                    start = predecessors[start][1]
                return start, reroutes, source
            for pattern, flow in self.inflow[source].items():
                for neighbor in pattern if flow else ():
                    if neighbor not in predecessors and neighbor not in self._dead_ends:
                        predecessors[neighbor] = pattern, source, neighbor
                        queue.append(neighbor)
        self._dead_ends.update(predecessors)
        return None
