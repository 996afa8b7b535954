"""An R-tree over group counts that finds sets with a large overlap.

Set elements are hashed into groups, and a set is the point of its group counts. The overlap
of two sets is at most the sum of the smaller of both counts over all groups; the same holds
for a set and the upper corner of a box of points, which lets whole branches be skipped.
"""

from __future__ import annotations

import numpy as np

GROUPS = 64
LEAF = 16


def group_counts(elements: np.ndarray) -> np.ndarray:
    """How many of the hashed elements fall into each group (by their top six bits)."""
    return np.bincount((elements >> np.uint64(58)).astype(np.int64), minlength=GROUPS)


class CountTree:
    """Points packed into leaves by recursive median cuts, with boxes above them."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.order = self._pack(np.arange(len(points)))
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        upper, least = points[self.order], points[self.order].sum(axis=1)
        while len(upper) > 1 or not self.levels:
            cuts = np.arange(0, len(upper), LEAF)
            upper, least = np.maximum.reduceat(upper, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((upper, least))

    def _pack(self, rows: np.ndarray) -> np.ndarray:
        parts, done = [rows], []
        while parts:
            rows = parts.pop()
            if len(rows) <= LEAF:
                done.append(rows)
                continue
            points = self.points[rows]
            axis = int(np.argmax(points.max(axis=0) - points.min(axis=0)))
            rows = rows[np.argsort(points[:, axis], kind="stable")]
            half = (len(rows) // 2 + LEAF - 1) // LEAF * LEAF
            parts += [rows[half:], rows[:half]]
        return np.concatenate(done)

    def near(self, point: np.ndarray, percent: int) -> np.ndarray:
        """Rows whose overlap with ``point`` may reach ``percent`` of their union.

        100 * overlap >= percent * union holds exactly when
        (100 + percent) * overlap >= percent * (size + other size).
        """
        size = point.sum()
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            upper, least = self.levels[level]
            bound = np.minimum(upper[nodes], point).sum(axis=1)
            nodes = nodes[(100 + percent) * bound >= percent * (size + least[nodes])]
            nodes = (nodes[:, None] * LEAF + np.arange(LEAF)).ravel()
            nodes = nodes[nodes < (len(self.levels[level - 1][0]) if level else len(self.order))]
        rows = self.order[nodes]
        bound = np.minimum(self.points[rows], point).sum(axis=1)
        return rows[(100 + percent) * bound >= percent * (size + self.points[rows].sum(axis=1))]


def linked_groups(sets: list[np.ndarray], percent: int, copies: np.ndarray | None = None,
                  sides: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the first set that links reach from it, and how many links it has.

    Sets are linked when their overlap is at least ``percent`` of their union. Every pair that the
    tree lets through is compared once. A link to a set counts as often as that set has
    ``copies``. With ``sides``, only sets of different sides are compared.
    """
    group, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if len(sets) < 2:
        return group, links
    copies = np.ones(len(sets), np.int64) if copies is None else copies
    tree = CountTree(np.stack([group_counts(x) for x in sets]))
    sizes = np.array([len(x) for x in sets])
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(dense.astype(np.int32), np.cumsum(sizes)[:-1])
    marked = np.zeros(dense.max(initial=0) + 1, np.int8)
    for k, point in enumerate(tree.points):
        others = tree.near(point, percent)
        others = others[(others > k) & (sizes[others] > 0)]
        if sides is not None:
            others = others[sides[others] != sides[k]]
        if not sizes[k] or not len(others):
            continue
        marked[own[k]] = 1
        starts = np.r_[0, np.cumsum(sizes[others])[:-1]]
        overlap = np.add.reduceat(marked[np.concatenate([own[x] for x in others])], starts, dtype=np.int64)
        marked[own[k]] = 0
        linked = others[(100 + percent) * overlap >= percent * (sizes[k] + sizes[others])]
        links[k] += copies[linked].sum()
        links[linked] += copies[k]
        joined = np.unique(np.r_[group[linked], group[k]])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    return group, links
