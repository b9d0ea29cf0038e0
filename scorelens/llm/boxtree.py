"""A k-d tree that cuts space into boxes, fitted on some points and used for all."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

Gaps = Callable[[np.ndarray, float, float], np.ndarray]


class BoxTree:
    """Boxes from halving ``sample`` at medians until a box has ``leaf`` of its points at most.

    Every point lies in one box, sampled or not: the sample decides only how even the boxes
    are. Boxes carry heap numbers (the whole space is 1, the halves of box k are 2k and 2k+1).
    ``step`` is the least gap between different coordinates: 1 for counts, 0 for real numbers.
    """

    def __init__(self, sample: np.ndarray, leaf: int, step: int = 0, most_depth: int = 16) -> None:
        self.step = step
        self.dims = sample.shape[1]
        splits: dict[int, tuple[int, float]] = {}
        todo = [(1, np.arange(len(sample)))]
        while todo:
            box, inside = todo.pop()
            if len(inside) <= max(leaf, 1) or box.bit_length() > most_depth:
                continue
            dim = int(np.argmax(sample[inside].var(axis=0)))
            values = np.sort(sample[inside, dim])
            if values[0] == values[-1]:
                continue
            middle = values[(len(values) - 1) // 2]
            value = middle if middle < values[-1] else values[np.searchsorted(values, middle) - 1]
            splits[box] = dim, value
            upper = sample[inside, dim] > value
            todo += [(2 * box, inside[~upper]), (2 * box + 1, inside[upper])]
        self.dim = np.full(max(splits, default=0) + 1, -1)
        self.value = np.zeros(len(self.dim))
        for box, (dim, value) in splits.items():
            self.dim[box], self.value[box] = dim, value

    def _split(self, boxes: np.ndarray) -> np.ndarray:
        """The dimension that cuts each box, -1 where none does."""
        return np.where(boxes < len(self.dim), self.dim[np.minimum(boxes, len(self.dim) - 1)], -1)

    def homes(self, points: np.ndarray, depth: int = 64) -> np.ndarray:
        """The box of each point, at most ``depth`` cuts below the whole space."""
        boxes = np.ones(len(points), np.int64)
        for _ in range(depth):
            dim = self._split(boxes)
            cut = np.flatnonzero(dim >= 0)
            if not len(cut):
                break
            boxes[cut] = 2 * boxes[cut] + (points[cut, dim[cut]] > self.value[boxes[cut]])
        return boxes

    def reached(self, points: np.ndarray, gaps: Gaps, near: Callable[[np.ndarray], np.ndarray], depth: int = 64) -> Iterator[tuple[int, np.ndarray]]:
        """Every box with the indices of the points that are near it.

        ``gaps`` says how far values of one coordinate lie from the range (low, high), as one or
        more rows; ``near`` judges their sums over all coordinates. A cut moves one side of a box,
        so only that coordinate is looked at again.
        """
        points = np.ascontiguousarray(points.T)
        low, high = np.full(self.dims, -np.inf), np.full(self.dims, np.inf)
        todo = [(1, np.arange(points.shape[1]), low, high, 0.0 * gaps(points[0], -np.inf, np.inf))]
        while todo:
            box, inside, low, high, sums = todo.pop()
            dim = int(self._split(np.array([box]))[0])
            if dim < 0 or box.bit_length() > depth:
                yield box, inside
                continue
            below, above = high.copy(), low.copy()
            below[dim], above[dim] = self.value[box], self.value[box] + self.step
            values = points[dim, inside]
            others = sums - gaps(values, low[dim], high[dim])
            for child, lower, upper in ((2 * box, low, below), (2 * box + 1, above, high)):
                now = others + gaps(values, lower[dim], upper[dim])
                left = near(now)
                if left.any():
                    todo.append((child, inside[left], lower, upper, now[:, left]))
