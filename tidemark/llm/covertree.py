"""A cover tree for inner products, searched for many queries at once.

Vectors of different length have no simple bound on their inner products. One
more coordinate makes all of them equally long without changing any product with
a query, so they lie on a sphere. Each node covers its vectors with a cap around
one of them. From the angle between a query and the cap's centre follow the
largest and the smallest inner product that the cap can hold.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_ROWS = 1024
CHILDREN = 16
# Leaves stop splitting at this many nodes; larger ones cost time, not results.
MOST_NODES = 512
# Scores computed at once.
TILE = 1 << 21


@dataclass
class Queries:
    """What to look for: the ``count`` highest scores from ``low`` to ``high`` for each row of ``vectors``.

    ``ids`` are never matched with themselves. With ``same`` only rows of the
    query's own label match, otherwise only rows of another one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool
    count: int

    def __post_init__(self):
        self.scores = np.full((len(self.ids), self.count), -np.inf)
        self.found = np.zeros((len(self.ids), self.count), dtype=np.int64)

    def floor(self) -> np.ndarray:
        """The score that a further row must reach."""
        return np.maximum(self.low, self.scores[:, -1])

    def offer(self, who: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Keep the best of what queries ``who`` have and what they are offered; ties go to smaller ids."""
        scores = np.hstack((self.scores[who], scores))
        ids = np.hstack((self.found[who], ids))
        best = np.lexsort((ids, -scores), axis=1)[:, : self.count]
        self.scores[who] = np.take_along_axis(scores, best, axis=1)
        self.found[who] = np.take_along_axis(ids, best, axis=1)


class CoverTree:
    """Nested caps over a set of vectors, each level with smaller covering radii."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = max(float(np.sqrt(squares.max())), 1e-300)
        last = np.sqrt(np.maximum(self.length**2 - squares, 0))
        self.points = np.hstack((self.vectors, last[:, None])) / self.length
        self.centre, self.angle, self.members, self.children = [0], [np.pi], [np.arange(len(ids))], [[]]
        # The fullest leaf is split first.
        waiting = [(-len(ids), 0)]
        while waiting and -waiting[0][0] > LEAF_ROWS and len(self.centre) + CHILDREN <= MOST_NODES:
            for child in self._split(heapq.heappop(waiting)[1]):
                if self.angle[child] > 0:
                    heapq.heappush(waiting, (-len(self.members[child]), child))

    def _split(self, node: int) -> list[int]:
        """Cover a node by caps around far-apart members, the first of them its own centre."""
        members = self.members[node]
        points = self.points[members]
        near = np.full(len(members), -2.0)
        owner = np.zeros(len(members), dtype=np.int64)
        centres: list[int] = []
        while len(centres) < CHILDREN and near.min() < 1 - 1e-12:
            centres.append(self.centre[node] if not centres else int(members[near.argmin()]))
            cosine = points @ self.points[centres[-1]]
            owner[cosine > near] = len(centres) - 1
            np.maximum(near, cosine, out=near)
        if len(centres) < 2:
            return []
        self.members[node] = members[:0]
        for k, centre in enumerate(centres):
            self.children[node].append(len(self.centre))
            self.centre.append(centre)
            self.angle.append(float(np.arccos(np.clip(near[owner == k].min(), -1, 1))))
            self.members.append(members[owner == k])
            self.children.append([])
        return self.children[node]

    def search(self, queries: Queries) -> None:
        """Improve the queries' results by the tree's vectors: best node first, until none can hold a better row."""
        lengths = np.linalg.norm(queries.vectors, axis=1) * self.length
        # Above rounding errors of the angles.
        slack = 1e-6 * lengths + 1e-6
        bound = np.full((len(queries.ids), len(self.centre)), -np.inf)
        bound[:, 0] = np.inf
        angles = np.array(self.angle)
        active = np.arange(len(queries.ids))
        while True:
            best = bound[active].argmax(axis=1)
            top = bound[active, best]
            going = (top > -np.inf) & (top >= queries.floor()[active])
            active, best = active[going], best[going]
            if not len(active):
                return
            order = np.argsort(best, kind="stable")
            for who in np.split(active[order], np.flatnonzero(np.diff(best[order])) + 1):
                node = int(bound[who[0]].argmax())
                bound[who, node] = -np.inf
                children = self.children[node]
                if not children:
                    step = max(1, TILE // len(self.members[node]))
                    for i in range(0, len(who), step):
                        self._verify(queries, who[i : i + step], self.members[node])
                    continue
                centres = self.vectors[[self.centre[c] for c in children]]
                scale = np.maximum(lengths[who], 1e-300)[:, None]
                away = np.arccos(np.clip(queries.vectors[who] @ centres.T / scale, -1, 1))
                upper = np.cos(np.maximum(away - angles[children], 0)) * scale + slack[who, None]
                lower = np.cos(np.minimum(away + angles[children], np.pi)) * scale - slack[who, None]
                fits = (upper >= queries.floor()[who, None]) & (lower <= queries.high[who, None])
                bound[np.ix_(who, children)] = np.where(fits, upper, -np.inf)

    def _verify(self, queries: Queries, who: np.ndarray, members: np.ndarray) -> None:
        """Score all members of a leaf."""
        scores = queries.vectors[who] @ self.vectors[members].T
        fits = (queries.labels[who, None] == self.labels[members]) == queries.same
        fits &= (scores >= queries.floor()[who, None]) & (scores <= queries.high[who, None])
        fits &= queries.ids[who, None] != self.ids[members]
        some = fits.any(axis=1)
        who, scores = who[some], np.where(fits[some], scores[some], -np.inf)
        if not len(who):
            return
        # Members stand in ascending order of id, which a stable choice keeps among ties.
        kept = min(queries.count, len(members))
        least = -np.partition(-scores, kept - 1, axis=1)[:, kept - 1]
        above = scores > least[:, None]
        ties = (scores == least[:, None]) & (np.cumsum(scores == least[:, None], axis=1) <= kept - above.sum(axis=1)[:, None])
        chosen = np.nonzero(above | ties)[1].reshape(len(who), kept)
        queries.offer(who, np.take_along_axis(scores, chosen, axis=1), self.ids[members[chosen]])
