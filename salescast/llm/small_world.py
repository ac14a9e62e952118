"""A hierarchical navigable small-world graph over unit vectors, built and searched in batches with NumPy."""

from __future__ import annotations

import io

import numpy as np

NEIGHBOURS = 16  # links per vector and layer; twice as many on the lowest
BUILD_BEAM = 48
_AT_ONCE = 512  # queries searched together
_OPENED = 4  # beam entries expanded per step


class SmallWorldGraph:
    """Layers of neighbour lists; layer 0 holds every vector, each higher layer about a sixteenth of the one below.

    Higher layers find the region of a query, the lowest layer its nearest
    vectors. ``search`` returns the ``beam`` best vectors it met.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray], entry: int):
        self.vectors, self.layers, self.entry = vectors, layers, entry

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 5) -> SmallWorldGraph:
        """Insert the vectors in growing batches, layer by layer from the top."""
        vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        n = len(vectors)
        draws = np.random.default_rng(seed).random(n)
        level = np.floor(-np.log(1 - draws) / np.log(NEIGHBOURS)).astype(int) if n else np.zeros(0, int)
        entry = int(np.argmax(level)) if n else 0
        graph = cls(vectors, [], entry)
        for layer in range(level[entry] if n else 0, -1, -1):
            graph.layers.insert(0, np.full((n, NEIGHBOURS * (2 if layer == 0 else 1)), -1, dtype=np.int32))
            members = np.flatnonzero(level >= layer)
            members = np.r_[entry, members[members != entry]]
            done = 1
            while done < len(members):
                batch = members[done:done + max(1, min(done, _AT_ONCE))]
                near, scores = graph.search(vectors[batch], BUILD_BEAM)
                graph._connect(batch, near, scores)
                done += len(batch)
        return graph

    def _connect(self, batch: np.ndarray, near: np.ndarray, scores: np.ndarray) -> None:
        """Link new vectors to spread-out neighbours among those found and among each other, in both directions."""
        links = self.layers[0]
        vectors = self.vectors
        among = vectors[batch] @ vectors[batch].T
        np.fill_diagonal(among, -2)
        few = min(len(batch), NEIGHBOURS)
        beside = np.argpartition(-among, few - 1, axis=1)[:, :few]
        near = np.concatenate([near, np.where(np.take_along_axis(among, beside, 1) > -2, batch[beside], -1)], axis=1)
        chosen = self._spread(batch, near, NEIGHBOURS)
        links[batch, :NEIGHBOURS] = chosen
        source, target = np.repeat(batch, NEIGHBOURS), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        places, first, counts = np.unique(target, return_index=True, return_counts=True)
        offered = np.full((len(places), counts.max()), -1, dtype=np.int64)
        offered[np.repeat(np.arange(len(places)), counts), np.arange(len(target)) - np.repeat(first, counts)] = source
        links[places] = self._spread(places, np.concatenate([links[places], offered], axis=1), links.shape[1])

    def _spread(self, owners: np.ndarray, near: np.ndarray, keep: int) -> np.ndarray:
        """Up to ``keep`` neighbours, nearest first, that are nearer to the owner than to one chosen before; then the rest."""
        out = np.full((len(owners), keep), -1, dtype=np.int32)
        for at in range(0, len(owners), 256):
            own, ids = owners[at:at + 256], near[at:at + 256]
            points = self.vectors[ids]
            scores = np.where(ids >= 0, np.einsum("qd,qkd->qk", self.vectors[own], points), -3)
            order = np.argsort(-scores, axis=1)[:, :4 * keep]
            ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
            points = self.vectors[ids]
            between = np.einsum("qid,qjd->qij", points, points)
            width = ids.shape[1]
            again = (ids[:, :, None] == ids[:, None, :]) & np.tri(width, width, -1, dtype=bool)
            usable = (ids >= 0) & ~again.any(axis=2)
            good = usable.copy()
            for j in range(1, width):
                good[:, j] &= ~((between[:, j, :j] > scores[:, j, None]) & good[:, :j]).any(axis=1)
            rank = np.argsort(np.where(good, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :keep]
            out[at:at + 256, :rank.shape[1]] = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(ids, rank, 1), -1)
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and cosines of the ``beam`` best vectors met for each query, best first; -1 where fewer were met."""
        queries = np.ascontiguousarray(queries, dtype=np.float32)
        ids = np.full((len(queries), beam), -1, dtype=np.int64)
        scores = np.full((len(queries), beam), -3, dtype=np.float32)
        step = max(1, min(_AT_ONCE, 200_000_000 // max(1, len(self.vectors))))
        for at in range(0, len(queries), step):
            some = queries[at:at + step]
            start = np.full(len(some), self.entry)
            for links in self.layers[:0:-1]:
                start = self._walk(some, start, links, 1)[0][:, 0]
            ids[at:at + step], scores[at:at + step] = self._walk(some, start, self.layers[0], beam)
        return ids, scores

    def _walk(self, queries: np.ndarray, start: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        n, rows = len(queries), np.arange(len(queries))[:, None]
        ids = np.full((n, beam), -1, dtype=np.int64)
        scores = np.full((n, beam), -3, dtype=np.float32)
        ids[:, 0], scores[:, 0] = start, np.einsum("qd,qd->q", queries, self.vectors[start])
        closed = ids < 0
        seen = np.zeros((n, len(self.vectors) + 1), dtype=bool)  # the last column stands for "no neighbour"
        seen[:, -1] = True
        seen[rows[:, 0], start] = True
        active = np.arange(n)
        while len(active):
            opened = np.argsort(closed[active], axis=1, kind="stable")[:, :_OPENED]
            fresh = ~np.take_along_axis(closed[active], opened, 1)
            np.put_along_axis(mine := closed[active], opened, True, 1)
            closed[active] = mine
            around = np.where(fresh[:, :, None], links[np.take_along_axis(ids[active], opened, 1)], -1).reshape(len(active), -1)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around[seen[active[:, None], around]] = -1
            seen[active[:, None], around] = True
            value = np.where(around >= 0, np.einsum("qd,qkd->qk", queries[active], self.vectors[around]), -3).astype(np.float32)
            all_scores = np.concatenate([scores[active], value], axis=1)
            best = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
            scores[active] = np.take_along_axis(all_scores, best, 1)
            ids[active] = np.take_along_axis(np.concatenate([ids[active], around], axis=1), best, 1)
            closed[active] = np.take_along_axis(np.concatenate([closed[active], around < 0], axis=1), best, 1)
            active = active[~closed[active].all(axis=1)]
        return ids, scores

    def to_bytes(self) -> bytes:
        """The links alone; higher layers keep only the vectors that have some."""
        out, layers = io.BytesIO(), {}
        for i, links in enumerate(self.layers):
            layers[f"rows{i}"] = np.flatnonzero(links[:, 0] >= 0)
            layers[f"links{i}"] = links[layers[f"rows{i}"]]
        np.savez(out, entry=self.entry, **layers)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes, vectors: np.ndarray) -> SmallWorldGraph:
        """The graph over ``vectors`` that ``to_bytes`` wrote."""
        stored, layers = np.load(io.BytesIO(data)), []
        for i in range(len(stored.files) // 2):
            links = stored[f"links{i}"]
            layers.append(np.full((len(vectors), links.shape[1]), -1, dtype=np.int32))
            layers[i][stored[f"rows{i}"]] = links
        return cls(np.ascontiguousarray(vectors, dtype=np.float32), layers, int(stored["entry"]))
