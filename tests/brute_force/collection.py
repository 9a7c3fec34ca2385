"""Reference fingerprint searches using brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations


class ReferenceCollection:
    def __init__(self, rows):
        """``rows`` are (compound_id, fp_spec, on_bits); null and duplicate bits are allowed."""
        self.sets = {
            key: frozenset((spec, bit) for bit in bits or () if bit is not None)
            for key, spec, bits in sorted(rows, key=lambda row: row[0])
        }

    def similarity(self, a: int, b: int) -> float:
        n_shared = len(self.sets[a] & self.sets[b])
        return n_shared / max(len(self.sets[a]) + len(self.sets[b]) - n_shared, 1)

    def pairs(self, threshold: float) -> list[tuple]:
        scored = ((a, b, self.similarity(a, b)) for a, b in combinations(self.sets, 2))
        return [pair for pair in scored if pair[2] >= threshold]

    def links(self, threshold: float) -> dict[int, list[int]]:
        adjacency = {key: [] for key in self.sets}
        for a, b, _ in self.pairs(threshold):
            adjacency[a].append(b)
            adjacency[b].append(a)
        return adjacency

    def neighbours(
        self, k: int, threshold: float, query_ids=None, candidate_ids=None
    ) -> list[tuple]:
        rows = []
        for a, neighbour_ids in self.links(threshold).items():
            neighbour_ids = [
                b for b in neighbour_ids if candidate_ids is None or b in candidate_ids
            ]
            top_k = sorted(neighbour_ids, key=lambda b: (-self.similarity(a, b), b))[:k]
            if query_ids is None or a in query_ids:
                rows += [
                    (a, rank, b, self.similarity(a, b))
                    for rank, b in enumerate(top_k, 1)
                ]
        return rows

    def expansion(self, starts, threshold: float) -> list[tuple]:
        adjacency = self.links(threshold)
        shortest = {start: (0, start) for start in starts}
        queue = list(starts)
        for a in queue:
            candidate = (shortest[a][0] + 1, shortest[a][1])
            for b in adjacency[a]:
                if b not in shortest or candidate < shortest[b]:
                    shortest[b] = candidate
                    queue.append(b)
        return [(key, *hops_and_start) for key, hops_and_start in shortest.items()]

    def series(self, threshold: float) -> list[tuple]:
        components = {key: {key} for key in self.sets}
        for a, b, _ in self.pairs(threshold):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
        return [
            (key, min(members), len(members)) for key, members in components.items()
        ]

    def spheres(self, threshold: float) -> list[tuple]:
        adjacency, centres = self.links(threshold), {}
        for a in sorted(adjacency, key=lambda key: (-len(adjacency[key]), key)):
            if a not in centres:
                centres.update({b: a for b in [a, *adjacency[a]] if b not in centres})
        sizes = Counter(centres.values())
        return [
            (key, len(adjacency[key]), centres[key], sizes[centres[key]])
            for key in adjacency
        ]

    def diverse(self, n_picks: int) -> list[tuple]:
        max_similarity, picks = {key: 0 for key, bits in self.sets.items() if bits}, []
        while max_similarity and len(picks) < n_picks:
            pick = min(max_similarity, key=lambda key: (max_similarity[key], key))
            picks.append(
                (len(picks) + 1, pick, max_similarity[pick] if picks else None)
            )
            max_similarity = {
                k: max(s, self.similarity(k, pick))
                for k, s in max_similarity.items()
                if k != pick
            }
        return picks
