"""An inverted index with block maxima for exact search above a threshold or for the best k."""

from __future__ import annotations

import numpy as np

# Bounds held at once when many queries are searched: queries times blocks of entries.
MOST_BOUNDS = 4_000_000


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``lengths`` many, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class BlockMaxIndex:
    """Entries are numbered from 0; each posting is an (entry, term, impact) with a positive impact.

    For every term and block of entries the index knows the largest impact. A query adds these up
    to a bound for each block and reads only the postings of blocks whose bound can still matter.
    """

    def __init__(self, entries: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int, block: int = 64):
        self.block = block
        order = np.lexsort((entries, terms))
        self.entries, self.impacts = entries[order], impacts[order].astype(np.float64)
        self.starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
        # Runs of postings that share term and block.
        key = terms[order].astype(np.int64) * (2**31) + self.entries // block
        self.run_starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
        self.run_ends = np.r_[self.run_starts[1:], len(key)]
        self.run_blocks = self.entries[self.run_starts] // block
        self.run_max = np.maximum.reduceat(self.impacts, self.run_starts) if len(key) else np.empty(0)
        self.term_runs = np.searchsorted(self.run_starts, self.starts)
        self.n_blocks = int(self.entries.max()) // block + 1 if len(key) else 0

    def search(self, terms: np.ndarray, weights: np.ndarray, least: float, k: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Entries whose summed impact reaches ``least``, or the best ``k`` of them, best first; ties by number."""
        runs = np.concatenate([np.arange(self.term_runs[t], self.term_runs[t + 1]) for t in terms] or [np.empty(0, int)])
        factor = np.repeat(weights, self.term_runs[terms + 1] - self.term_runs[terms])
        bounds = np.bincount(self.run_blocks[runs], self.run_max[runs] * factor, self.n_blocks)
        found: list[tuple[float, int]] = []
        order = np.argsort(self.run_blocks[runs], kind="stable")
        runs, factor = runs[order], factor[order]
        borders = np.searchsorted(self.run_blocks[runs], np.arange(self.n_blocks + 1))
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] < least - 1e-9 or not bounds[block]:
                break
            scores = np.zeros(self.block)
            for i in range(borders[block], borders[block + 1]):
                part = slice(self.run_starts[runs[i]], self.run_ends[runs[i]])
                scores[self.entries[part] % self.block] += self.impacts[part] * factor[i]
            found += [(-scores[i], block * self.block + i) for i in np.flatnonzero((scores >= least - 1e-9) & (scores > 0)).tolist()]
            if k is not None and len(found) >= k:
                found = sorted(found)[:k]
                least = max(least, -found[-1][0])
        found.sort()
        return np.array([e for _, e in found], np.int64), np.array([-s for s, _ in found])

    def search_many(self, queries: np.ndarray, terms: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (query, entry, score) with a score of at least ``least``, for (query, term) pairs in the order of queries.

        A bounded number of queries is searched at a time, so memory doesn't grow with their number.
        """
        n_queries = int(queries[-1]) + 1 if len(queries) else 0
        step = max(1, MOST_BOUNDS // max(1, self.n_blocks))
        firsts = np.arange(0, n_queries, step)
        borders = np.searchsorted(queries, np.r_[firsts, n_queries])
        found = [self._search_part(queries[a:b] - first, terms[a:b], least, first)
                 for first, a, b in zip(firsts, borders[:-1], borders[1:], strict=True)]
        none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        return tuple(map(np.concatenate, zip(none, *found, strict=True)))

    def _search_part(self, queries: np.ndarray, terms: np.ndarray, least: float, first: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_queries = int(queries[-1]) + 1 if len(queries) else 0
        runs_of_term = self.term_runs[terms + 1] - self.term_runs[terms]
        runs = ranges(self.term_runs[terms], runs_of_term)
        cell = np.repeat(queries, runs_of_term) * self.n_blocks + self.run_blocks[runs]
        bounds = np.bincount(cell, self.run_max[runs], n_queries * self.n_blocks)
        open_ = bounds[cell] >= least - 1e-9
        runs, query = runs[open_], cell[open_] // max(1, self.n_blocks)
        lengths = self.run_ends[runs] - self.run_starts[runs]
        postings = ranges(self.run_starts[runs], lengths)
        width = max(1, self.n_blocks * self.block)
        pairs, back = np.unique(np.repeat(query, lengths) * width + self.entries[postings], return_inverse=True)
        scores = np.bincount(back, self.impacts[postings], len(pairs))
        enough = scores >= least - 1e-9
        return pairs[enough] // width + first, pairs[enough] % width, scores[enough]
