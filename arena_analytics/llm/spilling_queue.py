"""A priority queue that keeps only part of its entries in memory."""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Iterator

CHUNK = 1000


class SpillingQueue:
    """Least entry first, for entries (tuples) that compare with each other.

    Beyond ``limit`` entries, all that are in memory go to disk as one sorted
    run, of which only a chunk is read back at a time.  The files have no name
    and vanish with the task: like Spark's own spills they serve only the task
    that wrote them, and a task that is run again starts anew.
    """

    def __init__(self, limit: int = 500_000):
        self.limit = limit
        self.held: list[tuple] = []
        self.heads: list[tuple] = []  # (next entry of a run, number of the run, the run)
        self.n_runs = 0

    def push(self, entry: tuple) -> None:
        heapq.heappush(self.held, entry)
        if len(self.held) > self.limit:
            run = self._spill(sorted(self.held))
            next(run)
            self.n_runs += 1
            heapq.heappush(self.heads, (next(run), self.n_runs, run))
            self.held = []

    def _spill(self, entries: list[tuple]) -> Iterator[tuple]:
        with tempfile.TemporaryFile() as file:
            for start in range(0, len(entries), CHUNK):
                pickle.dump(entries[start:start + CHUNK], file)
            n_chunks = -(-len(entries) // CHUNK)
            file.seek(0)
            entries.clear()
            yield ()  # written; what follows is read on demand
            for _ in range(n_chunks):
                yield from pickle.load(file)

    def peek(self) -> tuple | None:
        if self.heads and (not self.held or self.heads[0][0] < self.held[0]):
            return self.heads[0][0]
        return self.held[0] if self.held else None

    def pop(self) -> tuple:
        if self.heads and (not self.held or self.heads[0][0] < self.held[0]):
            entry, number, run = self.heads[0]
            if (following := next(run, None)) is None:
                heapq.heappop(self.heads)
            else:
                heapq.heapreplace(self.heads, (following, number, run))
            return entry
        return heapq.heappop(self.held)
