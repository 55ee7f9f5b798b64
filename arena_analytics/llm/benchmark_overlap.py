"""Documents that contain benchmark items, exactly or with small edits.

Texts are compared as lower-case words joined by single blanks.  The search
misses no copy within the edit bound, by the pigeonhole principle:

1. An item is cut into seeds, so many that fewer than two edits a seed are allowed.
   Neighbouring seeds form parts of up to 64 letters, one of which keeps to that
   measure, and so does one of its seeds: it has one edit at most.  If an even
   number of edits is allowed, one edit less is left for the last seed: it counts
   only without any, and may be a letter shorter.
2. Two strings are one edit apart only if they agree once a letter is left out
   of each, so seeds are looked up in a table of such shortened strings.
3. Wherever a seed is found, its part is compared with the text around it, for
   many places at once, by the bit-vector form of the dynamic programme.
4. Where the part is near enough, the exact edit distance of the item decides.

Short items say too little for that and are looked for as they are.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from arena_analytics.llm.tables import read_table
from arena_analytics.llm.text_arrays import (LETTER, NUMBER, byte_classes, character_classes,
                                             encode, flatten, gather_lists, pieces, runs_of,
                                             slices)

SEED = 9  # letters; shorter only for items of about 70 and fewer
PART = 64
# Scripts written without blanks: Thai, Lao, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
                      "\uf900-\ufaff\U00020000-\U0003ffff]")
RESULT = "item_id long, distance int, item_length int"


class Words(NamedTuple):
    """Normalised texts: bytes, word bounds in them, words of each text."""

    data: np.ndarray
    starts: np.ndarray  # one more than there are words
    bounds: np.ndarray


def normalise(column: pa.Array, table: np.ndarray) -> Words:
    texts = flatten(pc.utf8_lower(column))
    classes = byte_classes(texts.data, table)
    first, last = runs_of((classes == LETTER) | (classes == NUMBER), texts.offsets)
    codes, distinct = encode(pieces(texts.data, first, last))
    bounds = np.searchsorted(first, texts.offsets)
    spaced = [word + b" " for word in distinct.to_pylist()]
    flat = np.frombuffer(b"".join(spaced), np.uint8)
    offsets = np.cumsum([0, *map(len, spaced)])
    data, starts = gather_lists(flat, offsets, codes)
    return Words(data, starts, bounds)


def edit_distance_within(item: bytes, text: bytes, most: float = float("inf")) -> int:
    """Fewest edits that turn ``item`` into some substring of ``text``: the
    bit-vector form of the dynamic programme, one column per letter of text.
    A letter lowers the distance by one at most, so the search ends where the
    rest of the text cannot bring it down to ``most``."""
    places: dict[int, int] = {}
    for i, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << i
    every, last = (1 << len(item)) - 1, len(item) - 1
    up, down, distance = every, 0, len(item)
    best = distance
    for left, letter in zip(range(len(text), 0, -1), text):
        if distance - left > most:
            break
        match = places.get(letter, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        gain = down | every & ~(diagonal | up)
        loss = up & diagonal
        distance += (gain >> last) - (loss >> last)
        gain, loss = gain << 1, loss << 1
        up = (loss | ~(diagonal | gain)) & every
        down = gain & diagonal & every
        if distance < best:
            best = distance
    return best


def _low(n: int) -> np.uint64:
    """A mask of the first ``n`` letters of a packed string."""
    return np.uint64((1 << 8 * n) - 1)


def _packed(data: np.ndarray) -> np.ndarray:
    """The eight letters from each place on as one number, the first one lowest."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,)).astype(np.uint64)


def _shortened(here: np.ndarray, next_: np.ndarray, size: int, out: int) -> np.ndarray:
    """Strings of ``size`` letters without letter ``out``."""
    return (here & _low(out)) | (next_ & (_low(size - 1) ^ _low(out)))


def _tag(size: int, out: int) -> np.uint64:
    """Tells apart shortened strings that lack different letters."""
    return np.uint64((size * 16 + out) * 0xD6E8FEB86659FD93 & 0xFFFFFFFFFFFFFFFF)


def nearest(match: Callable[[int], np.ndarray], size: np.ndarray, steps: int, kind: type,
            ) -> np.ndarray:
    """Fewest edits between many strings and some substring of ``steps`` letters
    each, as in ``edit_distance_within``.  ``match`` gives the places of a step's
    letter in each string, which ends at the highest bit; lower bits that belong
    to no string are set."""
    one, top = kind(1), kind(np.iinfo(kind).bits - 1)
    up = ~kind(0) << (np.iinfo(kind).bits - size).astype(kind)
    down = np.zeros(len(size), kind)
    distance = size.astype(kind)
    best = distance.copy()
    for step in range(steps):
        places = match(step)
        diagonal = (((places & up) + up) ^ up) | places | down
        gain = down | ~(diagonal | up)
        loss = up & diagonal
        distance += gain >> top
        distance -= loss >> top
        gain <<= one
        loss <<= one
        up = loss | ~(diagonal | gain)
        down = gain & diagonal
        np.minimum(best, distance, out=best)
    return best.astype(np.int64)


class Benchmark:
    """Items, and the table of their seeds."""

    def __init__(self, items: list[tuple[int, str]], most_edits: float, min_words: int = 8,
                 min_bytes: int = 40):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.words = normalise(pa.array([text for _, text in items], pa.string()),
                               character_classes())
        starts, bounds = self.words.starts, self.words.bounds
        self.begin = starts[bounds[:-1]]
        self.length = np.maximum(starts[bounds[1:]] - self.begin - 1, 0)
        self.most = np.floor(most_edits * self.length).astype(np.int64)
        edited = (np.diff(bounds) >= min_words) | (self.length >= min_bytes)
        parts, seeds, chains, self.exact = [], [], [], {}
        for i in np.flatnonzero(self.length):
            if not edited[i]:
                self._add_exact(i)
                continue
            length, most = int(self.length[i]), int(self.most[i])
            n_seeds = max(most // 2 + 1, length // (PART // 2) + 1)
            exact = n_seeds > 1 and 2 * n_seeds == most + 2
            size = min(SEED, (length + exact) // n_seeds)
            wide, n_wide = length - exact * (size - 1), n_seeds - exact
            cuts = [wide * x // n_wide for x in range(n_wide + 1)] + [length] * exact
            n_parts = -(-n_seeds // ((PART - 1) * n_wide // wide))
            for k in range(n_parts):
                first, last = (n_seeds * x // n_parts for x in (k, k + 1))
                low = cuts[first]
                for x in range(first, last):
                    seeds.append((len(parts), cuts[x] - low, size, exact and x == n_wide))
                    chains.append([
                        (len(parts), cuts[x] - low, min(cuts[end], cuts[x] + 32) - low,
                         2 * (end - x) - 1 - (exact and end == n_seeds))
                        for end in (min(x + 2, last), min(x + 3, last))])
                parts.append((i, low, cuts[last] - low,
                              2 * (last - first) - 1 - (exact and last == n_seeds)))
        self.parts = np.array(parts, np.int64).reshape(-1, 4)
        self.seeds = np.array(seeds, np.int64).reshape(-1, 4)
        self.chains = np.array(chains, np.int64).reshape(-1, 2, 4)
        self._fill_table()
        # Places of each letter in each part, which ends at the highest bit; the
        # bits below it match any letter.
        self.places = np.zeros((len(parts), 256), np.uint64)
        for row, (i, low, size, _) in zip(self.places, self.parts):
            row[:] = (1 << PART - size) - 1
            at = self.begin[i] + low
            for bit, letter in enumerate(self.words.data[at:at + size], PART - size):
                row[letter] |= np.uint64(1 << bit)

    def _add_exact(self, i: int) -> None:
        """Short items must begin and end with a word, where the script has words."""
        item = self.words.data[self.begin[i]:self.begin[i] + self.length[i]].tobytes()
        text = item.decode()
        before, after = (b"" if UNSPACED.match(c) else b" " for c in (text[0], text[-1]))
        pattern = before + item + after
        head = pattern[:8]
        self.exact.setdefault(len(head), {}).setdefault(
            int.from_bytes(head, "little"), []).append((i, len(before), pattern))

    def _fill_table(self) -> None:
        part, offset, size, exact = self.seeds.T
        item, low = self.parts[part, 0], self.parts[part, 1]
        letters = _packed(self.words.data)
        at = self.begin[item] + low + offset
        keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        self.sizes = [*map(int, np.unique(size))]
        for n in self.sizes:
            own = np.flatnonzero(size == n)
            cut = [_shortened(letters[at[own]], letters[at[own] + 1], n, out) for out in range(n)]
            # Another letter; one left out of the text; one put into it.
            for there, here in {*((k, k) for k in range(n)), *((n - 1, k) for k in range(n)),
                                *((k, n - 1) for k in range(n))}:
                some = (exact[own] == 0) | (there == here == n - 1)
                keys.append(cut[here][some] ^ _tag(n, there))
                owners.append(own[some])
        key, owner = np.concatenate(keys), np.concatenate(owners)
        bits = min(max(len(key) * 64, 1 << 16).bit_length(), 26)
        self.shift = np.uint64(64 - bits)
        slot = self._slot(key)
        order = np.argsort(slot, kind="stable")
        self.owner, self.keys = owner[order], key[order]
        distinct, first = np.unique(slot[order], return_index=True)
        self.bounds = np.append(first, len(key))
        self.known = np.zeros(1 << bits, bool)
        self.known[distinct] = True
        self.likely = self.known.reshape(-1, 8).any(axis=1)  # small enough for a core's cache
        self.group = np.zeros(1 << bits, np.int32)
        self.group[distinct] = np.arange(len(distinct))

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def seeded(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place, seed) wherever a seed stands with one edit at most."""
        places, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin in range(0, len(letters) - 1, 1 << 14):
            here, next_ = (letters[begin + k:min(begin + (1 << 14), len(letters) - 1) + k]
                           for k in (0, 1))
            some = []
            for size in self.sizes:
                for out in range(size):
                    key = _shortened(here, next_, size, out) ^ _tag(size, out)
                    slot = self._slot(key)
                    at = np.flatnonzero(self.likely.take(slot >> 3))
                    at = at[self.known.take(slot.take(at))]
                    group = self.group.take(slot.take(at))
                    low = self.bounds.take(group)
                    count = self.bounds.take(group + 1) - low
                    entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(
                        count.sum())
                    at = np.repeat(at, count)
                    same = np.flatnonzero(self.keys.take(entry) == key.take(at))
                    some.append(at.take(same) * len(self.seeds)
                                + self.owner.take(entry.take(same)))
            if some:
                place, seed = np.divmod(np.unique(np.concatenate(some)), max(len(self.seeds), 1))
                places.append(place + begin)
                seeds.append(seed)
        return np.concatenate(places), np.concatenate(seeds)

    def chained(self, padded: np.ndarray, place: np.ndarray, seed: np.ndarray,
                further: int) -> np.ndarray:
        """Whether the letters from each seed on, up to one or two seeds further,
        have fewer than two edits a seed.  If all seeds of a part together do, so
        does every such run from at least one of them."""
        part, begin, end, most = self.chains[seed, further - 1].T
        size = end - begin
        row, left = part * 256, (self.parts[part, 2] - end).astype(np.uint64)
        places, fill = self.places.ravel(), ((1 << 32 - size) - 1).astype(np.uint32)

        def match(step: int) -> np.ndarray:
            letter = places.take(row + padded.take(place + step))
            return ((letter << left) >> np.uint64(32)).astype(np.uint32) | fill

        return nearest(match, size, int((size + most).max(initial=0)), np.uint32) <= most

    def near(self, padded: np.ndarray, place: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Whether each part stands about ``place`` with its share of edits at most."""
        size, most = self.parts[part, 2], self.parts[part, 3]
        at, row, places = np.maximum(place - most, 0), part * 256, self.places.ravel()
        return nearest(lambda step: places.take(row + padded.take(at + step)), size,
                       int((size + 2 * most).max(initial=0)), np.uint64) <= most

    def search(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(text, item, edit distance) of each item that a text contains."""
        letters = _packed(words.data)
        yield from self._search_exact(words)
        place, seed = self.seeded(letters)
        padded = np.concatenate([np.zeros(PART, np.uint8), words.data,
                                 np.zeros(3 * PART, np.uint8)])
        for further in (1, 2):
            near = np.zeros(len(place), bool)
            for k in range(0, len(place), 8192):
                some = slice(k, k + 8192)
                near[some] = self.chained(padded, place[some] + PART, seed[some], further)
            place, seed = place[near], seed[near]
        part = self.seeds[seed, 0]
        place -= self.seeds[seed, 1]
        near = np.zeros(len(place), bool)
        for k in range(0, len(place), 8192):
            some = slice(k, k + 8192)
            near[some] = self.near(padded, place[some] + PART, part[some])
        # Places of one passage suggest stretches that overlap: verify them as one.
        seed, place, part = seed[near], place[near], part[near]
        item, ends = self.parts[part, 0], words.starts[words.bounds]
        text = np.searchsorted(ends, place + self.seeds[seed, 1], "right") - 1
        start = place - self.parts[part, 1]
        order = np.lexsort((start, item, text))
        text, item, start = text[order], item[order], start[order]
        most = self.most[item]
        low = np.maximum(ends[text], start - 2 * most)
        high = np.minimum(ends[text + 1], start + self.length[item] + 2 * most)
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (low[1:] > high[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(text))[:len(first)] - 1
        best: dict[tuple[int, int], int] = {}
        for a, b in zip(first, last):
            t, i = text[a], item[a]
            if best.get((t, i), 1):
                own = self.words.data[self.begin[i]:self.begin[i] + self.length[i]]
                distance = edit_distance_within(
                    own.tobytes(), words.data[low[a]:high[b]].tobytes(), most[a].item())
                if distance <= most[a]:
                    best[t, i] = min(distance, best.get((t, i), distance))
        for (t, i), distance in best.items():
            yield t, i, distance

    def _search_exact(self, words: Words) -> Iterator[tuple[int, int, int]]:
        if not self.exact:
            return
        data = np.append(np.frombuffer(b" ", np.uint8), words.data)
        letters, whole = _packed(data), data.tobytes()
        ends, found = words.starts[words.bounds] + 1, set()
        for size, heads in self.exact.items():
            key = letters & _low(size)
            for at in np.flatnonzero(np.isin(key, np.array([*heads], np.uint64))).tolist():
                for i, before, pattern in heads[int(key[at])]:
                    if whole.startswith(pattern, at):
                        text = np.searchsorted(ends, at + before, "right") - 1
                        if at + before + self.length[i] <= ends[text + 1]:
                            found.add((int(text), int(i)))
        for text, i in found:
            yield text, i, 0


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``block_bytes``, by a hash of each."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // block_bytes + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        yield [(r.item_id, r.text) for r in part.collect()]


def find_items(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2,
               min_words: int = 8, min_bytes: int = 40,
               block_bytes: int = 4 << 20) -> DataFrame:
    """Every document that contains a benchmark item, with the item.

    Returns the columns of ``docs`` but ``text``, then ``item_id``, the edit
    ``distance`` of the nearest match and the ``item_length`` in bytes of
    normalised text.  Items of fewer than ``min_words`` words and ``min_bytes``
    bytes match only as they are, as whole words; one without letters and digits
    matches nothing, and NULL texts contain nothing and are in nothing.
    The items are sent to the tasks in blocks of about ``block_bytes``, with a
    scan of the documents for each, so a benchmark of any size will do.
    """
    kept = [c for c in docs.columns if c not in ("text", "item_id", "distance", "item_length")]
    result = StructType([*docs.select(*kept).schema, *StructType.fromDDL(RESULT)])
    arrow = to_arrow_schema(result)

    def searcher(rows):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if not rows:
                return
            table = character_classes()
            known = Benchmark(rows, most_edits, min_words, min_bytes)
            for batch in slices(batches):
                found = [*known.search(normalise(batch.column("text"), table))]
                text, item, distance = np.array(found, np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [*batch.select(kept).take(pa.array(text)).columns, pa.array(known.ids[item]),
                     pa.array(distance, pa.int32()), pa.array(known.length[item], pa.int32())],
                    schema=arrow)
        return search

    parts = [docs.select(*kept, "text").mapInArrow(searcher(rows), result)
             for rows in _blocks(benchmark, block_bytes)]
    return reduce(DataFrame.unionByName, parts)


def without_items(docs: DataFrame, benchmark: DataFrame, most_edits: float = 0.2,
                  min_words: int = 8, min_bytes: int = 40,
                  block_bytes: int = 4 << 20) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item."""

    def sieve(rows):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = character_classes()
            known = Benchmark(rows, most_edits, min_words, min_bytes)
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                for text, _, _ in known.search(normalise(batch.column("text"), table)):
                    clean[text] = False
                yield batch.filter(pa.array(clean))
        return keep

    for rows in _blocks(benchmark, block_bytes):
        if rows:
            docs = docs.mapInArrow(sieve(rows), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain an item of the benchmark table."""
    return find_items(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                      read_table(spark, source_dir, "benchmark"))
