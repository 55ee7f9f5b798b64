"""Word encodings by the tokenizers library, each distinct word once."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np

from arena_analytics.llm.text_arrays import gather_lists


def special_tokens(definition: str) -> tuple[dict[str, int], int]:
    """The special token strings of a vocabulary file, and its largest id."""
    parsed = json.loads(definition)
    special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    return special, max(*parsed["model"]["vocab"].values(), *special.values())


class LibraryWords:
    """Encodes sorted distinct words; keeps up to ``most`` of them for later.

    Known words have a number, and the ids of all of them lie in one array, so the
    ids of a whole slice are gathered at once."""

    def __init__(self, definition: str, most: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one Spark task, one thread
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.most = most
        self._clear()

    def _clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.ids, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        parts, sizes = [self.ids], []
        for start in range(0, len(words), 10_000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                [w.decode() for w in words[start:start + 10_000]], add_special_tokens=False)]
            sizes += map(len, found)
            parts.append(np.fromiter(chain.from_iterable(found), np.int32))
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words))))
        self.ids = np.concatenate(parts)
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(sizes, dtype=np.int64))

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        new = [word for word in words if word not in self.number]
        if len(self.number) + len(new) > self.most:
            self._clear()
            new = words
        if new:
            self._learn(new)
        numbers = np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))
        ids, offsets = gather_lists(self.ids, self.offsets, numbers)
        return ids.astype(np.int64), offsets
