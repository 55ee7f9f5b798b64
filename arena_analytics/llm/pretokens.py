"""The word split of byte-level BPE vocabularies, on flat byte arrays.

The vocabulary splits text by the pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each alternative is a run of one character class, so the bounds of all words
of many texts follow from where the class changes: a single space joins the
run after it, the last character of a longer run of white space stands alone
or joins likewise, and an apostrophe that begins a word takes its suffix.
"""

from __future__ import annotations

import numpy as np

from arena_analytics.llm.text_arrays import LETTER, SPACE, Flat, byte_classes


def word_starts(texts: Flat, table: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin, over all texts."""
    data, offsets = texts
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    classes = byte_classes(data, table)
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    change = text_start[:n].copy()
    change[1:] |= classes[1:] != classes[:-1]
    start = change.copy()

    after = np.flatnonzero(change[1:] & ~text_start[1:n] & (classes[:-1] == SPACE)) + 1
    last = after - 1
    while (inside := (data[last] & 0xC0) == 0x80).any():
        last = last - inside
    start[last] = True
    start[after[data[last] == 0x20]] = False

    quote = np.flatnonzero(start & (data == 0x27))
    end = offsets[np.searchsorted(offsets, quote, side="right")]
    quote, end = quote[quote + 1 < end], end[quote + 1 < end]
    one = data[quote + 1]
    two = np.where(quote + 2 < end, data[np.minimum(quote + 2, n - 1)], 0)
    size = np.isin(one, [*b"stmd"]).astype(np.int64)
    for first, second in (b"re", b"ve", b"ll"):
        size[(one == first) & (two == second)] = 2
    hit = (size > 0) & (classes[quote + 1] == LETTER)
    start[quote[hit] + 1] = False
    rest = (quote + 1 + size)[hit]
    start[rest[rest < n]] = True
    return np.flatnonzero(start)
