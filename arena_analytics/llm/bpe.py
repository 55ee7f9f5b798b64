"""Byte-level BPE encoding and decoding by a trie of distinct words.

The sorted words of a slice of texts form a trie of byte prefixes, which is
walked depth first.  Every node has one state: the last token of its prefix's
encoding, and where that token begins.  The state follows from the node's
ancestors alone: the last token is the one suffix of the prefix that is a token
and may follow the last token of what stands before it.  So a prefix shared by
many words is encoded once, a word's encoding is read by following the states
back from its node, and only the states on the way to the current word are kept.

Two tokens may stand side by side exactly when merging their joined bytes gives
the same two tokens again; the answers are kept, as few pairs ever meet.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from arena_analytics.llm.pretokens import word_starts
from arena_analytics.llm.text_arrays import (character_classes, encode, flatten,
                                             gather_lists, pieces, slices)

RESULT = ("doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def printable_bytes() -> dict[str, int]:
    """The character by which vocabulary files write each byte: bytes that
    print stand for themselves, the others follow from code point 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens, merge ranks and the special token strings of a vocabulary file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        as_byte = printable_bytes()
        special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = special
        self.ids = {bytes(as_byte[c] for c in token): i
                    for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.bytes_of = {i: token for token, i in self.ids.items()}
        self.bytes_of |= {i: token.encode() for token, i in special.items()}
        self.ranks: dict[tuple[int, int], int] = {}
        self.made_of: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(parsed["model"]["merges"]):
            left, right = (bytes(map(as_byte.get, part)) for part in (
                merge.split(" ") if isinstance(merge, str) else merge))
            pair = self.ids[left], self.ids[right]
            self.ranks[pair] = rank
            self.made_of.setdefault(self.ids[left + right], (*pair, rank))
        self.longest = max(map(len, self.ids))

    def token_array(self) -> pa.Array:
        """Bytes of each token by id; gaps are empty."""
        return pa.array([self.bytes_of.get(i, b"") for i in range(max(self.bytes_of) + 1)],
                        pa.binary())

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these two again.

        Go back through the merges that made them, latest first.  The tokens
        that met at the boundary at some time must not have had a merge that
        came before the one by which either of them grew; of equal merges the
        leftmost comes first.
        """
        never = len(self.ranks)
        left_grew = right_grew = never
        while True:
            rank = self.ranks.get((left, right), never)
            if rank < left_grew and rank <= right_grew and rank < never:
                return False
            _, inner_left, left_made = self.made_of.get(left, (0, 0, -1))
            inner_right, _, right_made = self.made_of.get(right, (0, 0, -1))
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left, left_grew = inner_left, left_made
            else:
                right, right_grew = inner_right, right_made


class TokenPairs(dict):
    """Whether a token may follow another, worked out when first asked."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, pair: tuple[int, int]) -> bool:
        answer = self[pair] = self.vocabulary.stay_apart(*pair)
        return answer


class WordTrie:
    """Byte prefixes with their last token; see the module's description."""

    def __init__(self, vocabulary: Vocabulary, most_pairs: int = 250_000):
        self.vocabulary = vocabulary
        self.most_pairs = most_pairs
        self.pairs = TokenPairs(vocabulary)

    def encode_sorted(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words given in byte order, end to end, and the offsets
        of each word.  Sorted words visit the trie depth first."""
        ids, longest = self.vocabulary.ids, self.vocabulary.longest
        may_follow = self.pairs.__getitem__
        flat = array("i")
        offsets = [0]
        last, begins = [-1], [0]  # by length of the prefix
        before = b""
        for word in words:
            if len(self.pairs) > self.most_pairs:
                self.pairs.clear()
            shared = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del last[shared + 1:], begins[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    token = ids.get(word[start:end])
                    if token is not None and (
                            not start or may_follow((last[start], token))):
                        break
                last.append(token)
                begins.append(start)
            tokens = []
            end = len(word)
            while end:
                tokens.append(last[end])
                end = begins[end]
            flat.extend(reversed(tokens))
            offsets.append(len(flat))
            before = word
        return np.array(flat, np.int64), np.array(offsets, np.int64)


class Encoder:
    """Encodes text columns; ``words`` turns sorted distinct words into ids."""

    def __init__(self, words, special: dict[str, int]):
        self.words = words
        self.special = special
        self.table = character_classes()

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All token ids end to end, and the offset of each text's ids."""
        column = pc.fill_null(column, "")
        for content, token in self.special.items():
            if pc.any(pc.match_substring(column, content)).as_py():
                return self._around(column, content, token)
        texts = flatten(column)
        starts = word_starts(texts, self.table)
        codes, distinct = encode(pieces(texts.data, starts))
        order = pc.sort_indices(distinct).to_numpy()
        ids, offsets = self.words(distinct.take(pa.array(order)).to_pylist())
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        flat, ends = gather_lists(ids, offsets, place[codes])
        return flat, ends[np.searchsorted(starts, texts.offsets)]

    def _around(self, column: pa.Array, content: str, token: int):
        """Encode what stands between a special token's strings, then join."""
        parts = pc.split_pattern(column.cast(pa.large_string()), content)
        ids, offsets = self(parts.flatten())
        firsts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        joins = np.setdiff1d(np.arange(len(offsets) - 1), firsts[:-1])
        flat = np.insert(ids, offsets[joins], token)
        return flat, (offsets + np.searchsorted(joins, np.arange(len(offsets))))[firsts]


def decode(ids: np.ndarray, offsets: np.ndarray, tokens: pa.Array) -> list[str]:
    """Texts of the ids; bytes that are no UTF-8 become replacement characters."""
    return [text.decode("utf-8", "replace") for text in joined(ids, offsets, tokens, b"")]


def joined(ids: np.ndarray, offsets: np.ndarray, parts: pa.Array, separator: bytes,
           ) -> list[bytes]:
    """For each text, the parts its ids stand for, with a separator between."""
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), parts.take(pa.array(ids)))
    return pc.binary_join(lists, separator).to_pylist()


def _digests(definition: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        encoder = Encoder(WordTrie(vocabulary).encode_sorted, vocabulary.special)
        tokens = vocabulary.token_array()
        numerals = pa.array([str(i).encode() for i in range(len(tokens))], pa.binary())
        for batch in slices(batches):
            ids, offsets = encoder(batch.column("text"))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(offsets)),
                pa.array([hashlib.sha256(x).hexdigest()
                          for x in joined(ids, offsets, numerals, b",")]),
                pa.array([hashlib.sha256(x.encode()).hexdigest()
                          for x in decode(ids, offsets, tokens)]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return digest


def read_definition(path: str) -> str:
    """A tokenizer's JSON file, read once on the driver (a few megabytes)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def bpe_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns ``doc_id``, the number of tokens, the SHA-256 of the decimal ids
    joined by commas and that of the decoded text.  A NULL text counts as
    empty and has no tokens; rows that repeat are each returned.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _digests(read_definition(tokenizer_file)), RESULT)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each text as an array."""
    definition = read_definition(tokenizer_file)

    def ids_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(definition)
        encoder = Encoder(WordTrie(vocabulary).encode_sorted, vocabulary.special)
        for batch in slices(batches):
            ids, offsets = encoder(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                             pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])
    return docs.select("doc_id", "text").mapInArrow(ids_of, "doc_id long, ids array<int>")


def document_tokens(spark: SparkSession, source_dir: str,
                    tokenizer_file: str | None = None) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    from arena_analytics.llm.tables import default_tokenizer, read_table
    return bpe_round_trip(read_table(spark, source_dir, "documents"),
                          tokenizer_file or default_tokenizer("byte_bpe_50k.json"))
