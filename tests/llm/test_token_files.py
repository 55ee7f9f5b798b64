"""Packed ids and flat token files, by round trip and brute force."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from arena_analytics.llm.packed_ids import (document_ids, pack, packed_documents, read_packed,
                                            unpack, write_packed)
from arena_analytics.llm.separator_scan import count_separated, read_flat_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31, 32])
def test_any_range_unpacks(width):
    rng = np.random.default_rng(width)
    for n in (0, 1, 63, 64, 65, 1000):
        ids = rng.integers(0, 1 << width, n)
        packed = pack(ids, width)
        assert len(packed) == -(-n * width // 8)
        assert unpack(packed, width, 0, n).tolist() == ids.tolist()
        a, b = n // 3, n - n // 4
        assert unpack(packed, width, a, b).tolist() == ids[a:b].tolist()


def expected(rows):
    tokenizer = Tokenizer.from_file(FILE)
    start, found = 0, []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        found.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return found


def test_every_document_in_order(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()
    found = packed_documents(spark, folder).orderBy("doc_id").collect()
    assert [*map(tuple, found)] == expected([(r.doc_id, r.text) for r in docs])


def test_null_repeated_and_single_reads(spark, tmp_path):
    rows = [(None, "no id"), (1, None), (2, "# two"), (2, "# two"), (9, "nine <|endoftext|>")]
    docs = spark.createDataFrame([(t, i, "x") for i, t in rows], "text string, doc_id long, ids string")
    write_packed(docs, FILE, str(tmp_path / "packed"))
    found = read_packed(spark, str(tmp_path / "packed")).orderBy("start").collect()
    assert [*map(tuple, found)] == expected(rows)
    two = [*Tokenizer.from_file(FILE).encode("# two").ids, 2]
    assert document_ids(spark, str(tmp_path / "packed"), 2) == [two, two]
    assert document_ids(spark, str(tmp_path / "packed"), 5) == []


def test_empty_table_packs(spark, tmp_path):
    write_packed(spark.createDataFrame([], "doc_id long, text string"), FILE, str(tmp_path / "p"))
    assert read_packed(spark, str(tmp_path / "p")).collect() == []


def brute_force(ids, end):
    found, start = [], 0
    for i, x in enumerate(ids):
        if x == end:
            found.append((len(found), start, i - start, True))
            start = i + 1
    return found + [(len(found), start, len(ids) - start, False)] * (start < len(ids))


def test_documents_cross_blocks(spark):
    rng = random.Random(3)
    rows, want = [], []
    for file in range(8):
        ids = [rng.choice([5, 6, 7, 7, 7] if file else [5]) for _ in range(rng.randint(0, 60))]
        ids = [i if i != 6 or file % 2 else 9 for i in ids]
        want += [(file, *x) for x in brute_force(ids, 9)]
        block = 0
        while ids:
            n = rng.randint(0, 6)
            rows.append((file, block, np.array(ids[:n], "<u4").tobytes() or None))
            ids, block = ids[n:], block + 1
    blocks = spark.createDataFrame(rows, "file int, block int, ids binary")
    assert sorted(map(tuple, count_separated(blocks, 9).collect())) == sorted(want)


def test_raw_files(spark, tmp_path):
    ids = np.random.default_rng(0).integers(0, 50, 600_000).astype("<u2")
    ids.tofile(tmp_path / "a.bin")
    (tmp_path / "b.bin").write_bytes(b"")
    found = count_separated(read_flat_files(spark, str(tmp_path), 2), 49, 2).orderBy("document")
    assert [tuple(r)[1:] for r in found.collect()] == brute_force(ids.tolist(), 49)


def test_flat_file_above_two_gigabytes(spark, tmp_path):
    with open(tmp_path / "one file.bin", "wb") as file:  # a hole of zeros takes no room on disk
        file.truncate((2 << 30) + 4096)
        for place in (100, 2 << 30):
            file.seek(place)
            file.write(np.array([9], "<u4").tobytes())
    found = count_separated(read_flat_files(spark, str(tmp_path)), 9).orderBy("document").collect()
    ends = [25, 1 << 29, (1 << 29) + 1024]
    assert [tuple(r)[1:] for r in found] == [
        (0, 0, ends[0], True), (1, ends[0] + 1, ends[1] - ends[0] - 1, True),
        (2, ends[1] + 1, ends[2] - ends[1] - 1, False)]
