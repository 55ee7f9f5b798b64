"""Planted benchmark items, and edit distances by the plain dynamic programme."""

from __future__ import annotations

import random

import pyarrow as pa

from arena_analytics.llm.benchmark_overlap import (Benchmark, contaminated_documents,
                                                   edit_distance_within, find_items, normalise)
from arena_analytics.llm.text_arrays import character_classes


def nearest(item, text):
    row = [0] * (len(text) + 1)
    for i, x in enumerate(item, 1):
        new = [i]
        for j, y in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_edit_distance():
    rng = random.Random(1)
    for _ in range(1000):
        a = bytes(rng.choices(b"abc", k=rng.randint(1, 12)))
        b = bytes(rng.choices(b"abc", k=rng.randint(0, 16)))
        assert edit_distance_within(a, b) == nearest(a, b)


def word(rng):
    return "".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(2, 10)))


def test_finds_edited_items_and_nothing_else(spark):
    rng = random.Random(2)
    items = [" ".join(word(rng) for _ in range(rng.randint(20, 40))) for _ in range(40)]
    rows, planted = [], {}
    for doc_id in range(400):
        words = [word(rng) for _ in range(rng.randint(0, 300))]
        if doc_id % 2:
            item = rng.randrange(40)
            copy = items[item].split()
            for _ in range(doc_id % 4):  # replaced, dropped or new words
                k = rng.randrange(len(copy))
                copy[k:k + 1] = rng.choice([[word(rng)], [], [copy[k], "new"]])
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in copy]
            text = " ".join(copy).encode()
            if nearest(items[item].encode(), text) <= 0.2 * len(items[item]):
                planted[doc_id] = item
        rows.append((doc_id, " ".join(words), 1))
    rows += [(1000, None, 1), (1000, "", 1), (None, items[0], 1), (None, items[0], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, distance int")
    benchmark = spark.createDataFrame([*enumerate(items), (None, None), (90, "a b"), (91, "")],
                                      "item_id int, text string")
    for size in (4 << 20, 2000):  # one block of items, then several
        found = [(r.doc_id, r.item_id) for r in find_items(docs, benchmark, block_bytes=size)
                 .collect()]
        assert found.count((None, 0)) == 2
        found = {x for x in found if x[0] is not None}
        assert found <= set(planted.items())
        assert len(found) >= 0.98 * len(planted)


def test_every_exact_copy_is_found(spark, test_data_dir):
    folder = f"{test_data_dir}/sf0.01"
    table = character_classes()

    def plain(text):
        return normalise(pa.array([text or ""]), table).data.tobytes()

    items = {r.item_id: plain(r.text) for r in
             spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    texts = {r.doc_id: b" " + plain(r.text) for r in
             spark.read.parquet(f"{folder}/documents.parquet").collect()}
    exact = {(d, i) for d, text in texts.items() for i, item in items.items()
             if b" " + item in text}
    found = contaminated_documents(spark, folder).collect()
    assert exact and exact <= {(r.doc_id, r.item_id) for r in found}
    assert {(r.doc_id, r.item_id) for r in found if r.distance == 0} == exact


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_items(docs, none).collect() == []
    assert find_items(docs.where("false"), none).collect() == []


def test_finds_every_copy_up_to_the_edit_bound():
    rng = random.Random(4)
    items = [" ".join(word(rng) for _ in range(rng.randint(8, 40))) for _ in range(100)]
    items += [" ".join(rng.choices("0123456789", k=k)) for k in (8, 12, 30, 60)]
    known = Benchmark([*enumerate(items)], 0.2)
    for share in (0, 0.1, 0.15, 0.19, 0.2):
        for spread in (False, True):
            copies = []
            for item in items:
                letters, n = [*item], int(share * len(item))
                places = ([k * len(item) // n for k in range(n)] if spread
                          else rng.sample(range(len(item)), n))
                for k in places:
                    if letters[k] != " ":  # another letter, none, or one more
                        letters[k] = rng.choice(["z", "", letters[k] + "z"])
                copies.append(f"{word(rng)} {''.join(letters)} {word(rng)}")
            found = known.search(normalise(pa.array(copies), character_classes()))
            assert {(k, k) for k in range(len(items))} <= {(t, i) for t, i, _ in found}


def test_short_items_and_scripts_without_blanks(spark):
    long = "春天的时候河边的柳树都发芽了孩子们在草地上放风筝老人坐在长椅上晒太阳"
    items = [(1, "Who wrote Hamlet?"), (2, long), (3, "河边有什么"), (4, "42"), (5, "?!")]
    texts = [(1, "So: who wrote Hamlet"), (2, "who wrote hamlets"), (3, f"今天{long}真好"),
             (4, f"今天{long.replace('孩子', '大人')}真好"), (5, "请问河边有什么东西"), (6, "is 42."),
             (7, "1421"), (8, "who wrote"), (9, "hamlet")]
    found = find_items(spark.createDataFrame(texts, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (3, 2), (4, 2), (5, 3), (6, 4)}
    assert {r.doc_id for r in found if r.distance} == {4}


def test_seeds_are_long_and_no_more_than_needed():
    rng = random.Random(5)
    items = ["".join(rng.choices("abcdefgh", k=k)) for k in range(71, 400)]
    known = Benchmark([*enumerate(items)], 0.2)
    assert known.sizes == [9]
    assert len(known.seeds) == sum(int(0.2 * len(item)) // 2 + 1 for item in items)


def test_character_classes_are_worked_out_once():
    assert character_classes() is character_classes()
    assert not character_classes().flags.writeable
