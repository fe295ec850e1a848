import random
import re

from pyspark.sql import functions as F

from farelens.llm import decontamination as D


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, of_item in items:
        test = words(of_item)
        size = min(13, len(test))
        windows = {tuple(test[k : k + size]) for k in range(len(test) - size + 1)} if test else set()
        for k in range(len(own) - size + 1):
            if tuple(own[k : k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_hits_equal_a_search_of_all_windows(spark, monkeypatch):
    rng = random.Random(5)
    some = lambda k: " ".join(rng.choices(["ab", "Cd", "é9", "f", "g7", "hi"] + [f"v{n}" for n in range(40)], k=k))
    items = [(k, some(rng.choice([1, 5, 12, 13, 14, 40]))) for k in range(1, 25)] + [(30, None), (31, ""), (32, "...")]
    items.append((33, items[5][1]))
    texts = [None, "", "?!", "ab"]
    for _ in range(40):
        item = rng.choice(items[:24])[1].split()
        start = rng.randrange(len(item))
        texts.append(f"{some(rng.randrange(40))}, {' - '.join(item[start:]).upper()}. {some(rng.randrange(30))}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for block in (2_000_000, 60):  # one block of test items, and many
        monkeypatch.setattr(D, "BLOCK_WINDOWS", block)
        found = D.test_hits(docs, benchmark).select("doc_id", "hits.n_words", D.hit_words().alias("n"), "hits.items").collect()
        assert {r[0]: (r[1], r[2], r[3]) for r in found} == {k: expected(text, items) for k, text in enumerate(texts)}


def test_no_test_items(spark):
    docs = spark.createDataFrame([(1, "a text", 2)], "doc_id bigint, text string, hits int")
    found = D.test_hits(docs, spark.createDataFrame([], "item_id bigint, text string"))
    assert found.select("doc_id", F.size("hits.items"), D.contaminated()).collect() == [(1, 0, False)]
