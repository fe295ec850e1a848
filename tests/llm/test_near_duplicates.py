import random
import re
from itertools import combinations
from farelens.llm.similarity_join import near_duplicates

WORDS = [f"w{k}" for k in range(400)]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def least_linked(docs):
    sets = {i: shingles(text) for i, text in docs}
    least = {i: i for i in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {(i, len(sets[i]), least[i]) for i in sets}


def edited(text, n, rng):
    words = text.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return " ".join(words)


def test_components_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d e", "a b c d e f"]
    for size in (6, 9, 14, 22, 30, 70, 200):
        base = " ".join(rng.choices(WORDS, k=size))
        texts += [base, base.upper()] + [edited(base, rng.randrange(1, 2 + size // 12), rng) for _ in range(12)]
        texts.append(base + " " + " ".join(rng.choices(WORDS, k=size // 4)))
    # Many texts that share a long passage, more than are compared with each other at first.
    passage = " ".join(rng.choices(WORDS, k=60))
    texts += [edited(passage, k % 6, rng) + " " + " ".join(rng.choices(WORDS, k=k % 25)) for k in range(90)]
    docs = list(enumerate(texts))
    rows = [(i, text, "x", 1) for i, text in docs + docs[-3:]]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, set_id string, key int")).collect()
    assert len(found) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == least_linked(docs)
