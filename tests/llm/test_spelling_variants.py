import random
import re
import zlib
from collections import Counter

from farelens.llm import spelling_variants as sv


def edits(word, letters):
    """All texts one edit away."""
    cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return near - {word}


def by_edits(counts):
    letters = set("".join(counts))
    near = {w: [x for x in edits(w, letters) if x in counts] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def some_words(rng, letters, n, sizes):
    counts = {}
    for _ in range(n):
        word = "".join(rng.choices(letters, k=rng.choice(sizes)))
        counts[word] = int(10 ** rng.uniform(0, 5))
    return counts


def test_variants_equal_all_edits(spark, monkeypatch):
    monkeypatch.setattr(sv, "SCANNED", 500)
    rng = random.Random(13)
    counts = some_words(rng, "abcé", 3000, [1, 2, 3, 5, 6, 7, 8, 9]) | some_words(rng, "ab", 500, [9, 10, 11]) | {"a" * k: 10**k for k in range(1, 9)}
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n bigint")
    expected = by_edits(counts)
    for crowded in (10**6, 30):  # whole groups, and groups dealt anew by the place of the edit
        rows = [tuple(r) for r in sv.spelling_variants(words, crowded=crowded).collect()]
        assert len(rows) == len(expected) and set(rows) == expected


def test_words_of_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sv, "TEXT_PART", 50)
    monkeypatch.setattr(sv, "COUNTED", 100)
    rng = random.Random(14)
    common = ["".join(rng.choices("abcdeÀéÿ", k=rng.randrange(6, 12))) for _ in range(30)]
    signs = [" ", "\n", ", ", "ŁŁ", "中", "-", "_1"]
    texts = ["", None, "Àbcdefg" * 300, *["".join(w.upper() if rng.random() < 0.1 else w + rng.choice(signs) for w in rng.choices(common, k=60)) for _ in range(200)]]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, n int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    counts = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{k}:{word}".encode())
            if code % 31 == 0:
                word = word[: code % len(word)] + word[code % len(word) + 1 :]
            counts[word] += 1
    expected = by_edits({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2})
    rows = [tuple(r) for r in sv.document_words(spark, str(tmp_path)).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(r[1] for r in rows)


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
