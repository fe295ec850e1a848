import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from farelens.llm.bpe import Tokenizer, round_trip
from farelens.llm import language_model
from farelens.llm.language_model import perplexity, score_texts, seat

SIGNS = ["a", "the", "The", "'s", "'LL", "don't", " ", "  ", "\n", "\t", " ", " ", "9", "12345", "é", "ß", "中文", "🙂", "́", "--", "!!!", "<|endoftext|>", "\x00", "\x1c", "\x85", "٣", "international", "\r\n"]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")
def test_tokens_equal_the_reference_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    known.no_truncation()
    known.no_padding()
    rng = random.Random(6)
    texts = ["", *SIGNS, "a" * 3000, *["".join(rng.choices(SIGNS, k=rng.randrange(1, 30))) for _ in range(600)]]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id bigint, text string")
    for row in round_trip(docs, Tokenizer(spark, path)).collect():
        ids = np.frombuffer(row["token_ids"] or b"", "<u4").tolist()
        assert ids == (known.encode(texts[row["doc_id"]], add_special_tokens=False).ids if row["doc_id"] >= 0 else [])
        assert row["decoded"] == known.decode(ids, skip_special_tokens=False)


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(7)
    ends = {"a": ["bo", "ba"], "o": ["x1", "y2"], "1": ["ta."], "2": ["so."], ".": ["ma", "mo"]}

    def text():
        words = ["ma"]
        while len(words) < 30:
            words.append(rng.choice(ends[words[-1][-1]]))
        return " ".join(words)

    texts = {k: text() for k in range(300)} | {300: "", 301: None, 302: "Unknown words MA"}
    rows = score_texts(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"))
    saved = {r["doc_id"]: r for r in rows.collect()}
    tokens = {k: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for k, t in texts.items()}
    held_out = {k: zlib.crc32(str(k).encode()) % 5 == 1 for k in texts}
    counts = Counter(w for k, of in tokens.items() if not held_out[k] for w in of)
    total = sum(counts.values())
    for k, row in saved.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[k])
        assert (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"]) == (held_out[k], len(tokens[k]), sum(w in counts for w in tokens[k]), total)
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
    found = {r["held_out"]: r for r in perplexity(rows.where("doc_id < 300")).collect()}
    assert found[True]["perplexity"] < 0.7 * found[True]["base_perplexity"]


def test_model_knows_which_word_follows_which(spark):
    # All words end alike and are equally frequent; only the whole preceding word tells the next one.
    rng = random.Random(8)
    names = [f"{a}{b}a" for a in "bcdfgklm" for b in "aeiou"]
    follow = {a: (b, c) for a, b, c in zip(names, rng.sample(names, len(names)), rng.sample(names, len(names)), strict=True)}

    def text():
        words = [rng.choice(names)]
        while len(words) < 30:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    rows = score_texts(spark.createDataFrame([(k, text()) for k in range(300)], "doc_id bigint, text string"))
    found = {r["held_out"]: r for r in perplexity(rows).collect()}
    assert found[True]["perplexity"] < 3 < 30 < found[True]["base_perplexity"]


def one_at_a_time(customers, weight, discount, rng, sweeps=3000):
    """Mean number of tables when each customer in turn gets up and sits down again."""
    sizes, total = [customers], 0
    for _ in range(sweeps):
        for _ in range(customers):
            k = rng.choices(range(len(sizes)), sizes)[0]
            sizes[k] -= 1
            sizes = [n for n in sizes if n]
            k = rng.choices(range(len(sizes) + 1), [*(n - discount for n in sizes), weight])[0]
            sizes = [*sizes[:k], sizes[k] + 1, *sizes[k + 1 :]] if k < len(sizes) else [*sizes, 1]
        total += len(sizes)
    return total / sweeps


@pytest.mark.parametrize(("customers", "weight", "discount"), [(2, 0.5, 0.3), (6, 1.0, 0.7), (25, 3.0, 0.5), (40, 0.7, 0.8)])
def test_seating_equals_one_at_a_time_sampling(customers, weight, discount):
    tables = seat(np.full(50_000, customers), np.full(50_000, weight), discount, np.random.default_rng(1))
    assert tables.mean() == pytest.approx(one_at_a_time(customers, weight, discount, random.Random(2)), rel=0.06)


def test_seating_of_many_customers(monkeypatch):
    customers, weight = np.full(50_000, 1000), np.repeat([0.1, 1.0, 5.0, 20.0], 12_500)
    exact = seat(customers, weight, 0.7, np.random.default_rng(1)).reshape(4, -1)
    monkeypatch.setattr(language_model, "EXACT", 256)
    limit = seat(customers, weight, 0.7, np.random.default_rng(2)).reshape(4, -1)
    assert limit.mean(1) == pytest.approx(exact.mean(1), rel=0.03)
    assert limit.std(1) == pytest.approx(exact.std(1), rel=0.05)


def test_no_texts_to_learn_from(spark):
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
