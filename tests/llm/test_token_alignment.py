import os
import random
from collections import Counter, defaultdict

import pytest

from farelens.llm.token_alignment import Aligner, align_texts, document_alignment

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary files")

SIGNS = ["a", "the", "The", "'s", "don't", " ", "  ", "   ", "\n", "\t", " ", "9", "12345", "é", "ß", "中文", "🙂", "\U00013000", "é", "--", "!!!", "<|endoftext|>", "<s>", "\x00", "\x1c", "\x85", "international", "\r\n", "<0x41>"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def by_whole_text(texts, paths):
    """Align whole texts by the decoded bytes of every token alone."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    a, b = tokenizers.Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    aligner = Aligner(*(open(p, "rb").read() for p in paths))
    a_bytes, b_bytes = aligner.a_bytes.to_pylist(), aligner.b_bytes.to_pylist()
    out = []
    for text in texts:
        groups = []
        if text:
            sides = [(a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)]
            if all(b"".join(table[i] for i in ids) == (" " + text).encode() for ids, table in sides):
                ends = []
                for ids, table in sides:
                    at, found = 0, {}
                    for i in ids:
                        at += len(table[i])
                        found[at] = i
                    ends.append(found)
                start = 0
                for cut in sorted(ends[0].keys() & ends[1].keys()):
                    groups.append([[i for at, i in side.items() if start < at <= cut] for side in ends])
                    start = cut
        out.append(groups)
    return out


def test_words_align_as_whole_texts_do(spark, paths):
    rng = random.Random(11)
    texts = ["", None, " ", "a ", "▁", "one ▁ two", "x" * 5000, *SIGNS]
    texts += ["".join(rng.choices(SIGNS, k=rng.randrange(1, 30))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in align_texts(docs, *paths).collect()}
    for k, groups in enumerate(by_whole_text(texts, paths)):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert rows[k]["groups"] == written, texts[k]
        assert (rows[k]["n_a"], rows[k]["n_b"], rows[k]["n_groups"]) == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
    assert sum(r["n_a"] > 0 for r in rows.values()) > 500


def test_link_counts_over_the_corpus(spark, paths, tmp_path):
    rng = random.Random(12)
    texts = ["", None, *["".join(rng.choices(SIGNS, k=rng.randrange(1, 40))) for _ in range(200)]]
    spark.createDataFrame([(k, t, "odd") for k, t in enumerate(texts)], "doc_id bigint, text string, links string").write.parquet(f"{tmp_path}/documents.parquet")
    links = [[(g[0][-1], g[1][-1]) for g in groups] for groups in by_whole_text(texts, paths)]
    counts = Counter(pair for of in links for pair in of)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    rows = document_alignment(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        of = links[r["doc_id"]]
        expected = (len(of), sum(counts[p] == most[p[1]] for p in of), sum(counts[p] for p in of))
        assert (r["n_links"], r["n_best"], r["count_sum"]) == expected
        assert (r["groups_sha256"] == "") == (not of)


def test_no_texts(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_alignment(spark, str(tmp_path)).count() == 0
