import random
import re
from collections import Counter

from farelens.llm import importance, quality_rules
from farelens.llm.boilerplate import drop_boilerplate


def measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {k + i for k, w in enumerate(windows) if counts[w] > 1 for i in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measurements_and_policies(spark):
    texts = [None, "", " \n\t", "a b c", "a b c a b c", "a a a a a", "x\nx\n\n\nx ", "é # $ 𝄞 <b>", "a b c d a b c d a b\r\na b c", "word " * 60, " ".join(f"w{k}" for k in range(80))]
    rows = quality_rules.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in rows.collect()} == {k: measured(t) for k, t in enumerate(texts)}
    failed = {r["doc_id"] for r in rows.where(quality_rules.fails(quality_rules.BASE)).collect()}
    assert failed == {k for k, t in enumerate(texts) if (m := measured(t))[0] < 50 or 100 * m[4] > 50 * m[0]}
    ablation = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablation(rows, quality_rules.BASE).collect()}
    assert ablation == {"few_words": (9, 6), "repeated_words": (4, 1)}


def test_lines_on_many_pages_of_a_site_go(spark):
    pages = [(k, "a", f"Menu\ntext {k}\n\nMenu") for k in range(20)] + [(k, "b", f"only {k}\nrare" if k < 22 else f"only {k}") for k in range(20, 40)]
    pages += [(40, None, "Menu\nx"), (41, "a", None), (42, "a", ""), (43, "b", "Menu"), (44, "b", "copy\nof one")] + [(45, "b", "copy\nof one")] * 6
    docs = spark.createDataFrame([(*p, 7) for p in pages], "doc_id bigint, source string, text string, site int")
    found = drop_boilerplate(docs)
    assert found.columns == [*docs.columns, "n_dropped_lines"]
    want = [(k, f"text {k}\n" if site == "a" and k < 20 else text) for k, site, text in pages]
    assert Counter((r["doc_id"], r["text"]) for r in found.collect()) == Counter(want)


def test_lines_equal_a_count_of_pages(spark):
    # One site is small enough for the least number of pages to decide, the others for the ratio.
    rng = random.Random(3)
    docs = []
    for site, n in (("small", 60), ("middle", 400), (None, 900)):
        for _ in range(n):
            lines = [f"own {rng.random()}", *[f"line {k}" for k in range(40) if rng.random() < k / 800], "", " "]
            docs += [(len(docs), site, "\n".join(rng.sample(lines, len(lines))))] * rng.choice([1, 1, 1, 3])
    docs = [(k, *doc[1:]) for k, doc in enumerate(docs)]
    pages, counts = Counter(), Counter()
    for site, text in {doc[1:] for doc in docs}:
        pages[site] += 1
        counts.update((site, line) for line in set(text.split("\n")) if line.strip())
    goes = {(site, line) for (site, line), n in counts.items() if n >= 5 and n > 0.02 * pages[site]}
    assert {site for site, _ in goes} == set(pages) and any(n >= 5 and of not in goes for of, n in counts.items())
    want = {k: "\n".join(line for line in text.split("\n") if (site, line) not in goes) for k, site, text in docs}
    found = drop_boilerplate(spark.createDataFrame(docs, "doc_id bigint, source string, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == want


def test_repeated_lines_go_at_any_rate(spark):
    every = {"footer": 2, "menu": 12, "notice": 30, "licence": 100, "template": 200, "chance": 250}
    pages = [(k, "a", "\n".join([f"text {k}", *[line for line, n in every.items() if k % n == 0]])) for k in range(1000)]
    docs = spark.createDataFrame(pages, "doc_id bigint, source string, text string")
    want = {k: f"text {k}\nchance" if k % 250 == 0 else f"text {k}" for k in range(1000)}
    assert {r["doc_id"]: r["text"] for r in drop_boilerplate(docs, ratio=0.001).collect()} == want


def test_good_texts_weigh_more(spark):
    good, bad = "the river runs past the old mill and on to the sea", "buy now cheap pills click here for more cheap pills today"
    docs = spark.createDataFrame([(k, f"{good if k % 2 else bad} {k}") for k in range(400)] + [(400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(100)] + [(None, 1, 0)], "doc_id bigint, quality int, toxic int")
    rows = {r["doc_id"]: r for r in importance.resample(docs, labels).collect()}
    assert len(rows) == 402 and not rows[400]["kept"] and not rows[401]["kept"]
    held_out = [rows[k] for k in range(100, 400)]
    assert min(r["log_importance"] for r in held_out if r["doc_id"] % 2) > max(r["log_importance"] for r in held_out if not r["doc_id"] % 2)
    right = sum(r["kept"] == bool(r["doc_id"] % 2) for r in held_out)
    assert right > 270
    unlabelled = importance.resample(docs, labels.limit(0)).where("kept").count()
    assert unlabelled == 400
