"""Group spelling variants: words one edit apart, each rare form under its common one.

Two words one edit apart agree on all letters before the edit and all letters after it. So each
word joins two groups: one by its first half, for edits behind it, and one by its second half,
for edits before that. A group with too many words is dealt anew by the exact place of the edit;
what is left then differs in a letter or two, so the alphabet bounds the group's size.

Within a group the words are sorted. Each word goes down the list with three cells of its edit
matrix per letter. Neighbours in the list share their first letters, so their rows are kept and
only the rest is computed. Where the shared letters already need two edits, all words that start
with them are skipped.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import RunTables, documents
from farelens.session import cpu_partitioned

SHORTEST = 7  # letters
CROWDED = 20_000  # words in one group
SCANNED = 40_000  # words scanned together
COUNTED = 200_000  # distinct words counted in a task before they go on
TEXT_PART = 1 << 20

RUNS = re.compile(rb"[a-z\xC0-\xFF]+")


def _long_runs(text: str, shortest: int) -> Iterator[list[bytes]]:
    """Letter runs of a text in Latin-1, A-Z in lower case; a long text comes in parts."""
    data = text.encode("latin-1", "replace").lower()
    pattern, start = re.compile(rb"[a-z\xC0-\xFF]{%d,}" % shortest), 0
    while start < len(data):
        stop = start + TEXT_PART
        if stop < len(data) and (run := RUNS.match(data, stop)):
            stop = run.end()
        yield pattern.findall(data, start, stop)
        start = stop


def count_words(docs: DataFrame, shortest: int = SHORTEST, drop_one_in: int | None = None) -> DataFrame:
    """Words of at least ``shortest`` letters (A-Z, U+00C0 to U+00FF) and how often they occur: ``word, n``.

    With ``drop_one_in``, that share of the words of each text loses a letter, chosen by a hash of
    ``doc_id`` and word. This plants known misspellings. Null and empty texts have no words; repeated
    rows count each time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                start = zlib.crc32(f"{name}:".encode())
                for runs in _long_runs(text or "", shortest):
                    for word, n in Counter(runs).items():
                        if drop_one_in:
                            code = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                            if code % drop_one_in == 0:
                                place = code % len(word)
                                word = word[:place] + word[place + 1 :]
                        total[word] += n
                if len(total) > COUNTED:
                    yield send(total)
                    total.clear()
        yield send(total)

    def send(total: Counter[bytes]) -> pa.RecordBatch:
        kept = {w.decode("latin-1"): n for w, n in total.items() if len(w) >= shortest}
        return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array(kept.values(), pa.int64())], ["word", "n"])

    counted = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class SortedWords:
    """Sorted groups of words, with what neighbours share and where each shared start ends."""

    def __init__(self, words: list[str], starts: np.ndarray):
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        width = int(self.sizes.max()) + 2
        letters = np.array([w.encode("latin-1") for w in words], f"S{width}")
        self.letters = letters.view(np.uint8).reshape(len(words), width)
        differ = self.letters[1:] != self.letters[:-1]
        self.shared = np.append(0, np.where(differ.any(axis=1), differ.argmax(axis=1), width - 1))
        self.shared[starts] = -1
        index = np.arange(len(words) + 1)
        self.after = np.empty((width, len(words) + 1), np.int64)  # first word behind all that share so many letters
        for depth in range(width):
            ends = np.where(np.append(self.shared, -1) < depth, index, len(words))
            self.after[depth] = np.append(np.minimum.accumulate(ends[::-1])[::-1][1:], len(words))
        self.group_end = self.after[0]

    def near(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of places in one group whose words are exactly one edit apart."""
        n, width = self.letters.shape
        rows = np.full((n, width, 3), 2, np.uint8)  # per word and depth: cells before, on and behind the diagonal
        rows[:, 0] = 2, 0, 1
        word = np.arange(n)
        at, depth = word + 1, np.zeros(n, np.int64)
        found: list[tuple[np.ndarray, np.ndarray]] = [(word[:0], word[:0])]
        while True:
            left = at < self.group_end[word]
            if not left.all():
                word, at, depth = word[left], at[left], depth[left]
            if not len(word):
                return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])
            before, on, behind = rows[word, depth].T
            done = depth == self.sizes[at]
            # The last cell that counts is the one at the end of both words.
            place = self.sizes[word] - self.sizes[at] + 1
            hit = done & (place >= 0) & (place <= 2)
            hit[hit] = rows[word[hit], depth[hit], place[hit]] == 1
            if hit.any():
                found.append((word[hit], at[hit]))
            letter = self.letters[at, depth]
            first = np.minimum(before + (self.letters[word, depth - 1] != letter), on + 1)
            second = np.minimum(np.minimum(on + (self.letters[word, depth] != letter), behind + 1), first + 1)
            third = np.minimum(behind + (self.letters[word, np.minimum(depth + 1, width - 1)] != letter), second + 1)
            depth = depth + 1
            skip = done | (np.minimum(np.minimum(first, second), third) > 1)
            down = ~skip
            rows[word[down], depth[down]] = np.minimum(np.stack([first, second, third], axis=1)[down], 2)
            following = self.after[np.minimum(depth, width - 1)[skip], at[skip]]
            following = np.where(done[skip], at[skip] + 1, following)
            at[skip] = following
            depth[skip] = np.maximum(self.shared[np.minimum(following, n - 1)], 0)


def _near_in_groups(rows: pa.Table) -> pa.RecordBatch:
    """Both directions of each pair of near words: ``word, near, near_n``."""
    words, counts = rows["word"].to_pylist(), rows["n"].to_numpy()
    keys = rows["key"].combine_chunks()
    starts = np.append(0, 1 + np.flatnonzero(pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)))
    listed = SortedWords(words, starts)
    a, b = listed.near()
    # The shorter length and the place where the words first differ name the one group that returns the pair.
    own = (listed.letters[a] != listed.letters[b]).argmax(axis=1) < rows["upto"].to_numpy()[a]
    own &= np.minimum(listed.sizes[a], listed.sizes[b]) == rows["size"].to_numpy()[a]
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    text = rows["word"].combine_chunks()
    return pa.RecordBatch.from_arrays([text.take(pa.array(a)), text.take(pa.array(b)), pa.array(counts[b])], ["word", "near", "near_n"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted rows in whole groups."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SCANNED:
            rows = pa.Table.from_batches(held)
            whole = pc.sum(pc.not_equal(rows["key"], rows["key"][-1])).as_py()
            if whole:
                yield _near_in_groups(rows.slice(0, whole))
            held = rows.slice(whole).combine_chunks().to_batches()
    if sum(map(len, held)):
        yield _near_in_groups(pa.Table.from_batches(held))


def _grouped(rows: DataFrame, size: Column, places: Column) -> DataFrame:
    """Put each word into the group of words that agree outside the places ``low`` to ``upto``.

    ``size`` is the length of the shorter word of a pair.
    """
    placed = rows.select("word", "n", size.alias("size"), F.explode(places).alias("place")).select("word", "n", "size", "place.low", "place.upto")
    behind = F.greatest(F.col("size") - F.col("upto"), F.lit(0))
    letters = F.col("word").substr(F.lit(1), F.col("low")), F.right("word", behind)
    return placed.withColumn("key", F.concat_ws(" ", "size", "low", "upto", *letters))


def near_words(words: DataFrame, tables: RunTables, crowded: int = CROWDED) -> DataFrame:
    """All words one edit apart, in both directions: ``word, near, near_n``.

    ``words`` has distinct words of Latin-1 letters and their counts, ``word, n``.
    """
    sizes = F.array(F.length("word") - 1, F.length("word"))
    sized = words.select("word", "n", F.explode(sizes).alias("size")).where("size > 0")

    def place(low: Column, upto: Column) -> Column:
        return F.struct(low.cast("int").alias("low"), upto.cast("int").alias("upto"))

    size = F.col("size")
    half = F.floor(size / 2)
    placed = _grouped(sized, size, F.array(place(half, size + 1), place(F.lit(0), half)))
    full = tables.save(placed.groupBy("key").count().where(F.col("count") > crowded).select("key"))
    apart = placed.join(full, "key", "left_semi")
    apart = _grouped(apart, size, F.transform(F.sequence(F.col("low"), F.col("upto") - 1), lambda p: place(p, p + 1)))
    rows = placed.join(full, "key", "left_anti").unionByName(apart).select("key", "word", "n", "size", "upto")
    return cpu_partitioned(rows, "key").sortWithinPartitions("key", "word").mapInArrow(_scan, "word string, near string, near_n bigint")


def spelling_variants(words: DataFrame, factor: int = 10, crowded: int = CROWDED) -> DataFrame:
    """The common form of each word: ``word, form, root, n, n_near, form_n``.

    A word's form is the most frequent word one edit away (the first in code-point order among
    equals), if it occurs at least ``factor`` times as often. ``root`` follows the forms to the last
    one. ``words`` has distinct words and their counts, ``word, n``; rows with a null are left out.
    """
    tables = RunTables(words.sparkSession, "spelling")
    words = tables.save(words.select("word", "n").dropna())
    near = near_words(words, tables, crowded)
    nothing = F.lit(None)
    rows = near.select("word", nothing.cast("bigint").alias("n"), F.struct((-F.col("near_n")).alias("less"), "near").alias("best"))
    rows = rows.unionByName(words.select("word", "n", nothing.cast(rows.schema["best"].dataType).alias("best")))
    rated = rows.groupBy("word").agg(F.max("n").alias("n"), F.count("best").alias("n_near"), F.min("best").alias("best"))
    common = -F.col("best.less") >= factor * F.col("n")
    forms = tables.save(rated.select("word", "n", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")))

    # Counts grow by the factor from form to form, which bounds the steps; each join doubles them.
    most = forms.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, factor)))
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps)) if steps > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_words(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the repeated words of all documents, one in 31 of them misspelt."""
    words = count_words(documents(spark, root), drop_one_in=31)
    return spelling_variants(words.where("n >= 2"))
