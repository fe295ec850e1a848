"""Find passages of test sets in training documents by winnowing.

Every text is a sequence of words. Among each ``WIDTH`` consecutive ``GRAM``-word hashes the
smallest is kept as a fingerprint, so two texts that share ``WINDOW`` consecutive words share
a fingerprint inside them. Documents look up their fingerprints in those of the test items,
and each hit is extended to the whole windows around it. An item shorter than a window is one
window as a whole and is looked up at every position.

The test items are read in blocks of at most ``BLOCK_WINDOWS`` windows. Each block is sent to
the tasks on its own and adds its hits to the documents' earlier ones, so a larger test set
takes more steps, not more memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import documents
from farelens.llm.words import ALPHANUMERIC, Lookup, ngrams, split_words, text_blocks

WINDOW = 13
GRAM = 7
WIDTH = WINDOW - GRAM + 1
BLOCK_WINDOWS = 2_000_000
SHARE = 20  # a document is contaminated when a 20th of its words or more are hit

HITS = "struct<n_words:bigint,spans:array<struct<start:int,end:int>>,items:array<bigint>>"


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Positions of hashes that are the smallest of some ``WIDTH`` consecutive ones."""
    if len(grams) < WIDTH:
        return np.arange(len(grams))
    least = grams[: len(grams) - WIDTH + 1].copy()
    for k in range(1, WIDTH):
        np.minimum(least, grams[k : k + len(least)], out=least)
    kept = np.zeros(len(grams), bool)
    for k in range(WIDTH):
        kept[k : k + len(least)] |= grams[k : k + len(least)] == least
    return np.flatnonzero(kept)


class TestWindows:
    """The windows of a block of test items, by length, with the items that hold each."""

    __test__ = False

    def __init__(self, windows: dict[int, list[tuple[np.ndarray, int | None]]], marks: list[np.ndarray]):
        self.marks = Lookup(np.concatenate([*marks, np.empty(0, np.uint64)]))
        self.by_length: dict[int, tuple[Lookup, np.ndarray, np.ndarray]] = {}
        for length, found in windows.items():
            hashes = np.concatenate([h for h, _ in found])
            named = np.concatenate([np.full(len(h), item is not None) for h, item in found])
            items = np.concatenate([np.full(len(h), item or 0, np.int64) for h, item in found])
            lookup = Lookup(hashes)
            place = np.searchsorted(lookup.hashes, hashes[named])
            order = np.lexsort((items[named], place))
            self.by_length[length] = lookup, np.searchsorted(place[order], np.arange(len(lookup.hashes) + 1)), items[named][order]

    def hits(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each window length: where such windows start, and the rows and items of the hits."""
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        for length, (lookup, ends, items) in self.by_length.items():
            count = len(hashes) - length + 1
            if count <= 0:
                continue
            if length == WINDOW:
                grams = ngrams(hashes, GRAM)
                kept = fingerprints(grams)
                near, _ = self.marks.find(grams[kept])
                starts = np.unique(kept[near][:, None] - np.arange(WIDTH))
                starts = starts[(starts >= 0) & (starts < count)]
                windows = ngrams_at(hashes, starts, length)
            else:
                starts, windows = np.arange(count), ngrams(hashes, length)
            at, place = lookup.find(windows)
            whole = rows[starts[at]] == rows[starts[at] + length - 1]
            starts, place = starts[at][whole], place[whole]
            pairs = np.unique(np.stack([rows[starts], place]), axis=1)
            sizes = ends[pairs[1] + 1] - ends[pairs[1]]
            each = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            yield length, starts, np.repeat(pairs[0], sizes), items[np.repeat(ends[pairs[1]], sizes) + each]


def ngrams_at(hashes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The same hashes as ``ngrams`` gives, at some positions only."""
    return ngrams(hashes[(starts[:, None] + np.arange(n)).ravel()], n)[::n] if len(starts) else np.empty(0, np.uint64)


def test_blocks(benchmark: DataFrame) -> Iterator[TestWindows]:
    """Read the test items and cut them into blocks; at least one, if only an empty one."""
    windows: dict[int, list] = {}
    marks: list[np.ndarray] = []
    size = 0
    for item, text in benchmark.select("item_id", "text").toLocalIterator():
        for _, data, offsets in text_blocks(pa.array([text], pa.string())):
            hashes = split_words(data, offsets, ALPHANUMERIC).hashes
            length = min(WINDOW, len(hashes))
            for k in range(0, len(hashes) - length + 1 if length else 0, BLOCK_WINDOWS):
                part = hashes[k : k + BLOCK_WINDOWS + length - 1]
                windows.setdefault(length, []).append((np.unique(ngrams(part, length)), item))
                if length == WINDOW:
                    grams = ngrams(part, GRAM)
                    marks.append(np.unique(grams[fingerprints(grams)]))
                size += len(part)
                if size >= BLOCK_WINDOWS:
                    yield TestWindows(windows, marks)
                    windows, marks, size = {}, [], 0
    yield TestWindows(windows, marks)


test_blocks.__test__ = False


def _lists(rows: np.ndarray, n: int, values: pa.Array) -> pa.Array:
    """Lists of the values by row; ``rows`` is sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), values)


def find_hits(texts: pa.Array, tests: TestWindows, earlier: pa.Array | None) -> pa.Array:
    """Words, hit spans and hit items of each text, together with those found earlier."""
    out = []
    for first, data, offsets in text_blocks(texts):
        n = len(offsets) - 1
        words = split_words(data, offsets, ALPHANUMERIC)
        edges = np.zeros(len(words.hashes) + 1, np.int64)
        found = [np.empty((2, 0), np.int64)]
        if earlier is not None:
            before = earlier[first : first + n]
            spans, items = before.field("spans"), before.field("items")
            rows = np.repeat(np.arange(n), spans.value_lengths().to_numpy())
            np.add.at(edges, words.bounds[rows] + spans.flatten().field("start").to_numpy(), 1)
            np.add.at(edges, words.bounds[rows] + spans.flatten().field("end").to_numpy(), -1)
            found.append(np.stack([np.repeat(np.arange(n), items.value_lengths().to_numpy()), items.flatten().to_numpy()]))
        for length, starts, rows, items in tests.hits(words.hashes, words.bounds):
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + length, -1)
            found.append(np.stack([rows, items]))
        hit = np.cumsum(edges)[:-1] > 0
        row = np.repeat(np.arange(n), np.diff(words.bounds))
        joined = hit[1:] & hit[:-1] & (row[1:] == row[:-1])
        start = np.flatnonzero(hit & ~np.concatenate([[False], joined])[: len(hit)])
        end = np.flatnonzero(hit & ~np.concatenate([joined, [False]])[: len(hit)]) + 1
        base = words.bounds[row[start]]
        spans = pa.StructArray.from_arrays(
            [pa.array(start - base, pa.int32()), pa.array(end - base, pa.int32())], names=["start", "end"]
        )
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        out.append(pa.StructArray.from_arrays(
            [pa.array(np.diff(words.bounds), pa.int64()), _lists(row[start], n, spans), _lists(pairs[0], n, pa.array(pairs[1], pa.int64()))],
            names=["n_words", "spans", "items"],
        ))
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.int64()))])
    return pa.chunked_array([x.cast(kind) for x in out], kind).combine_chunks()


def test_hits(docs: DataFrame, benchmark: DataFrame, column: str = "hits") -> DataFrame:
    """Add to each document a struct of its word count, hit word spans and hit items.

    ``docs`` has ``text``; ``benchmark`` has ``item_id, text``. A word is hit when it lies in a
    window of a test item that occurs in the document; spans count words from 0 and leave out
    their end. Null and empty texts have no words and no hits; an item without an id hits words
    but isn't listed. Rows and other columns stay as they are, but for one named ``column``.
    """
    hits = None
    for block in test_blocks(benchmark):
        search = _search(docs.sparkSession.sparkContext.broadcast(block), hits is None)
        hits = search("text") if hits is None else search("text", hits)
    return docs.withColumn(column, hits)


def _search(tests: Broadcast, first: bool) -> Callable[..., Column]:
    """Column function that looks up one block of test items, alone or after earlier blocks."""

    def begin(texts: pa.Array) -> pa.Array:
        return find_hits(texts, tests.value, None)

    def go_on(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return find_hits(texts, tests.value, earlier)

    return F.arrow_udf(begin if first else go_on, HITS).asNondeterministic()


test_hits.__test__ = False


def hit_words(hits: str = "hits") -> Column:
    """Number of words in the hit spans."""
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(hits: str = "hits") -> Column:
    """Whether the hit words are a notable share of the document."""
    return (hit_words(hits) > 0) & (SHARE * hit_words(hits) >= F.col(f"{hits}.n_words"))


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those shared with test items, the items, and the verdict."""
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = test_hits(documents(spark, root).select("doc_id", "text"), benchmark)
    names = F.array_sort(F.transform("hits.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        hit_words().alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        F.col("hits.spans").alias("spans"),
    )
