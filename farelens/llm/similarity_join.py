"""Join texts whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Two such sets of sizes s and t differ in at most (s + t) / 7 shingles. Sets of like size cut
the universe of shingle hashes into the same number of segments. If one more segment is looked
at than shingles can differ, some segment is equal in both sets; its contents are a key under
which the two meet. Each set takes its first such segments and skips those that cost much
because many texts share them: empty ones and ones of common shingles only. Equal segments are
skipped on both sides alike, so no pair is lost; a set with too few others takes all.

Small sets would have nearly empty segments. They use half as many, each also without any one
of its shingles: then some segment differs in one shingle at most and still meets.

Sets that meet are first compared by small sketches, then in full. Texts with the same set
count as one set throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, repeat, takewhile

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.components import link, packed, sketch
from farelens.llm.tables import RunTables, documents
from farelens.llm.words import Lookup, mix, shingle_set, split_words, text_blocks

SHINGLE = 5
PERCENT = 75
BAND = 8.0  # size ratio within a band
SMALL = 24  # up to this size, segments meet without one of their shingles
SAMPLE = 16  # common shingles are looked for in one document of so many
SAMPLED_COPIES = 3
COMMON = 500_000  # common shingles known to the tasks, at most; the rest only cost more

# Smallest set size of each band.
BANDS = np.array(list(takewhile(lambda size: size < 2**40, accumulate(repeat(0), lambda size, _: max(size + 1, int(size * BAND)), initial=1))))


def differing(s: int, t: int) -> int:
    """Shingles that two linked sets of these sizes can differ in, at most."""
    return (s + t) * (100 - PERCENT) // (100 + PERCENT)


def keys(shingles: np.ndarray, common: Lookup) -> np.ndarray:
    """The keys under which a set meets every set that it may be linked with."""
    size = len(shingles)
    own = int(np.searchsorted(BANDS, size, "right")) - 1
    rare = np.ones(size, bool)
    rare[common.find(shingles)[0]] = False
    contents = mix(shingles)
    out = []
    for band in range(own, -1, -1):  # bands of the smaller set of a pair
        most = int(BANDS[band + 1]) - 1
        if 100 * most < PERCENT * size:
            break
        partner = size * 100 // PERCENT if band == own else most
        needed = differing(size, partner) + 1
        limit = differing(most, most * 100 // PERCENT) + 1
        segments = (limit + 1) // 2 if most <= SMALL else max(limit, most * 4 // 3)
        segment = ((shingles >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
        starts = np.concatenate([[0], np.flatnonzero(segment[1:] != segment[:-1]) + 1])
        sums = np.add.reduceat(contents, starts)
        filled = segment[starts]
        if most <= SMALL:
            without = np.repeat(sums, np.diff(np.append(starts, size))) - contents
            empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), filled)
            sums = np.concatenate([sums, without, np.zeros(len(empty), np.uint64)])
            filled = np.concatenate([filled, segment, empty])
        else:
            some = np.flatnonzero(np.logical_or.reduceat(rare, starts))
            if len(some) >= needed:
                sums, filled = sums[some[:needed]], filled[some[:needed]]
            elif len(starts) < needed:
                empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), filled)
                sums, filled = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([filled, empty])
        out.append(mix(sums + mix(filled + np.uint64(band << 40))))
    return np.unique(np.concatenate(out))


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            yield shingle_set(words.hashes[a:b], SHINGLE)


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles)))[0].astype(np.int64))


def _describe(texts: pa.Array) -> pa.Array:
    found = [(len(s), _set_id(s), sketch(s)) if len(s) else (0, None, None) for s in _sets(texts)]
    kinds = {"n_shingles": pa.int64(), "set_id": pa.int64(), "sketch": pa.list_(pa.int64())}
    return pa.StructArray.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, counts = np.unique(np.concatenate([*_sets(batch.column(0)), np.empty(0, np.uint64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), pa.array(counts)], ["shingle", "n"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Hashes of shingles found in several documents of a sample, the most frequent first."""
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0).select("text")
    counts = sample.mapInArrow(_count_shingles, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counts.where(F.col("n") >= SAMPLED_COPIES).orderBy(F.desc("n"), "shingle").limit(COMMON)
    return often.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)


def _keyed(common: Broadcast):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(common.value)
        seen: set[int] = set()
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                ids, found = [], []
                for shingles in _sets(batch.column(0)[k : k + 1000]):
                    if len(shingles) and (i := _set_id(shingles)) not in seen:
                        seen.add(i)
                        ids.append((i, len(shingles)))
                        found.append(keys(shingles, lookup))
                if ids:
                    each = np.repeat(np.array(ids, np.int64), list(map(len, found)), axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found).view(np.int64)), pa.array(each[:, 0]), pa.array(each[:, 1].astype(np.int32))], ["key", "set_id", "size"]
                    )

    return rows


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            sets = [s for s in _sets(batch.column(0)[k : k + 1000]) if len(s)]
            yield pa.RecordBatch.from_arrays([pa.array(map(_set_id, sets), pa.int64()), pa.array(map(packed, sets), pa.binary())], ["set_id", "shingles"])


def similar_sets(docs: DataFrame, described: DataFrame, tables: RunTables) -> DataFrame:
    """Components of the sets that meet others under a key: ``node, component``."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))
    met = docs.select("text").mapInArrow(_keyed(common), "key bigint, set_id bigint, size int")

    def stored(wanted: DataFrame) -> DataFrame:
        holders = described.join(wanted, "set_id").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
        texts = docs.select("doc_id", "text").join(holders, "doc_id", "left_semi").select("text")
        return texts.mapInArrow(_stored_sets, "set_id bigint, shingles binary")

    sketches = described.where("set_id IS NOT NULL").select("set_id", F.col("n_shingles").alias("size"), "sketch").dropDuplicates(["set_id"])
    return link(met, stored, sketches, PERCENT, tables)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For each document its ``n_shingles`` and ``component_id``, the least id it is linked with.

    ``docs`` has ``doc_id, text``; one row comes back for each, repeated ones too. Links are
    followed from text to text. Null texts and texts without words have no shingles and no links.
    """
    tables = RunTables(docs.sparkSession, "similarity")
    described = docs.select("doc_id", F.arrow_udf(_describe, "struct<n_shingles:bigint,set_id:bigint,sketch:array<bigint>>")("text").alias("d"))
    described = tables.save(described.select("doc_id", "d.*"))
    labels = similar_sets(docs, described, tables)
    found = described.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = found.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return found.join(least, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(documents(spark, root))
