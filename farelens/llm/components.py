"""Connected components of graphs whose edges are rows, and of sets that are similar enough."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.tables import RunTables


def components(edges: DataFrame, tables: RunTables) -> DataFrame:
    """Component of every node on an edge: ``node, component`` from edges ``a, b``.

    Each step moves every node to the node of least random rank within two edges and
    contracts the graph to the nodes that were moved to. A star of any size is one step, a
    chain loses most of its nodes in each. The steps are then joined one after another.
    """
    edges = edges.where("a <> b")
    edges = tables.save(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = None
    seed = 0
    while labels is None or not edges.isEmpty():
        seed += 1
        rank = lambda node, seed=seed: F.struct(F.xxhash64(node, F.lit(seed)).alias("rank"), F.col(node).alias("node"))
        near = edges.groupBy("a").agg(F.min(rank("b")).alias("least")).select("a", F.least("least", rank("a")).alias("least"))
        near = tables.save(near)
        two = edges.join(near.select(F.col("a").alias("b"), F.col("least").alias("other")), "b").groupBy("a").agg(F.min("other").alias("other"))
        moved = tables.save(near.join(two, "a").select(F.col("a").alias("node"), F.least("least", "other")["node"].alias("component")))
        shorter = (
            edges.join(moved.toDF("a", "to_a"), "a").join(moved.toDF("b", "to_b"), "b")
            .where("to_a <> to_b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        )
        shorter = tables.save(shorter)
        tables.drop(edges, near)
        edges = shorter
        if labels is None:
            labels = moved
        else:
            further = labels.join(moved.toDF("component", "to"), "component", "left")
            labels = tables.save(further.select("node", F.coalesce("to", "component").alias("component")))
    return labels


MOVED_BYTES = 5


def packed(shingles: np.ndarray) -> bytes:
    """A set as it is moved to its comparisons: the leading ``MOVED_BYTES`` bytes of each hash.

    Two different shingles of a pair of texts with n words share them with a chance of n * n / 2**40,
    which matters only where the pair is within one shingle of the limit.
    """
    leading = shingles.astype("<u8") >> np.uint64(64 - 8 * MOVED_BYTES)
    return leading.view(np.uint8).reshape(-1, 8)[:, :MOVED_BYTES].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    moved = np.frombuffer(data, np.uint8).reshape(-1, MOVED_BYTES)
    return np.pad(moved, ((0, 0), (0, 8 - MOVED_BYTES))).view("<u8").ravel()


def _similar(percent: int) -> Callable:
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            both = np.sort(np.concatenate([unpacked(x.as_py()), unpacked(y.as_py())]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")


SKETCH_WORDS = 8
FEW = 16
BLOCK = 2048
LISTED = 8


def sketch(shingles: np.ndarray) -> np.ndarray:
    """A bit for each part of the hash range: whether the set has an odd number of shingles there.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _may_be_similar(percent: int, a: str, b: str) -> Column:
    """Whether the sketches of two structs ``size, sketch`` allow their sets to be similar."""
    bits = reduce(Column.__add__, (F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in range(SKETCH_WORDS)))
    return (100 + percent) * bits <= (100 - percent) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _compare_blocks(percent: int) -> Callable:
    """Pairs of one block pair whose sketches allow a link; its rows come one after another.

    Similar sets meet under many keys. Each row lists its set's least keys in ``met_under``; a
    pair is returned under the least key on both lists only, or under all if there is none.
    """

    def possible(block: pa.Table) -> Iterator[np.ndarray]:
        ids, sizes, components = (block.column(c).to_numpy() for c in ("set_id", "size", "component"))
        bits = block.column("sketch").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_WORDS)
        met_under = block.column("met_under").combine_chunks().flatten().to_numpy().reshape(-1, LISTED)
        key, never = block.column("key")[0].as_py(), np.iinfo(np.int64).max
        low = block.column("part").to_numpy() == block.column("low").to_numpy()
        high = np.flatnonzero(block.column("part").to_numpy() == block.column("high").to_numpy())
        for rows in np.array_split(np.flatnonzero(low), low.sum() // 64 + 1):
            differing = np.bitwise_count(bits[rows, None] ^ bits[high]).sum(axis=2, dtype=np.int64)
            near = (100 + percent) * differing <= (100 - percent) * (sizes[rows, None] + sizes[high])
            x, y = np.nonzero(near & (components[rows, None] != components[high]))
            x, y = rows[x], high[y]
            shared = np.where((met_under[x, :, None] == met_under[y, None]).any(axis=2), met_under[x], never).min(axis=1)
            here = (shared == key) | (shared == never)
            yield np.sort(np.stack([ids[x[here]], ids[y[here]]]), axis=0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in chain(batches, [None]):
            parts = ([rest] if rest else []) + ([pa.Table.from_batches([batch])] if batch else [])
            if not parts:
                continue
            rows = pa.concat_tables(parts)
            block = np.stack([rows.column(c).to_numpy() for c in ("key", "low", "high")])
            starts = np.concatenate([[0], np.flatnonzero((block[:, 1:] != block[:, :-1]).any(axis=0)) + 1])
            ends = np.append(starts[1:], rows.num_rows)
            whole = len(starts) - (batch is not None)  # the last block may go on in the next batch
            found = [pairs for a, b in zip(starts[:whole], ends[:whole], strict=True) for pairs in possible(rows.slice(a, b - a))]
            if found:
                pairs = np.unique(np.concatenate(found, axis=1), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
            rest = rows.slice(starts[-1])

    return compare


def link(met: DataFrame, stored: Callable[[DataFrame], DataFrame], sketches: DataFrame, percent: int, tables: RunTables) -> DataFrame:
    """Components of sets with a Jaccard similarity of ``percent`` or more: ``node, component``.

    ``met`` has ``key, set_id, size``; only sets under the same key are compared. ``stored``
    gets a table of ``set_id`` and returns at least these sets as ``set_id, shingles``: 64-bit
    hashes, ``packed``. ``sketches`` has ``set_id, size, sketch`` once for each set; pairs whose
    sketches differ too much are dropped before their sets are moved.

    Of the sets under one key, the first is compared with all others, then the first few, then
    each with each, but never sets that are in one component by then. So no link between
    components is missed, and a group of thousands of copies needs one comparison for each.
    The last step goes by blocks of ``BLOCK`` sets, so its tasks stay small.
    """
    of_key = Window.partitionBy("key")
    ends = {"least": F.min("component").over(of_key), "most": F.max("component").over(of_key)}
    apart = lambda df: df.withColumns(ends).where("least <> most").drop("least", "most")
    met = tables.save(apart(met.withColumn("component", F.col("set_id"))).distinct())
    links, labels = None, None
    for first in (1, FEW, None):
        ranked = met.withColumn("rank", F.row_number().over(of_key.orderBy("set_id")))
        if first:
            pivots = ranked.where(F.col("rank") <= first).select("key", F.struct("rank", "set_id", "size", "component").alias("pivot"))
            pairs = ranked.join(pivots, "key").where("rank > pivot.rank AND component <> pivot.component")
            pairs = pairs.where(100 * F.least("size", "pivot.size") >= percent * F.greatest("size", "pivot.size"))
            pairs = pairs.select(F.col("pivot.set_id").alias("a"), F.col("set_id").alias("b")).distinct()
            own = sketches.select("set_id", F.struct("size", "sketch"))
            pairs = pairs.join(own.toDF("a", "of_a"), "a").join(own.toDF("b", "of_b"), "b")
            pairs = pairs.where(_may_be_similar(percent, "of_a", "of_b")).select("a", "b")
        else:
            part = F.floor((F.col("rank") - 1) / BLOCK)
            parts = ranked.drop("size").withColumn("part", part).withColumn("last", F.max("part").over(of_key))
            parts = parts.withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
            keys = met.groupBy("set_id").agg(F.array_sort(F.collect_list("key")).alias("keys"))
            listed = F.array(*[F.coalesce(F.get("keys", F.lit(k)), F.get("keys", F.lit(0))) for k in range(LISTED)])
            parts = parts.join(sketches, "set_id").join(keys.select("set_id", listed.alias("met_under")), "set_id").select(
                "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "set_id", "component", "size", "sketch", "met_under"
            )
            blocks = parts.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            pairs = blocks.mapInArrow(_compare_blocks(percent), "a bigint, b bigint").distinct()
        pairs = tables.save(pairs)
        sets = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct())
        sets = tables.save(sets.dropDuplicates(["set_id"]))
        both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
        found = tables.save(both.where(_similar(percent)("of_a", "of_b")).select("a", "b"))
        tables.drop(sets, pairs)
        links = found if links is None else links.unionByName(found)
        labels = components(links, tables)
        if first:
            rest = ranked.where(F.col("rank") > first).select("key", "set_id", "size")
            rest = rest.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
            compared, met = met, tables.save(apart(rest.withColumn("component", F.coalesce("component", "set_id"))))
            tables.drop(compared)
    return labels
