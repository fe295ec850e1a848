"""Score texts with a hierarchical Pitman-Yor language model.

The model is a tree of Chinese restaurants. Each word has a restaurant that seats the words
that follow it; the tables of all these are customers of the restaurant of all words, whose own
tables draw from equally likely words. Gibbs sampling seats all customers again and again; word
probabilities are averaged over the seatings after ``BURN_IN`` sweeps.

The model is two tables: pairs of neighbouring words, and words. A word's row has the sums of
its own restaurant and its place in the restaurant of all words. A sweep joins pairs with both
their words, seats them, and sends the number of tables back to the words; each sweep uses the
sums of the one before it. All customers of a dish are seated together, by drawing their number
of tables given all other dishes: what removing and seating them one by one leads to. A pair
seen once always has one table, so only the others are seated. Texts are scored in groups of
about ``GROUP_BYTES``: a group asks for the rows of its own words and pairs, so no task holds
the vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import RunTables, documents
from farelens.llm.words import split_words, text_blocks

SWEEPS = 6
BURN_IN = 2
STRENGTH = 1.0  # concentration of every restaurant
EXACT = 1024  # customers of a dish up to whom the chances of all numbers of tables are summed up
GROUP_BYTES = 16 << 20  # text scored at a time
EVEN = 4096  # up to so many groups have a partition each; of more, partitions get several
FOLDS = 5
HELD_OUT = 1

END = np.uint64(0x656E64)  # stands for the end of a text, which the first word of the next one follows


class Sums(NamedTuple):
    """Sums of one seating: the discount after a word, and the restaurant of all words."""

    pair_discount: float
    discount: float
    customers: int
    tables: int
    n_words: int

    def unknown(self) -> float:
        """Chance of a word that no text had."""
        return (STRENGTH + self.discount * self.tables) / (STRENGTH + self.customers) / (self.n_words + 1)

    def chance(self, customers, tables):
        """Chance of a word by its customers and tables, as columns or arrays."""
        return (customers - self.discount * tables) / (STRENGTH + self.customers) + self.unknown()


def tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of rows: each token's word, the word before it and its row. A text ends with ``END``."""
    for first, data, offsets in text_blocks(texts):
        words = split_words(data, offsets)
        n = len(offsets) - 1
        rows = np.repeat(np.arange(n), np.diff(words.bounds))
        at = words.bounds[1:] + np.arange(n)  # places of the ends among the tokens
        inner = np.ones(len(rows) + n, bool)
        inner[at] = False
        word = np.full(len(inner), END)
        word[inner] = words.hashes
        row = np.zeros(len(inner), np.int64)
        row[inner], row[at] = rows, np.arange(n)
        yield word, np.concatenate([[END], word[:-1]]), first + row


def _pair(context, word):
    """One key for two words' hashes."""
    return (context << np.uint64(1)) ^ word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(tokens(batch.column(0)))
        if found:
            word, context = (np.concatenate([f[k] for f in found]) for k in (0, 1))
            _, at, n = np.unique(_pair(context, word), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(context[at].view(np.int64)), pa.array(word[at].view(np.int64)), pa.array(n)], ["context", "word", "n"])


@lru_cache(4)
def _ways(discount: float, most: int) -> np.ndarray:
    """Log weight of seating ``c`` customers at ``t`` tables, in row ``c`` and column ``t - 1``.

    These are generalised Stirling numbers: the next customer opens a table, or joins one of
    ``t`` tables with weight ``c - discount * t``.
    """
    tables = np.arange(1, most + 1)
    ways = np.full((most + 1, most), -np.inf, np.float32)
    row = np.full(most, -np.inf)
    row[0] = 0
    ways[1] = row
    for c in range(1, most):
        joined = row[:c] + np.log(c - discount * tables[:c])
        row[1 : c + 1] = np.logaddexp(np.append(joined[1:], -np.inf), row[:c])
        row[0] = joined[0]
        ways[c + 1] = row
    return ways


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series without its constant; for arguments above 50."""
    return (x - 0.5) * np.log(x) - x + 1 / (12 * x)


def seat(customers: np.ndarray, weight: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Draw the number of tables of each dish from its distribution given all other dishes.

    ``weight`` is the restaurant's pull towards a new table for the dish. ``t`` tables have the
    chance ``weight ** t`` times the weight of seating the customers at ``t`` tables. Of more
    than ``EXACT`` customers, the later ones open a number of tables that nears a Poisson
    distribution, and each earlier table loses weight by as much as the customers grow.
    """
    tables = np.minimum(customers, 1)
    ways = _ways(discount, EXACT)
    order = np.argsort(customers, kind="stable")
    order = order[customers[order] > 1]
    while len(order):
        # Rows of about a million numbers; the customers of a block are at most twice its fewest.
        fewest = int(customers[order[0]])
        width = min(2 * fewest, EXACT)
        size = min(int(np.searchsorted(customers[order], width, "right")) if fewest < EXACT else len(order), max((1 << 20) // width, 1))
        block, order = order[:size], order[size:]
        c, w = customers[block], weight[block]
        t = np.arange(1, width + 1)
        chance = ways[np.minimum(c, EXACT), :width] + np.log(w)[:, None] * t
        if fewest >= EXACT:
            chance += _log_gamma(c[:, None] - discount * t) - _log_gamma(EXACT - discount * t)
        chance = np.cumsum(np.exp(chance - chance.max(1, keepdims=True)), 1)
        tables[block] = 1 + (chance < rng.random(len(block))[:, None] * chance[:, -1:]).sum(1)
        if fewest >= EXACT:
            tables[block] += rng.poisson(w / discount * (1 - (EXACT / c) ** discount))
    return tables


def _rng(seed: int, *first: int) -> np.random.Generator:
    return np.random.default_rng([seed, *(int(x) & (2**63 - 1) for x in first)])


def _seat_pairs(sums: Sums, seed: int, sampled: bool) -> Callable:
    """Seat each pair's customers anew; add its tables to ``seats`` if the sweep is a sample."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = sums.pair_discount
        for batch in batches:
            if batch.num_rows:
                context, word, n, seats, after, chance = (batch.column(c).to_numpy() for c in ("context", "word", "n", "seats", "after", "chance"))
                tables = seat(n, (STRENGTH + d * after) * chance, d, _rng(seed, context[0], word[0]))
                yield pa.RecordBatch.from_arrays([*map(pa.array, (context, word, n, tables, seats + sampled * tables))], ["context", "word", "n", "tables", "seats"])

    return rows


def _seat_words(sums: Sums, seed: int) -> Callable:
    """Seat the customers of the restaurant of all words anew."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pull = (STRENGTH + sums.discount * sums.tables) / (sums.n_words + 1)
        for batch in batches:
            if batch.num_rows:
                before = batch.column("before").to_numpy()
                tables = seat(before, np.full(len(before), pull), sums.discount, _rng(seed, batch.column("word")[0].as_py()))
                yield batch.set_column(batch.schema.get_field_index("tables"), "tables", pa.array(tables))

    return rows


def _by_word(pairs: DataFrame, **values: tuple[Column, Column]) -> DataFrame:
    """Sum up pairs by each of their words; a value is what a pair adds to its first and second word."""
    sides = [F.struct(F.col(side).alias("word"), *[F.lit(v[k]).cast("bigint").alias(name) for name, v in values.items()]) for k, side in enumerate(("context", "word"))]
    return pairs.select(F.inline(F.array(*sides))).groupBy("word").agg(*[F.sum(name).alias(name) for name in values])


def _sums(words: DataFrame, pair_discount: float) -> Sums:
    total = lambda of: F.coalesce(F.sum(of), F.lit(0))
    rare = [total((F.col("before") == k).cast("bigint")) for k in (1, 2)]
    customers, tables, n_words, once, twice = words.agg(total("before"), total("tables"), F.count("*"), *rare).first()
    return Sums(pair_discount, _discount(once, twice), customers, tables, n_words)


def _discount(once: int, twice: int) -> float:
    """The discount follows from how many dishes are rare."""
    return min(max((once + 0.5) / (once + 2 * twice + 1), 0.05), 0.95)


def train(texts: DataFrame, tables: RunTables) -> tuple[DataFrame, DataFrame, list[Sums]]:
    """Pairs with their tables over all samples, words with ``seatings``, and each sample's sums.

    A word's ``seatings`` are three numbers for each sample: the tables of its own restaurant,
    and its customers and tables in the restaurant of all words. Its own restaurant has ``n``
    customers, for each of its tokens is followed by one.
    """
    counts = texts.select("text").mapInArrow(_count, "context bigint, word bigint, n bigint")
    pairs = tables.save(counts.groupBy("context", "word").agg(F.sum("n").alias("n")))
    once, twice = pairs.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    lone, none = (F.col("n") == 1).cast("bigint"), F.lit(0)
    words = _by_word(pairs, n=(none, F.col("n")), after=(F.lit(1), none), before=(none, F.lit(1)), lone_after=(lone, none), lone_before=(none, lone))
    words = tables.save(words.select("*", F.lit(1).cast("bigint").alias("tables"), F.array().cast("array<bigint>").alias("seatings")))
    seated = pairs.where("n > 1").withColumn("seats", F.lit(0).cast("bigint"))
    sums, samples = _sums(words, _discount(once, twice)), []
    for sweep in range(SWEEPS):
        sampled = sweep >= BURN_IN
        asked = seated.select("context", "word", "n", "seats").join(words.select(F.col("word").alias("context"), "after"), "context")
        asked = asked.join(words.select("word", sums.chance(F.col("before"), F.col("tables")).alias("chance")), "word")
        last = seated, words
        seated = tables.save(asked.mapInArrow(_seat_pairs(sums, sweep, sampled), "context bigint, word bigint, n bigint, tables bigint, seats bigint"))
        moved = _by_word(seated, more_after=(F.col("tables"), none), more_before=(none, F.col("tables")))
        now = {side: F.col(f"lone_{side}") + F.coalesce(f"more_{side}", none) for side in ("after", "before")}
        words = words.join(moved, "word", "left").withColumns(now).drop("more_after", "more_before")
        words = words.mapInArrow(_seat_words(sums, sweep), words.schema)
        if sampled:
            words = words.withColumn("seatings", F.concat("seatings", F.array("after", "before", "tables")))
        words = tables.save(words)
        tables.drop(*last)
        sums = _sums(words, sums.pair_discount)
        samples += [sums] * sampled
    single = pairs.where("n = 1").withColumn("seats", F.lit(len(samples)).cast("bigint"))
    return single.unionByName(seated.drop("tables")), words.select("word", "n", "seatings"), samples


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and pairs of each group of texts."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        groups = batch.column("part").to_numpy()
        for word, context, row in tokens(batch.column("text")):
            part_of = groups[row]
            for part in np.unique(part_of):
                here = part_of == part
                keys = np.concatenate([[END], word[here], _pair(context[here], word[here])])
                found[part] = np.union1d(found.get(part, np.empty(0, np.uint64)), keys)
    for part, keys in found.items():
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), part)), pa.array(keys.view(np.int64))], ["part", "key"])


SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"


def _places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of keys in a sorted list; that of unknown ones is its length."""
    at = np.searchsorted(known, keys)
    return np.where(np.append(known, 0)[at] == keys, at, len(known))


def _scorer(total: int, n_words: int, unknown: list[float]) -> Callable:
    """Score a group of texts; ``unknown`` is the chance of a new word in each sample."""

    def score(texts: pa.Table, model: pa.Table) -> pa.Table:
        model = model.combine_chunks().sort_by("key")
        is_word = model.column("samples").is_valid().to_numpy()
        keys, n, taken = (model.column(c).to_numpy() for c in ("key", "n", "taken"))
        known, pairs = keys[is_word], keys[~is_word]
        # The last word and the last pair are those that training had not.
        counts, taken = np.append(n[is_word], 0), np.append(taken[~is_word], 0)
        numbers = model.column("samples").combine_chunks().drop_null().flatten().to_numpy().reshape(len(known), 2, len(unknown))
        numbers = np.concatenate([numbers, [[np.full(len(unknown), 1 / len(unknown)), unknown]]])
        base = np.log10((counts + 0.5) / (total + 0.5 * (n_words + 1)))
        out = np.zeros((4, texts.num_rows))
        for word, context, row in tokens(texts.column("text").combine_chunks()):
            at = _places(known, word.view(np.int64))
            before = np.concatenate([_places(known, np.array([END]).view(np.int64)), at[:-1]])
            pair = _places(pairs, _pair(context, word).view(np.int64))
            chance = taken[pair] / (STRENGTH + counts[before]) + np.einsum("ts,ts->t", numbers[before, 0], numbers[at, 1])
            for k, values in enumerate((np.ones(len(word)), at < len(known), base[at], np.log10(chance))):
                out[k] += np.bincount(row, values, texts.num_rows)
        return pa.table({
            "doc_id": texts.column("doc_id"), "held_out": texts.column("held_out"),
            "n_tokens": out[0].astype(np.int64), "n_known": out[1].astype(np.int64), "base_score": out[2], "score": out[3],
        })

    return score


def _group_ids(spark: SparkSession, n: int) -> list[int]:
    """Numbers for ``n`` groups, each of which Spark hashes to a partition of its own out of ``n``."""
    ids: dict[int, int] = {}
    first = 0
    while len(ids) < n:
        numbers = spark.range(first, first + 20 * n, 1, 1)
        for number, part in numbers.select("id", F.pmod(F.hash("id"), F.lit(n))).collect():
            ids.setdefault(part, number)
        first += 20 * n
    return list(ids.values())


def _lookup(pairs: DataFrame, words: DataFrame, samples: list[Sums]) -> DataFrame:
    """One row for each pair and word of the model: ``key, n, taken, samples``.

    ``taken`` is a pair's own weight after its word. A word's ``samples`` are, for each sample,
    the share that its restaurant leaves to the parent, then its chance in the parent.
    """
    of = lambda k, which: F.element_at("seatings", 3 * k + which + 1)
    left = [(STRENGTH + s.pair_discount * of(k, 0)) / (STRENGTH + F.col("n")) / len(samples) for k, s in enumerate(samples)]
    chances = [s.chance(of(k, 1), of(k, 2)) for k, s in enumerate(samples)]
    numbers = F.array(*left, *chances).cast("array<float>")
    taken = F.col("n") - samples[0].pair_discount * F.col("seats") / len(samples)
    pair = F.shiftleft("context", 1).bitwiseXOR(F.col("word"))
    known = words.select(F.col("word").alias("key"), "n", F.lit(None).cast("double").alias("taken"), numbers.alias("samples"))
    return known.unionByName(pairs.select(pair.alias("key"), "n", taken.alias("taken")), allowMissingColumns=True)


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on four fifths of the documents and score all: log10 probabilities of whole texts.

    ``docs`` has ``doc_id, text``; each row comes back with ``held_out`` (a fifth, by the
    checksum of the id, which the model doesn't learn from), ``n_tokens``, ``n_known`` of them
    found in training, ``train_tokens``, ``base_score`` of a smoothed word-frequency model and
    ``score``. Null and empty texts are one token, their end.
    """
    tables = RunTables(docs.sparkSession, "language-model")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1
    parts = min(groups, EVEN + groups // 16)
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups).cast("bigint"))
    if parts == groups:
        ids = F.array(*map(F.lit, _group_ids(docs.sparkSession, groups))).cast("array<bigint>")
        part = F.element_at(ids, (part + 1).cast("int"))
    texts = docs.select("doc_id", "text", (fold == HELD_OUT).alias("held_out"))
    pairs, words, samples = train(texts.where("NOT held_out"), tables)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    grouped = texts.withColumn("part", part).repartition(parts, "part")
    found = grouped.mapInArrow(_asked, "part bigint, key bigint").join(_lookup(pairs, words, samples), "key").repartition(parts, "part")
    kind = dict(docs.dtypes)["doc_id"]
    scorer = _scorer(total, samples[0].n_words, [s.unknown() for s in samples])
    scored = grouped.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(scorer, f"doc_id {kind}, held_out boolean, {SCORES}")
    return scored.withColumn("train_tokens", F.lit(total).cast("bigint"))


def perplexity(scores: DataFrame) -> DataFrame:
    """Perplexity per token of the model and of word frequencies, held out and in training."""
    of = lambda score: F.pow(F.lit(10.0), -F.sum(score) / F.sum("n_tokens"))
    return scores.groupBy("held_out").agg(of("score").alias("perplexity"), of("base_score").alias("base_perplexity"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(documents(spark, root))
