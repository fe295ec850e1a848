"""Align the tokens of two tokenizers: a byte-level BPE and a sentencepiece model.

Both tokenizers report which characters each token covers. Where a token of each side ends
after the same whole character, the text is cut. Characters that one side splits over several
tokens have no such span; there the decoded bytes of the tokens say where each of them ends.
The groups between the cuts hold the tokens that stand for the same bytes, and the last tokens
of a group, which end together, are linked.

Of two linked tokens, the shorter one is the end of the longer one. So the vocabularies bound
the number of distinct linked pairs, however large the corpus: at most one for each ending of
each token. That table is the only thing sent to all tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.bpe import byte_signs
from farelens.llm.tables import RunTables, documents

MEMO_BYTES = 80 << 20  # aligned words that a worker keeps
WORDS = 10_000  # words aligned at a time
LINE = 50  # words given to the tokenizers as one text
ROWS = 200  # texts sent back at a time

# Both tokenizers start anew at a space that follows a visible character.
CUT = re.compile(r"(?<=\S) (?=.)", re.DOTALL)

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"


class Aligner:
    """Aligns texts word by word; words repeat, so those seen lately are kept."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(byte_level.decode())
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_proto=pieces)

        signs = byte_signs()
        known = {i: bytes(signs[c] for c in token) for token, i in self.a.get_vocab().items() if signs.keys() >= set(token)}
        self.a_bytes = pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())
        names = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = pa.array(
            [bytes([int(n[3:5], 16)]) if self.b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)],
            pa.large_binary(),
        )
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)
        self.recent: dict[str, tuple | None] = {}
        self.older: dict[str, tuple | None] = {}
        self.size = 0

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, bytes]]:
        """Counts, groups and sorted link codes of each text."""
        cut = [(CUT.split(t) if self.by_word else [t]) if t else [] for t in texts]
        self.learn(set().union(*cut))
        out = []
        for words in cut:
            parts = [self.recent[w] for w in words]
            if not parts or None in parts:
                out.append((0, 0, 0, "", b""))
                continue
            n_a, n_b, groups, links = zip(*parts)
            codes = np.sort(np.frombuffer(b"".join(links), np.int64))
            out.append((sum(n_a), sum(n_b), len(codes), "".join(groups)[:-1], np.diff(codes, prepend=0).tobytes()))
        return out

    def learn(self, words: set[str]) -> None:
        """Make ``recent`` hold all ``words``, aligning those not seen lately."""
        if self.size > MEMO_BYTES // 2:
            self.recent, self.older, self.size = {}, self.recent, 0
        missing = [w for w in words if w not in self.recent]
        self.keep({w: self.older[w] for w in missing if w in self.older})
        new = [w for w in missing if w not in self.recent]
        for k in range(0, len(new), WORDS):
            part = new[k : k + WORDS]
            self.keep(self.align_words(part))

    def keep(self, found: dict[str, tuple | None]) -> None:
        """Remember aligned words; each takes about 400 bytes besides its text, groups and links."""
        self.recent.update(found)
        self.size += 400 * len(found) + sum(map(len, found)) + sum(len(f[2]) + len(f[3]) for f in found.values() if f)

    def align_words(self, words: list[str]) -> dict[str, tuple[int, int, str, bytes] | None]:
        """Token counts, groups and link codes of each word, or None where a tokenizer changes its bytes."""
        solid = [w for w in words if not w[-1].isspace()]  # a word behind white space wouldn't start anew
        lines = [solid[k : k + LINE] for k in range(0, len(solid), LINE)] + [[w] for w in words if w[-1].isspace()]
        found, changed = self.align_lines(lines)
        again, lost = self.align_lines([[w] for line in changed for w in line])
        return found | again | dict.fromkeys(w for line in lost for w in line)

    def align_lines(self, lines: list[list[str]]) -> tuple[dict[str, tuple], list[list[str]]]:
        """Align the words of each line, and name the lines whose bytes a tokenizer changes."""
        if not lines:
            return {}, []
        texts = [" ".join(line) for line in lines]
        a = self.a.encode_batch([" " + t for t in texts], add_special_tokens=False)
        b = self.b.encode(texts, return_type="offset_mapping", num_threads=1)
        a_side = _Side([e.ids for e in a], [e.offsets for e in a], 0, self.a_bytes)
        b_side = _Side([e["ids"] for e in b], [e["offsets"] for e in b], 1, self.b_bytes)
        spaced = [b" " + t.encode() for t in texts]
        data = b"".join(spaced)
        if not a_side.data == data == b_side.data:
            same = [a_side.joined(i) == t == b_side.joined(i) for i, t in enumerate(spaced)]
            right = self.align_lines([line for line, ok in zip(lines, same, strict=True) if ok])
            return right[0], [line for line, ok in zip(lines, same, strict=True) if not ok]

        characters = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
        characters = np.append(characters, len(data))  # where each character starts
        first = np.cumsum([0, *(1 + len(t) for t in texts)])
        a_ends, b_ends = a_side.ends(first, characters), b_side.ends(first, characters)
        cuts, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        codes = a_side.ids[a_last] * len(self.b_bytes) + b_side.ids[b_last]

        # Write the tokens of each group, those of A first, each with the sign that follows it.
        group = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(group, kind="stable")
        ids, group = np.concatenate([a_side.ids, b_side.ids])[order], group[order]
        after = np.where(np.append(group[1:] == group[:-1], False), 0, 1 + group % 2)
        written = [f"{i}{',|;'[k]}" for i, k in zip(ids.tolist(), after.tolist(), strict=True)]

        words = list(chain.from_iterable(lines))
        ends = characters[np.cumsum([0, *(1 + len(w) for w in words)])]
        n_a, n_b = (np.diff(np.searchsorted(side, ends, "right")).tolist() for side in (a_ends, b_ends))
        link = np.searchsorted(cuts, ends, "right")  # groups before each word
        token, link = np.searchsorted(group, 2 * link).tolist(), link.tolist()
        parts = (("".join(written[token[i] : token[i + 1]]), codes[link[i] : link[i + 1]].tobytes()) for i in range(len(words)))
        return {w: (x, y, *part) for w, x, y, part in zip(words, n_a, n_b, parts, strict=True)}, []


class _Side:
    """One tokenizer's tokens of many texts, laid end to end."""

    def __init__(self, ids: list[list[int]], spans: list[list[tuple[int, int]]], shift: int, token_bytes: pa.Array):
        self.bounds = np.cumsum([0, *map(len, ids)])
        self.ids = np.fromiter(chain.from_iterable(ids), np.int64, self.bounds[-1])
        flat = chain.from_iterable(chain.from_iterable(spans))
        self.spans = np.fromiter(flat, np.int64, 2 * len(self.ids)).reshape(-1, 2) + shift
        joined = token_bytes.take(pa.array(self.ids))
        self.upto = np.frombuffer(joined.buffers()[1], np.int64)[: len(self.ids) + 1] if len(self.ids) else np.zeros(1, np.int64)
        self.data = bytes(joined.buffers()[2] or b"")

    def joined(self, text: int) -> bytes:
        return self.data[self.upto[self.bounds[text]] : self.upto[self.bounds[text + 1]]]

    def ends(self, first: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Byte after each token, from its last character or, within characters, from decoded bytes."""
        text = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        begin, end = (self.spans + first[text][:, None]).T
        whole = (end > begin) & np.append(begin[1:] >= end[:-1], True)
        place = np.maximum.accumulate(np.where(whole, np.arange(len(end)), -1))  # latest token known to end a character
        known = np.where(place < 0, 0, characters[end[place]])
        return known + self.upto[1:] - np.where(place < 0, 0, self.upto[place + 1])


@lru_cache(maxsize=1)
def _loaded(byte_level: bytes, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def align_texts(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """Aligned tokens of every text: ``doc_id, n_a, n_b, n_groups, groups, links``.

    ``groups`` lists the ids of both sides, as in ``a1,a2|b1;a3|b2,b3``. ``links`` holds the
    codes of the linked pairs for ``pair_counts``. There is one row for each input row, repeated
    ones too. Texts that are null or empty, or that a tokenizer changes (as one with U+2581),
    have no tokens. Other columns are neither read nor returned.
    """
    with open(byte_level_path, "rb") as a, open(pieces_path, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _loaded(*models.value)
        for batch in batches:
            for k in range(0, len(batch), ROWS):
                part = batch.slice(k, ROWS)
                columns = zip(*aligner.align(part["text"].to_pylist()), strict=True)
                types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *arrays], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame, n_b_ids: int) -> DataFrame:
    """How often each pair of tokens is linked in the whole corpus: ``a_id, b_id, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for links in (batch["links"][k : k + ROWS] for batch in batches for k in range(0, len(batch), ROWS)):
            found = [codes, *(np.cumsum(np.frombuffer(x.as_py(), np.int64)) for x in links)]
            weights = np.concatenate([counts, np.ones(sum(map(len, found[1:])), np.int64)])
            codes, place = np.unique(np.concatenate(found), return_inverse=True)
            counts = np.bincount(place, weights, len(codes)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    per_task = aligned.select("links").mapInArrow(count, "code bigint, n bigint")
    total = per_task.groupBy("code").agg(F.sum("n").alias("n"))
    return total.select(F.floor(F.col("code") / n_b_ids).alias("a_id"), (F.col("code") % n_b_ids).alias("b_id"), "n")


def rate_links(aligned: DataFrame, pairs: DataFrame, n_b_ids: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned texts.

    ``n_best`` counts the links to the partner that the B token has most often in the corpus,
    ties included. ``count_sum`` adds up the corpus-wide counts of all links of the text.
    """
    table = pairs.select("a_id", "b_id", "n").toArrow()
    a, b, n = (table[c].to_numpy() for c in ("a_id", "b_id", "n"))
    most = np.zeros(n_b_ids, np.int64)
    np.maximum.at(most, b, n)
    order = np.argsort(a * n_b_ids + b)
    known = aligned.sparkSession.sparkContext.broadcast(((a * n_b_ids + b)[order], n[order], (n == most[b])[order]))

    def rate(links: pa.Array) -> pa.Array:
        codes, counts, best = known.value
        out = np.empty((2, len(links)), np.int64)
        for row, of in enumerate(links):
            place = np.searchsorted(codes, np.cumsum(np.frombuffer(of.as_py(), np.int64)))
            out[:, row] = best[place].sum(), counts[place].sum()
        return pa.StructArray.from_arrays([pa.array(out[0]), pa.array(out[1])], ["n_best", "count_sum"])

    rated = aligned.withColumn("_rated", F.arrow_udf(rate, "n_best bigint, count_sum bigint")("links"))
    return rated.select(*aligned.columns, "_rated.n_best", "_rated.count_sum")


def document_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in every document, with a digest of the groups."""
    from sentencepiece import SentencePieceProcessor

    folder = folder or os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    n_b_ids = SentencePieceProcessor(model_file=pieces).vocab_size()
    aligned = align_texts(documents(spark, root), os.path.join(folder, "byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    kept = RunTables(spark, "alignment").save(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links"))
    return rate_links(kept, pair_counts(kept, n_b_ids), n_b_ids).select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256"
    )
