"""Byte-level BPE: encode texts to token ids and decode ids to texts.

Each piece of a text keeps a segment tree over the merge ranks of its adjacent token
pairs. The root names the lowest rank and, among equals, the leftmost pair. A merge
changes three leaves and the nodes above them, until no pair can merge. The trees of all
new pieces of a batch are rows of one array, so a step merges one pair in each of them.

Words repeat, so a worker keeps the ids of those it has seen, up to ``MEMO_BYTES``; then it
forgets them all and goes on.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm.tables import documents

MEMO_BYTES = 32 << 20
ROWS = 500  # texts handled at a time
TREE_CELLS = 1 << 20  # tree nodes built at a time

# How byte-level vocabularies cut a text: contractions, then runs of letters, digits,
# other signs or white space; a run of white space leaves its last character to the next piece.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A single space always starts a piece, unless white space stands on both sides of it.
WORDS = re.compile(r" ?[^ ]+| ")
WIDE_SPACE = re.compile(r"\s \s")


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in the vocabulary: printable ones are their own."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairs:
    """Vocabulary and merges of one tokenizer file, with a memory of encoded words."""

    def __init__(self, definition: bytes):
        spec = json.loads(definition)
        vocab, signs = spec["model"]["vocab"], byte_signs()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = {text: np.uint32(i).tobytes() for text, i in added.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        self.byte_ids = np.zeros(256, np.int64)
        for sign, byte in signs.items():
            self.byte_ids[byte] = vocab[sign]
        pairs = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)

        words = [b""] * (1 + max([*vocab.values(), *added.values()]))
        for token, i in vocab.items():
            words[i] = bytes(signs[c] for c in token)
        for token, i in added.items():
            words[i] = token.encode()
        self.texts = pa.array(words, pa.large_binary())
        self.forget()

    def forget(self) -> None:
        self.memo: dict[str, bytes] = dict(self.added)
        self.held = 0

    def keep(self, words: Iterable[str], ids: list[bytes]) -> None:
        """Remember the ids of words; each takes about 150 bytes besides its text and ids."""
        self.memo.update(zip(words, ids, strict=True))
        self.held += 150 * len(ids) + 2 * sum(map(len, ids))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; null counts as empty."""
        cut = [self.words_of(text or "") for text in texts.to_pylist()]
        if self.held > MEMO_BYTES:
            self.forget()
        self.learn(set().union(*cut) - self.memo.keys())
        return [b"".join(map(self.memo.__getitem__, words)) for words in cut]

    def words_of(self, text: str) -> list[str]:
        """Cut a text where pieces surely end; added tokens stand alone."""
        if self.cut is not None and any(token in text for token in self.added):
            return [w for part in self.cut.split(text) for w in ([part] if part in self.added else self.words_of(part))]
        return PIECES.findall(text) if WIDE_SPACE.search(text) else WORDS.findall(text)

    def learn(self, words: set[str]) -> None:
        """Encode new words: merge their new pieces, those of like length together."""
        cut: list[str] = []
        ends = [0]
        for word in words:
            cut += PIECES.findall(word)
            ends.append(len(cut))
        by_size: dict[int, list[str]] = {}
        for piece in set(cut) - self.memo.keys():
            by_size.setdefault((len(piece.encode()) - 1).bit_length(), []).append(piece)
        for bits, pieces in by_size.items():
            rows = max(1, TREE_CELLS >> (bits + 1))
            for k in range(0, len(pieces), rows):
                part = pieces[k : k + rows]
                self.keep(part, self.merge([p.encode() for p in part], 1 << bits))
        ids = list(map(self.memo.__getitem__, cut))
        self.keep(words, [b"".join(ids[a:b]) for a, b in zip(ends, ends[1:])])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each token pair, or -1."""
        key = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], -1)

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Merge all pieces (at most ``width`` bytes each) to their final tokens."""
        never = np.iinfo(np.int64).max
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        inside = np.arange(width) < sizes[:, None]
        tokens = np.full((len(pieces), width + 1), -1, np.int64)
        tokens[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))

        tree = np.full((len(pieces), 2 * width), never, np.int64)  # node k has the children 2k and 2k + 1
        row, at = np.nonzero(tokens[:, 1:] >= 0)
        rank = self.rank(tokens[row, at], tokens[row, at + 1])
        tree[row, width + at] = np.where(rank < 0, never, rank * width + at)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray) -> None:
            node = leaf + width
            tree[rows, node] = value
            for _ in range(width.bit_length() - 1):
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def pair(rows: np.ndarray, leaf: np.ndarray, right: np.ndarray) -> np.ndarray:
            rank = self.rank(tokens[rows, leaf], tokens[rows, right])
            return np.where((rank < 0) | (tokens[rows, right] < 0), never, rank * width + leaf)

        root = min(1, 2 * width - 1)
        rows = np.flatnonzero(tree[:, root] != never) if width > 1 else np.empty(0, np.int64)
        while len(rows):
            rank, left = np.divmod(tree[rows, root], width)
            right = following[rows, left]
            after = following[rows, right]
            tokens[rows, left] = self.merged[rank]
            tokens[rows, right] = -1
            following[rows, left] = after
            before[rows, np.minimum(after, width)] = left
            put(rows, right, np.full(len(rows), never))
            put(rows, left, pair(rows, left, np.minimum(after, width)))
            inner = before[rows, left] >= 0
            some, previous = rows[inner], before[rows, left][inner]
            put(some, previous, pair(some, previous, left[inner]))
            rows = rows[tree[rows, root] != never]

        kept = tokens >= 0
        ids = tokens[kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each id list; bytes that are no valid UTF-8 become U+FFFD."""
        ids = ids.cast(pa.large_binary()).fill_null(b"")
        ends = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset : ids.offset + len(ids) + 1]
        flat = np.frombuffer(ids.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]].view("<u4")
        joined = self.texts.take(pa.array(flat))
        bounds = np.frombuffer(joined.buffers()[1], np.int64)[(ends - ends[0]) // 4] if len(flat) else np.zeros(len(ends), np.int64)
        data = memoryview(joined.buffers()[2] or b"")
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)], pa.string())


@lru_cache(maxsize=2)
def _loaded(definition: bytes) -> BytePairs:
    return BytePairs(definition)


class Tokenizer:
    """Column functions of one tokenizer file, which the driver reads and sends to the tasks."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            definition = spark.sparkContext.broadcast(file.read())

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _loaded(definition.value)
            for texts in batches:
                for k in range(0, len(texts), ROWS):
                    yield pa.array(pairs.encode(texts[k : k + ROWS]), pa.binary())

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            pairs = _loaded(definition.value)
            for ids in batches:
                for k in range(0, len(ids), ROWS):
                    yield pairs.decode(ids[k : k + ROWS])

        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "string")

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text, as little-endian unsigned 32-bit integers; null has none."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that the ids stand for."""
        return self._decode(ids)


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Encode every text and decode its ids: ``doc_id, token_ids, decoded``.

    One row for each input row, repeated ones too. Null and empty texts have no ids and
    decode to an empty text. Other columns are neither read nor returned.
    """
    encoded = docs.select("doc_id", tokenizer.encode("text").alias("token_ids"))
    return encoded.select("doc_id", "token_ids", tokenizer.decode("token_ids").alias("decoded"))


def token_digests(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text, for every document."""
    tokenizer = Tokenizer(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return round_trip(documents(spark, root), tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
