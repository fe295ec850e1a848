"""Rebuild conversations from messages that quote what they answer.

Quoted lines start with ``>``, once for each level. Runs of lines of one level are passages;
their normalised texts are hashed. A quoted passage is joined to the first message of its
thread that wrote it, which gives each message the one that it replies to. The messages then
come without these quotes, each after the one it answers. Lines that begin with ``>`` but quote
no earlier message, such as a prompt or a text from elsewhere, are part of the message.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import RunTables

QUOTE = re.compile(r"((?:[ \t]?>)*+)[ \t]?(.*+)", re.DOTALL)
INTRODUCTION = 12  # most words of a line that introduces a quote, in any language; it ends with a colon

PIECE = pa.struct([("text", pa.string()), ("level", pa.int32()), ("passage", pa.int64()), ("introduces", pa.int64())])
PIECES = "array<struct<text:string,level:int,passage:bigint,introduces:bigint>>"


def _hash(lines: list[str]) -> int:
    words = " ".join(lines).lower().split()
    return int(np.uint64(xxhash.xxh3_64_intdigest(" ".join(words))).astype(np.int64))


def _introduces(line: tuple[int, str], following: tuple[int, str] | None) -> bool:
    """Whether a line stands right before a deeper quote and looks like "Ann wrote:"."""
    text = line[1].rstrip()
    return following is not None and following[0] > line[0] and text.endswith((":", "：")) and len(text.split()) <= INTRODUCTION


def parse(text: str) -> list[dict]:
    """Cut a message into its passages, blank lines and introductions of quotes, in their order.

    ``passage`` is the hash of a passage; ``introduces`` that of the quote after an introduction.
    A blank quoted line goes with the passage before it.
    """
    raw = text.split("\n")
    lines = [(quote.count(">"), rest) for quote, rest in (QUOTE.fullmatch(line).groups() for line in raw)]
    kinds = []
    for k, (level, rest) in enumerate(lines):
        introduces = _introduces(lines[k], lines[k + 1] if k + 1 < len(lines) else None)
        kinds.append((level, "blank" if not rest.strip() else k if introduces else "passage"))
    pieces: list[dict] = []
    at = 0
    for (level, kind), run in groupby(kinds):
        end = at + len(list(run))
        own = "\n".join(raw[at:end])
        if kind == "blank" and level and pieces and pieces[-1]["level"]:
            pieces[-1]["text"] += "\n" + own
        else:
            passage = _hash([rest for _, rest in lines[at:end]]) if kind == "passage" else None
            pieces.append({"text": own, "level": level, "passage": passage, "introduces": None, "leads": isinstance(kind, int)})
        at = end
    quote = None
    for piece in reversed(pieces):
        if piece.pop("leads"):
            piece["introduces"] = quote
        elif piece["passage"] is not None:
            quote = piece["passage"]
    return pieces


def _parse(texts: pa.Array) -> pa.Array:
    return pa.array([parse(text.as_py() or "") for text in texts], pa.list_(PIECE))


def reply_links(messages: DataFrame) -> DataFrame:
    """For each message its text without linked quotes and ``reply_to``, the turn that it answers.

    ``messages`` has ``conv_id, turn, text``. The least nested passage with a known earlier
    author decides, and among equals the latest author. Without one, ``reply_to`` is null.
    """
    parsed = messages.withColumn("text", F.arrow_udf(_parse, PIECES)("text"))
    parsed = RunTables(messages.sparkSession, "replies").save(parsed)
    pieces = parsed.select("conv_id", "turn", F.explode("text").alias("piece")).select("conv_id", "turn", "piece.level", "piece.passage")
    pieces = pieces.where("passage IS NOT NULL")
    author = pieces.where("level = 0").groupBy("conv_id", "passage").agg(F.min("turn").alias("author"))
    known = pieces.where("level > 0").join(author, ["conv_id", "passage"]).where("author < turn")
    replies = known.groupBy("conv_id", "turn").agg(
        F.min(F.struct("level", (-F.col("author")).alias("latest"))).alias("best"), F.collect_set("passage").alias("_linked")
    )
    replies = replies.select("conv_id", "turn", (-F.col("best.latest")).alias("reply_to"), "_linked")
    return parsed.join(replies, ["conv_id", "turn"], "left").withColumn("text", _own_text()).drop("_linked")


def _own_text() -> Column:
    """The pieces of a message that are neither linked quotes nor their introductions."""
    linked = F.coalesce("_linked", F.array().cast("array<bigint>"))
    quotes = lambda piece: (piece["level"] > 0) & F.array_contains(linked, piece["passage"])
    goes = lambda piece: F.coalesce(quotes(piece), F.lit(False)) | F.coalesce(F.array_contains(linked, piece["introduces"]), F.lit(False))
    kept = F.filter("text", lambda piece: ~goes(piece))
    return F.btrim(F.array_join(F.transform(kept, lambda piece: piece["text"]), "\n"), F.lit("\n"))


def unquoted_conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotes, sorted by conversation and so that replies follow what they answer.

    Adds ``reply_to``, ``first_turn`` (the message that began the exchange) and ``depth``
    (replies between the two); columns of these names are replaced. Messages that quote nothing
    known begin an exchange of their own, also null and empty ones and those without a
    conversation or turn. Rows that repeat a turn are all returned. Null texts become empty.
    """
    tables = RunTables(messages.sparkSession, "conversations")
    linked = tables.save(reply_links(messages.drop("reply_to", "first_turn", "depth")))
    above = linked.where("reply_to IS NOT NULL").select("conv_id", "turn", F.col("reply_to").alias("first_turn"), F.lit(1).alias("depth")).distinct()
    above = going = first = tables.save(above)
    done = []
    while True:  # each pass doubles the number of replies looked up along; messages at their first turn are done
        next_up = above.select("conv_id", F.col("turn").alias("first_turn"), F.col("first_turn").alias("up"), F.col("depth").alias("more"))
        longer = going.join(next_up, ["conv_id", "first_turn"], "left")
        longer = tables.save(longer.select(
            "conv_id", "turn", F.coalesce("up", "first_turn").alias("first_turn"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("up").isNotNull().alias("moved"),
        ))
        done.append(longer.where("NOT moved").drop("moved"))
        going = longer.where("moved").drop("moved")
        above = reduce(DataFrame.unionByName, done)
        if going.isEmpty():
            break
        above = above.unionByName(going)
    tables.drop(first)
    joined = linked.join(above, ["conv_id", "turn"], "left")
    out = joined.withColumn("first_turn", F.coalesce("first_turn", "turn")).withColumn("depth", F.coalesce("depth", F.lit(0)))
    return out.orderBy("conv_id", "first_turn", "depth", "turn")
