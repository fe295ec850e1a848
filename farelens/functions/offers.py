"""Cutting a saved search response into offers, tokens and fields.

The response text is escaped once more than the offers inside it. Each offer
follows the three characters ``[\\"`` once unescaped. Inside an offer, tokens are
separated by commas and brackets and tagged with their bracket depth; fields are
then read by position within one depth level (``L0`` .. ``L4``).

Unescaping and tokenizing are a sequential scan with carried state (the bracket
depth and text pending across a '[' at depth 0), which Spark's array lambdas can
only express as an interpreted fold that copies its state at every step. They
run instead as small Python helpers inside one ``mapInArrow`` stage, batch by
batch in the tasks that read the responses. Field extraction from the levels is
plain column expressions.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow import compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import clean, plain_decimal, strip_ws

OFFER_MARKER = '[\\"'
LEVELS = 5
SLICE_BYTES = 1 << 20

_ESCAPE = re.compile(r"\\(u[0-9a-fA-F]{4}|[\s\S])")
_HALF = re.compile("[\ud800-\udfff]")
_CHUNK = re.compile(r"[^\[\],]*[\[\],]|[^\[\],]+\Z")


def _unescape_one(m: re.Match) -> str:
    s = m.group(1)
    if len(s) == 5:
        return chr(int(s[1:], 16))
    return "\n" if s == "n" else s


def unescape_once(text: str) -> str:
    """Remove one level of backslash escaping.

    ``\\X`` gives ``X``; ``\\uXXXX`` gives that code point and ``\\n`` a newline.
    Everything else, UTF-8 included, is kept. Two escaped halves of a surrogate pair give
    one character, a lone half U+FFFD.
    """
    out = _ESCAPE.sub(_unescape_one, text)
    return out.encode("utf-16-le", "surrogatepass").decode("utf-16-le", "replace") if _HALF.search(out) else out


def split_offers(body: str) -> list[str]:
    """Offer texts of one response: the pieces between the first and the last marker."""
    return unescape_once(body).split(OFFER_MARKER)[1:-1]


def tokenize(offer: str) -> list[tuple[int, str]]:
    """Tokens of one offer with their bracket depth, in text order.

    ',' ends a token; ']' ends it and then lowers the depth; '[' ends it only
    above depth 0 and then raises the depth, so at depth 0 or below pending text
    carries into the next token. Tokens are trimmed; empty ones are dropped.
    Quotes are ordinary characters.
    """
    out: list[tuple[int, str]] = []
    depth, pending = 0, ""
    for m in _CHUNK.finditer(offer):
        chunk = m.group(0)
        last = chunk[-1]
        if last not in "[],":
            pending += chunk
            continue
        text = pending + chunk[:-1]
        if last == "[" and depth <= 0:
            pending = text
            depth += 1
            continue
        token = text.strip()
        if token:
            out.append((depth, token))
        pending = ""
        if last == "[":
            depth += 1
        elif last == "]":
            depth -= 1
    token = pending.strip()
    if token:
        out.append((depth, token))
    return out


def levels(tokens: list[tuple[int, str]], n_levels: int = LEVELS) -> list[list[str]]:
    """Tokens of depths 0 .. n_levels-1, each in order."""
    out: list[list[str]] = [[] for _ in range(n_levels)]
    for depth, token in tokens:
        if 0 <= depth < n_levels:
            out[depth].append(token)
    return out


OFFER_SCHEMA = (
    "capture_key string, offer_index int, offer_text string, "
    + ", ".join(f"L{n} array<string>" for n in range(LEVELS))
)
TOKEN_SCHEMA = "capture_key string, offer_index int, depth int, pos int, token string"


def in_slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``size`` bytes of text in ``column``; a longer text comes alone.

    Tokens take many times the memory of their text, so only those of one slice are held at a time.
    """
    for batch in batches:
        start = held = 0
        for row, length in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
            held += length or 0
            if held > size and row > start:
                yield batch.slice(start, row - start)
                start, held = row, length or 0
        yield batch.slice(start)


def _offer_batches(batches: Iterator[pa.RecordBatch], empty_too: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "body"):
        response: list[int] = []
        cols: dict[str, list] = {"offer_index": [], "offer_text": []}
        lv: list[list] = [[] for _ in range(LEVELS)]
        for row, body in enumerate(batch.column("body").to_pylist()):
            offers = [] if body is None else split_offers(body)
            if empty_too and not offers:
                response.append(row)
                for column in (*cols.values(), *lv):
                    column.append(None)
            for i, offer in enumerate(offers):
                response.append(row)
                cols["offer_index"].append(i)
                cols["offer_text"].append(offer)
                for n, tokens in enumerate(levels(tokenize(offer))):
                    lv[n].append(tokens)
        kept = {n: batch.column(n).take(pa.array(response, pa.int64())) for n in batch.schema.names if n != "body"}
        yield pa.RecordBatch.from_pydict({
            "capture_key": kept.pop("capture_key"),
            "offer_index": pa.array(cols["offer_index"], pa.int32()),
            "offer_text": pa.array(cols["offer_text"], pa.string()),
            **{f"L{n}": pa.array(x, pa.list_(pa.string())) for n, x in enumerate(lv)},
            **kept,
        })


def _token_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "offer_text"):
        keys = batch.column("capture_key").to_pylist()
        idx = batch.column("offer_index").to_pylist()
        texts = batch.column("offer_text").to_pylist()
        out: dict[str, list] = {"capture_key": [], "offer_index": [], "depth": [], "pos": [], "token": []}
        for key, i, text in zip(keys, idx, texts):
            seen: dict[int, int] = {}
            for depth, token in tokenize(text or ""):
                pos = seen.get(depth, 0)
                seen[depth] = pos + 1
                out["capture_key"].append(key)
                out["offer_index"].append(i)
                out["depth"].append(depth)
                out["pos"].append(pos)
                out["token"].append(token)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out["capture_key"], pa.string()),
                pa.array(out["offer_index"], pa.int32()),
                pa.array(out["depth"], pa.int32()),
                pa.array(out["pos"], pa.int32()),
                pa.array(out["token"], pa.string()),
            ],
            names=list(out),
        )


# Ship this module's parsing helpers to the Python workers by value, so executors
# need only PySpark and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_offers(responses: DataFrame) -> DataFrame:
    """(capture_key, body) rows -> one row per offer with its text and levels L0..L4."""
    return responses.select("capture_key", "body").mapInArrow(_offer_batches, OFFER_SCHEMA)


def parse_responses(responses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Like ``parse_offers``, with one row for each response without offers and the columns ``keep``."""
    rows = responses.select("capture_key", "body", *(keep or []))
    kept = "".join(f", {f.name} {f.dataType.simpleString()}" for f in rows.schema[2:])
    return rows.mapInArrow(partial(_offer_batches, empty_too=True), OFFER_SCHEMA + kept)


def offer_tokens(offers: DataFrame) -> DataFrame:
    """(capture_key, offer_index, offer_text) rows -> one row per token with depth and position."""
    return offers.select("capture_key", "offer_index", "offer_text").mapInArrow(_token_batches, TOKEN_SCHEMA)


def route_offset(l0: Column) -> Column:
    """0-based start of airline/origin/destination in depth 0: 1 or 18."""
    return F.when(F.length(clean(F.get(l0, 2))) == 3, F.lit(1)).otherwise(F.lit(18))


def route_fields(l0: Column) -> dict[str, Column]:
    off = route_offset(l0)
    return {
        "airline_code": clean(F.get(l0, off)),
        "departure_airport_code": clean(F.get(l0, off + 1)),
        "destination_airport_code": clean(F.get(l0, off + 2)),
    }


def fare_fields(l1: Column) -> dict[str, Column]:
    return {
        "selling_airline": clean(F.get(l1, 1)),
        "ticket_price": plain_decimal(clean(F.try_element_at(l1, F.lit(-1)))),
    }


def year_positions(l1: Column, year_min: int = 2024, year_max: int = 2025) -> Column:
    """0-based positions of depth-1 tokens that are all digits and within the year range."""
    idx = F.sequence(F.lit(0), F.size(l1) - 1)

    def is_year(i: Column) -> Column:
        t = F.get(l1, i)
        return t.rlike("^[0-9]+$") & t.try_cast("long").between(year_min, year_max)

    return F.when(F.size(l1) > 0, F.filter(idx, is_year)).otherwise(F.array().cast("array<int>"))


def date_fields(l1: Column, ys: Column) -> dict[str, Column]:
    """Departure and arrival parts from the year positions ``ys`` (a column reference)."""
    i, j = F.get(ys, 0), F.get(ys, 1)
    w = j - i
    ok = F.size(ys) >= 2
    return {
        "departure_date": F.when(ok, F.slice(l1, i + 1, w)),
        "arrival_date": F.when(ok, F.slice(l1, j + 1, w)),
    }


def first_leg(l2: Column) -> Column:
    return F.when(
        F.size(l2) >= 7, F.concat(clean(F.get(l2, 3)), F.lit("-"), clean(F.get(l2, 6)))
    )


def flight_code_candidates(l3: Column) -> Column:
    """Depth-3 tokens without 'null…'/'true', in whole groups of five, unquoted and trimmed."""
    kept = F.filter(l3, lambda t: ~(t.startswith("null") | (t == "true")))
    whole = F.slice(kept, 1, F.floor(F.size(kept) / 5).cast("int") * 5)
    return F.transform(whole, lambda t: strip_ws(F.regexp_replace(t, '"', "")))


def first_flight_code(unquoted: Column) -> Column:
    """First candidate made of letters and digits but not only digits, joined to the next one.

    ``unquoted`` is the output of :func:`flight_code_candidates` (a column reference).
    """
    idx = F.sequence(F.lit(0), F.size(unquoted) - 1)
    hits = F.filter(
        idx,
        lambda i: F.get(unquoted, i).rlike(r"^[\p{L}\p{N}]+$")
        & ~F.get(unquoted, i).rlike(r"^\p{N}+$"),
    )
    first = F.get(hits, 0)
    code = F.concat(F.get(unquoted, first), F.coalesce(F.get(unquoted, first + 1), F.lit("")))
    return F.when(F.size(unquoted) > 0, F.coalesce(code, F.lit(""))).otherwise(F.lit(""))


def leg_times(l3: Column) -> dict[str, Column]:
    k = F.floor(F.size(l3) / 5).cast("int")
    base = (k - 1) * 5
    return {
        "departure_time": F.when(k > 0, F.get(l3, base)),
        "arrival_time": F.when(k > 0, F.get(l3, base + 1)),
    }


def last_flight_code(l3: Column, l4: Column) -> Column:
    tail = F.when(F.size(l3) >= 5, F.slice(l3, -5, 5)).otherwise(F.array().cast("array<string>"))
    m = F.when(F.size(l4) > 0, l4).otherwise(tail)
    return F.when(
        F.size(m) >= 2, F.concat(clean(F.get(m, 0)), clean(F.get(m, 1)))
    ).otherwise(F.lit("NaN"))


def reject_reason(l0: Column, l1: Column, l2: Column, l3: Column, ys: Column) -> Column:
    """First failing positional check of an offer, or null when it can be read."""
    need0 = F.when(F.length(clean(F.get(l0, 2))) == 3, 4).otherwise(21)
    return (
        F.when((F.size(l0) < 3) | (F.size(l0) < need0), F.lit("route"))
        .when(F.size(l1) < 2, F.lit("fare"))
        .when(F.size(ys) < 2, F.lit("dates"))
        .when(F.size(l2) < 7, F.lit("first_leg"))
        .when(F.size(l3) < 5, F.lit("legs"))
    )
