"""Offer splitting, tokenizing and positional field extraction."""

import pyarrow as pa
from pyspark.sql import functions as F

from farelens.functions import offers as O
from farelens.operators import captures as C


def test_unescape_once_handles_pairs_left_to_right():
    assert O.unescape_once(r'a\"b') == 'a"b'
    assert O.unescape_once(r"\u0041") == "A"
    assert O.unescape_once(r"\\u0041") == r"\u0041"
    assert O.unescape_once(r"é\n") == "é\n"
    assert O.unescape_once("Cavória") == "Cavória"
    assert O.unescape_once("end\\") == "end\\"


def test_unescape_once_joins_surrogate_halves():
    assert O.unescape_once(r"a\ud83d\ude42b") == "a🙂b"
    assert O.unescape_once(r"\ud83d \ude42x") == "\ufffd \ufffdx"


def test_split_offers_drops_first_and_last_piece():
    m = r"[\\\""
    body = f"head{m}one{m}two{m}tail"
    assert O.split_offers(body) == ["one", "two"]
    assert O.split_offers(f"head{m}tail") == []
    assert O.split_offers("no markers") == []
    assert O.split_offers(f"a{m}{m}b") == [""]


def test_tokenize_depths_and_quirks():
    assert O.tokenize('["NZ",["Nordzee Air"]],"KVR"') == [(1, '"NZ"'), (2, '"Nordzee Air"'), (0, '"KVR"')]
    # At depth 0 or below a '[' does not end the pending text.
    assert O.tokenize("ab[cd,ef]gh") == [(1, "abcd"), (1, "ef"), (0, "gh")]
    # Depth can go negative; trailing text is a last token at the final depth.
    assert O.tokenize("a],b") == [(0, "a"), (-1, "b")]
    # Quotes are ordinary characters: a comma inside a quoted name splits it.
    assert O.tokenize('["A, B"]') == [(1, '"A'), (1, 'B"')]
    assert O.tokenize("  ,  , ") == []


def _levels_df(spark, rows):
    schema = "capture_key string, offer_index int, offer_text string, " + ", ".join(f"L{n} array<string>" for n in range(5))
    return spark.createDataFrame(rows, schema)


def test_field_positions(spark):
    l0 = ['"x"', '"NZ"', '"KVR"', '"PLM"']
    l1 = ['"NZ"', '"Nordzee, Air"', "2024", "5", "5", "13", "20", "2024", "5", "5", "17", "39", "3155"]
    l2 = ["null", "null", "null", '"KVR"', '"x"', '"y"', '"PLM"']
    l3 = ["null", "13", "20", "2024", "NZ", "1403", "true", "a", "b", "c", "d"]
    rows = [("k", 0, "", l0, l1, l2, l3, [])]
    out = C.extract_offers(_levels_df(spark, rows)).first().asDict()
    assert (out["airline_code"], out["departure_airport_code"], out["destination_airport_code"]) == ("NZ", "KVR", "PLM")
    assert out["selling_airline"] == "Nordzee Air"
    assert out["ticket_price"] == 3155.0
    assert out["departure_date"] == ["2024", "5", "5", "13", "20"]
    assert out["arrival_date"] == ["2024", "5", "5", "17", "39"]
    assert out["first_flight"] == "KVR-PLM"
    # Filtered L3: 13 20 2024 NZ 1403 | a b c d (incomplete group dropped); NZ is the first code.
    assert out["first_flight_code"] == "NZ1403"
    # k = floor(11 / 5) = 2 over the unfiltered L3: tokens 5 and 6.
    assert (out["departure_time"], out["arrival_time"]) == ("1403", "true")
    # No depth-4 tokens: the last five of L3 give 'a' + 'b'... positions 0 and 1 of the tail.
    assert out["last_flight_code"] == "truea"
    assert out["reject_reason"] is None


def test_route_uses_second_position_block_and_rejects(spark):
    l0_long = ["t"] * 18 + ['"AB"', '"CDE"', '"FGH"']
    l0_long[2] = "toolong"
    rows = [
        ("k", 0, "", l0_long, ["a", "b"], [], [], []),
        ("k", 1, "", ["a", "b"], [], [], [], []),
        ("k", 2, "", ["a", "b", "ccc", "d"], ["x"], [], [], []),
        ("k", 3, "", ["a", "b", "ccc", "d"], ["x", "y", "2024"], [], [], []),
        ("k", 4, "", ["a", "b", "ccc", "d"], ["x", "y", "2024", "2025"], ["1"] * 6, [], []),
        ("k", 5, "", ["a", "b", "ccc", "d"], ["x", "y", "2024", "2025"], ["1"] * 7, ["1"] * 4, ["P", "Q"]),
    ]
    got = {r["offer_index"]: r for r in C.extract_offers(_levels_df(spark, rows)).collect()}
    assert (got[0]["airline_code"], got[0]["departure_airport_code"], got[0]["destination_airport_code"]) == ("AB", "CDE", "FGH")
    assert got[0]["reject_reason"] == "dates"
    assert got[1]["reject_reason"] == "route"
    assert got[2]["reject_reason"] == "fare"
    assert got[3]["reject_reason"] == "dates"
    assert got[4]["reject_reason"] == "first_leg"
    assert got[5]["reject_reason"] == "legs"
    assert got[5]["last_flight_code"] == "PQ"
    assert got[2]["ticket_price"] is None


def test_price_needs_plain_decimal(spark):
    rows = [("k", i, "", [], ["s", "x", p], [], [], []) for i, p in enumerate(["12.5", "-3", "null", "1e5", "12d", '"99"'])]
    got = {r["offer_index"]: r["ticket_price"] for r in C.extract_offers(_levels_df(spark, rows)).collect()}
    assert got == {0: 12.5, 1: -3.0, 2: None, 3: None, 4: None, 5: 99.0}


def test_response_round_trip(spark):
    """A response rendered from known fields parses back to them (made-up offer for the test)."""
    offer = (
        '["NZ",["Nordzee Air"],[[null,null,null,"KVR","x","y","PLM",[13,20],[15,53],[2024,5,5],'
        '["NZ","1403",null,"Nordzee Air"]]],"KVR",[2024,5,5],[13,20],"PLM",[2024,5,5],[17,39]],[[null,3155]]'
    )
    marker = '[\\"'
    unescaped = "head" + marker + offer + marker + offer + marker + "tail"
    body = unescaped.replace("\\", "\\\\").replace('"', '\\"')
    df = spark.createDataFrame([("KEY", body)], "capture_key string, body string")
    parsed = C.parsed_offers(df)
    assert [r["offer_text"] for r in parsed.collect()] == [offer, offer]
    assert parsed.first()["L2"][0] == '"Nordzee Air"'
    tokens = C.offer_tokens(parsed.select("capture_key", "offer_index", "offer_text"))
    assert tokens.where((F.col("offer_index") == 0) & (F.col("depth") == 1) & (F.col("pos") == 0)).first()["token"] == '"NZ"'


def test_long_texts_are_parsed_in_slices():
    m, rows = r"[\\\"", 500  # made-up responses of about 10 kB
    bodies = [None if k % 50 == 7 else f"head{m}{k},[{'a,' * 5000}b]{m}tail" for k in range(rows)]
    batch = pa.RecordBatch.from_pydict({"capture_key": [str(k) for k in range(rows)], "body": pa.array(bodies, pa.string())})
    parsed = list(O._offer_batches(iter([batch])))
    assert max(len(b.column("L1").flatten()) for b in parsed) < 120 * 5001
    assert [k for b in parsed for k in b.column("capture_key").to_pylist()] == [str(k) for k in range(rows) if k % 50 != 7]
    tokens = list(O._token_batches(iter(parsed)))
    assert sum(b.num_rows for b in tokens) == 490 * 5002 and max(b.num_rows for b in tokens) < 120 * 5002
