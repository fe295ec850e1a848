import random
from datetime import datetime, timedelta

from farelens.llm.quoted_replies import unquoted_conversations
from farelens.llm.url_filters import judge


def test_replies_follow_what_they_quote(spark):
    # Made-up mail for this test.
    rows = [
        ("c", 1, "Where do we meet?\n\nBring maps."),
        ("c", 2, "Ann wrote:\n> Where do we  meet?\n\nAt the bridge."),
        ("c", 3, "> Bring maps.\nI have none."),
        ("c", 4, "Bob wrote:\n> Ann wrote:\n>> Where do we meet?\n> At the bridge.\nFine."),
        ("c", 5, "> Nobody said this\nNews"), ("c", 6, None), ("d", 1, "> At the bridge.\nx"), (None, 1, ""),
    ]
    found = unquoted_conversations(spark.createDataFrame([(*r, "x") for r in rows], "conv_id string, turn int, text string, depth string"))
    got = {(r["conv_id"], r["turn"]): (r["reply_to"], r["first_turn"], r["depth"], r["text"]) for r in found.collect()}
    assert got == {
        ("c", 1): (None, 1, 0, rows[0][2]), ("c", 2): (1, 1, 1, "At the bridge."), ("c", 3): (1, 1, 1, "I have none."), ("c", 4): (2, 1, 2, "Fine."),
        ("c", 5): (None, 5, 0, rows[4][2]), ("c", 6): (None, 6, 0, ""), ("d", 1): (None, 1, 0, rows[6][2]), (None, 1): (None, 1, 0, ""),
    }


def test_only_linked_quotes_and_their_introductions_go(spark):
    # Made-up mail for this test.
    rows = [
        (1, "Wann?\n  eingerückt"), (2, "Er schrieb:\n> Wann?\n>   eingerückt\n> \nUm acht.\n>>> print(1)\nDrei Punkte:\n> a\n> b"),
        (3, "Sie schrieb:\n> Er schrieb:\n>> Wann? eingerückt\n> Um acht.\n\nGut:"), (4, "Siehe:\n> Aus einem Buch\nEnde"),
    ]
    found = unquoted_conversations(spark.createDataFrame([("c", *r, 1) for r in rows], "conv_id string, turn int, text string, parsed int"))
    got = {r["turn"]: (r["reply_to"], r["text"]) for r in found.collect()}
    assert got == {1: (None, rows[0][1]), 2: (1, "Um acht.\n>>> print(1)\nDrei Punkte:\n> a\n> b"), 3: (2, "Gut:"), 4: (None, rows[3][1])}
    assert "parsed" in found.columns


def test_random_threads_come_back_as_they_were_written(spark):
    # Made-up mail for this test: each message answers any earlier one and quotes all that it had quoted.
    rng = random.Random(4)
    sent, want = [], {}
    for conv in range(30):
        mails = []
        for turn in range(rng.randrange(1, 9)):
            text = "\n".join(f"{rng.choice(['so', 'then', '> '])} {conv} {turn} {k}".replace("> ", "at ") for k in range(rng.randrange(1, 4)))
            to = rng.randrange(turn) if turn and rng.random() < 0.8 else None
            quote = "" if to is None else "X wrote:\n" + "\n".join(f"> {line}" for line in mails[to].split("\n")) + "\n"
            mails.append(quote + text)
            sent.append((str(conv), turn, mails[-1]))
            want[str(conv), turn] = to, text
    found = unquoted_conversations(spark.createDataFrame(sent, "conv_id string, turn int, text string"))
    assert {(r["conv_id"], r["turn"]): (r["reply_to"], r["text"]) for r in found.collect()} == want


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda k: datetime(2024, 1, k)
    entries = [("bad", "ads.org", day(5), True), ("bad", "ads.org", day(9), False), ("worse", "X.ads.org", day(7), True), ("bad", None, day(1), True), ("bad", "same.org", day(2), True), ("bad", "same.org", day(2), False)]
    captures = [
        ("http://x.ads.org/a", day(4), []), ("http://x.ads.org/a", day(5), ["bad"]), ("https://u:p@X.ADS.org.:80?q", day(8), ["bad", "worse"]),
        ("http://ads.org", day(9), []), ("http://notads.org", day(8), []), ("http://same.org", day(3), []), (None, day(8), []), ("no url", day(8), []), ("http://ads.org", None, []),
    ]
    lists = spark.createDataFrame(entries, "list string, domain string, dated timestamp, listed boolean")
    rows = spark.createDataFrame([(k, url, at, 1) for k, (url, at, _) in enumerate(captures * 2)], "id int, url string, fetched_at timestamp, lists int")
    assert {r["id"]: r["lists"] for r in judge(rows, lists).collect()} == {k: want for k, (_, _, want) in enumerate(captures * 2)}
    assert [r["lists"] for r in judge(rows, lists.limit(0)).distinct().select("lists").distinct().collect()] == [[]]


def test_random_captures_equal_a_replay_of_the_lists(spark):
    rng = random.Random(9)
    at = lambda: datetime(2023, 1, 1) + timedelta(hours=rng.randrange(24 * 500))
    names = ["org", "a.org", "b.a.org", "c.org"]
    entries = list({(name, domain, time): (name, domain, time, rng.random() < 0.6) for name in ("x", "y") for domain in names for time in (at() for _ in range(12))}.values())
    captures = [(k, f"http://{rng.choice(names[1:])}/{k % 7}", at()) for k in range(400)]

    def on(name, host, time):
        above = [domain for domain in names if f".{host}".endswith(f".{domain}")]
        states = [max(((e[2], e[3]) for e in entries if e[:2] == (name, domain) and e[2] <= time), default=(0, False)) for domain in above]
        return any(listed for _, listed in states)

    found = judge(
        spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list string, domain string, dated timestamp, listed boolean"),
    )
    want = {k: [name for name in ("x", "y") if on(name, url.split("/")[2], time)] for k, url, time in captures}
    assert {r["id"]: r["lists"] for r in found.collect()} == want
