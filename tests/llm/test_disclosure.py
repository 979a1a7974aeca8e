import re

import pytest

from rankfold.llm import disclosure

#: Patterns as a reader would write them.  All addresses and numbers below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "nothing", "a@b.c_d@e.f.g x@@y@z.w a.b@c", "1.2.3.4.5 256.1.1.1 001.2.3.004 0.0.0.0 99999999999999.1.1.1",
    "4111 1111 1111 1111 4111-1111-1111-1111  41111111111111111111111 4111111111111112 4111  1111",
    "+1 (132) 555-1352 +1((( +12 3 +44 20 7946 0958 ext +1-2-3-4-5-6-7-8-9-()", "😀 x@y.zz 한 +82 10 1234 5678.",
    " ".join(["1.2.3.4 é@x a@b.co"] * 500), "a@b" + ".c" * 20000,
]


def luhn(digits):
    low = [int(c) for c in reversed(digits)]
    return sum(low[::2] + [sum(divmod(2 * c, 10)) for c in low[1::2]]) % 10 == 0


def holds(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else None,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def test_personal_data_equals_a_plain_search(spark):
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(TEXTS)], "doc_id long, text string, held_key string")
    found = disclosure.sanitise(docs)
    assert found.columns == ["doc_id", "text", "held_key", "spans", "sanitised"]
    for row in found.collect():
        plain = [(kind, m.start(), m.end()) for kind, p in PLAIN.items() for m in re.finditer(p, row.text or "") if holds(kind, m[0])]
        assert [tuple(s) for s in row.spans] == plain


def test_long_runs_take_no_square_time(spark):
    row = disclosure.sanitise(spark.createDataFrame([("a" * 1_000_000 + " b@c.de",)], "text string")).first()
    assert [tuple(s) for s in row.spans] == [("email", 1_000_001, 1_000_007)]


def test_running_total(spark):
    for size in (1, 2, 3, 10, 101):
        values = [(7 * n) % 5 for n in range(size)]
        row = spark.createDataFrame([(values,)], "v array<long>").select(disclosure.running_total(disclosure.F.col("v"))).first()
        assert row[0] == [sum(values[:n + 1]) for n in range(size)]


@pytest.fixture(scope="module")
def letters(spark):
    """A name that always stands near one address, one that does so half of the time, and common words."""
    near = [f"Write to {n} Zorblat at desk@corp.example or {n} Quimby today" for n in ("one", "two", "three", "four")]
    rest = ["to at or today"] * 40 + ["Quimby sails", "Quimby sings", "Quimby, and Quimbyson", "Quimby"] * 2 + ["Zorblat was here, not Zorblats"]
    return disclosure.sanitise(spark.createDataFrame([(t,) for t in near + rest], "text string")).collect()


def test_revealing_words_are_removed_or_generalised(letters):
    texts = {row.text: row for row in letters}
    row = texts["Zorblat was here, not Zorblats"]
    assert [tuple(s) for s in row.spans] == [("word", 0, 7)] and row.sanitised == " was here, not Zorblats"
    row = texts["Quimby, and Quimbyson"]
    assert [tuple(s) for s in row.spans] == [("word", 0, 6)] and row.sanitised == "[word], and Quimbyson"
    assert texts["to at or today"].spans == [] and texts["to at or today"].sanitised == "to at or today"
    assert "desk@" not in texts["Write to one Zorblat at desk@corp.example or one Quimby today"].sanitised


def test_copies_prove_nothing(spark):
    copies = disclosure.sanitise(spark.createDataFrame([("Ask Zorblat: desk@corp.example",)] * 9, "text string")).collect()
    assert len(copies) == 9 and all([s.kind for s in row.spans] == ["email"] for row in copies)


def test_empty_table(spark):
    assert disclosure.sanitise(spark.createDataFrame([], "text string")).count() == 0
