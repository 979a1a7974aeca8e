"""Personal data, and words that give it away, by information-theoretic sanitisation.

Patterns find email addresses, IP addresses, card numbers and phone numbers: the protected
entities.  Words close to an entity can reveal it even where it has been taken out.  How
strongly is estimated from all documents: an entity ``e`` has the information content
``-log p(e)``, and a word ``w`` reveals their pointwise mutual information
``log p(w, e) / p(w) p(e)`` of it.  What stays hidden is the difference, ``-log p(e | w)``.
Words that leave an entity at most ``REMOVE`` bits are removed, those that leave it at most
``GENERALISE`` bits are replaced by their class, wherever they occur.  A word must have met the
entity in ``SUPPORT`` different surroundings, so that copies of one passage prove nothing.

All of it is built-in expressions, joins and grouped counts.

Defined results: null and empty texts hold nothing; texts of any length are searched whole.
Repeated rows count as often as they occur and give equal results.  An empty table gives none.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.session import materialize

#: Patterns by kind.  A match can't begin later in a run of characters in which it can't begin at the first,
#: so later places are not tried: the time stays in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold to be searched for a kind.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
WORD = r"[\p{L}\p{M}]+"
#: Words to either side of an entity that count as near, and different surroundings that a finding needs.
NEAR, SUPPORT = 5, 3
#: Bits of an entity's information that a word may leave hidden and still be removed, or generalised.
REMOVE, GENERALISE = 1.0, 2.0


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used there."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    size = F.length(digits(match))
    if kind == "card":
        return size.between(13, 19) & F.call_function("luhn_check", digits(match))
    return size.between(9, 15) if kind == "phone" else match.isNotNull()


def running_total(values: Column) -> Column:
    """Sum of ``values`` up to each place.  Blocks are summed first, so long arrays take no square time."""
    total = lambda part: F.aggregate(part, F.lit(0).cast("long"), lambda a, b: a + b)
    side = F.greatest(F.ceil(F.sqrt(F.size(values))), F.lit(1)).cast("int")
    blocks = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / side).cast("int")), lambda k: F.slice(v, k * side + 1, side))
    within = lambda block, before: F.transform(block, lambda _, i: before + total(F.slice(block, F.lit(1), i + 1)))
    return F.flatten(let(blocks(values), lambda b: let(F.transform(b, total), lambda sums: F.transform(
        b, lambda block, k: let(total(F.slice(sums, F.lit(1), k)), lambda before: within(block, before))))))


def pieces(text: Column, pattern: Column) -> Column:
    """The text cut behind every match: ``before`` it, and the ``match``, which the last piece lacks."""
    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                      lambda before, match: F.struct(before.alias("before"), match.alias("match")))


def spans(kind: str, text: Column, pattern: Column) -> Column:
    """``kind, start, stop`` of every valid match in ``text``, in code points."""
    size = lambda p: (F.length(p["before"]) + F.coalesce(F.length(p["match"]), F.lit(0))).cast("long")
    place = lambda p, stop: F.struct(F.lit(kind).alias("kind"), (stop - F.length(p["match"])).alias("start"), stop.alias("stop"), p["match"].alias("match"))
    return let(pieces(text, pattern), lambda cut: F.transform(
        F.filter(F.zip_with(cut, running_total(F.transform(cut, size)), place), lambda s: valid(kind, s["match"])),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"))))


NONE = "array<struct<kind: string, start: long, stop: long>>"


def personal(text: Column) -> Column:
    """Spans of all kinds of personal data in ``text``."""
    of = lambda kind: F.when(text.rlike(SIGNS[kind]), spans(kind, text, F.lit(PATTERNS[kind]))).otherwise(F.array().cast(NONE))
    return F.concat(*map(of, PATTERNS))


def replaced(text: Column, kind: str, by: Callable[[Column], Column]) -> Column:
    """``text`` with ``by(match)`` in place of each valid match."""
    write = lambda p: F.concat(p["before"], F.coalesce(F.when(valid(kind, p["match"]), by(p["match"])).otherwise(p["match"]), F.lit("")))
    return F.when(text.rlike(SIGNS[kind]), F.array_join(F.transform(pieces(text, F.lit(PATTERNS[kind])), write), "")).otherwise(text)


def without_personal(text: Column, by: Callable[[str, Column], Column]) -> Column:
    return reduce(lambda t, kind: let(t, lambda known: replaced(known, kind, lambda match: by(kind, match))), PATTERNS, text)


def surroundings(docs: DataFrame) -> DataFrame:
    """``entity, near`` for every entity in ``docs (text)``: the words to either side of it."""
    def of(kind: str) -> Column:
        cut = F.transform(pieces(F.col("text"), F.lit(PATTERNS[kind])), lambda p: F.struct(
            F.regexp_extract_all(p["before"], F.lit(WORD), F.lit(0)).alias("words"), p["match"].alias("match")))
        last = lambda words: F.slice(words, F.greatest(F.size(words) - NEAR + 1, F.lit(1)), NEAR)
        value = lambda match: F.lower(match) if kind == "email" else match if kind == "ip" else digits(match)
        around = lambda c: F.transform(c, lambda p, k: F.struct(
            p["match"].alias("match"), F.concat(F.lit(f"{kind} "), value(p["match"])).alias("entity"),
            F.concat(last(p["words"]), F.slice(F.get(c, k + 1)["words"], 1, NEAR)).alias("near")))
        found = F.filter(let(cut, around), lambda s: valid(kind, s["match"]))
        return F.when(F.col("text").rlike(SIGNS[kind]), F.transform(found, lambda s: F.struct(s["entity"].alias("entity"), s["near"].alias("near"))))

    empty = F.array().cast("array<struct<entity: string, near: array<string>>>")
    return docs.select(F.explode(F.concat(*(F.coalesce(of(kind), empty) for kind in PATTERNS))).alias("s")).select("s.*")


def revealing(docs: DataFrame) -> DataFrame:
    """``word, hidden``: words of ``docs (text)`` that reveal an entity, and how many bits of it they leave hidden."""
    met = surroundings(docs).select("entity", F.xxhash64("near").alias("place"), F.explode(F.array_distinct("near")).alias("word"))
    together = met.groupBy("entity", "word", "place").agg(F.count("*").alias("n")).groupBy("entity", "word").agg(
        F.sum("n").alias("together"), F.count("*").alias("places")).where(F.col("places") >= SUPPORT)
    closest = materialize(together.groupBy("word").agg(F.max("together").alias("together")), "near-entities")
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    hidden = F.greatest(F.log2(F.col("n") / F.col("together")), F.lit(0.0))
    return materialize(words.join(closest, "word").select("word", hidden.alias("hidden")).where(F.col("hidden") <= GENERALISE), "revealing")


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs (text, ...)`` with ``spans`` of personal data and of revealing words (kind ``word``), and the ``sanitised`` text.

    There, entities are replaced by their kind, revealing words by nothing or, where they leave more hidden, by ``[word]``.
    """
    words = revealing(docs)
    key = F.xxhash64("text")  # texts that share a key share a list of words to look for, which is harmless
    held = docs.select(key.alias("key"), F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))).alias("word")).join(
        words, "word").groupBy("key").agg(F.collect_set(F.when(F.col("hidden") <= REMOVE, F.col("word"))).alias("removed"), F.collect_set("word").alias("words"))
    held = materialize(held, "texts-with-revealing-words").select(F.col("key").alias("held_key"), F.struct("removed", "words").alias("held"))
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).join(held, F.col("key") == F.col("held_key"), "left")
    whole = lambda found: F.concat(F.lit(r"(?<![\p{L}\p{M}])(?:"), F.array_join(found, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    blank = without_personal(F.col("text"), lambda _, match: F.repeat(F.lit(" "), F.length(match)))
    more = F.when(F.col("held").isNotNull(), let(blank, lambda text: spans("word", text, whole(F.col("held.words"))))).otherwise(F.array().cast(NONE))
    hidden = without_personal(F.col("text"), lambda kind, _: F.lit(f"[{kind}]"))
    removed = F.when(F.size("held.removed") > 0, F.regexp_replace(hidden, whole(F.col("held.removed")), F.lit(""))).otherwise(hidden)
    clean = F.when(F.col("held").isNotNull(), F.regexp_replace(removed, whole(F.col("held.words")), F.lit("[word]"))).otherwise(hidden)
    return rows.select("row.*", F.concat(personal(F.col("text")), more).alias("spans"), clean.alias("sanitised"))
