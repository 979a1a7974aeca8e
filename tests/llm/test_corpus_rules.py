"""Mixing, quality rules, toxicity, resampling, licences and archives on small made-up tables."""

import collections
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from rankfold.llm import archives, licenses, mixture, outliers, resampling, stages, toxicity

FLAT = (((0.0, 5.0), (1.0, 5.0)), ((0.0, 3.0), (1.0, 1.0)), ((0.0, 0.0), (1.0, 2.0)))
DOCS = "doc_id long, text string, lang string, source string, n_chars long, mix_note string"


def words(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(2)
    rows = [(i, words(rnd, rnd.randint(1, 60)), rnd.choice(["en", None]), rnd.choice(["a", "b", "c", "é", None]), 1, "x") for i in range(300)]
    rows += [(300, None, "en", "a", None, None), (301, "", "en", "void", 0, None), (302, words(rnd, 4000), "en", "b", 1, "x"), rows[0], rows[0]]
    return spark.createDataFrame(rows, DOCS)


def slow_targets(sizes, weights, total, most):
    full = set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / sum(w for s, w in weights.items() if s not in full)
        over = {s for s in sizes if s not in full and level * weights[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else level * weights[s] for s in sizes}
        full |= over


def test_mix_meets_reshared_targets(docs):
    rows = mixture.plan(docs, FLAT).collect()
    sizes = collections.Counter()
    for r in rows:
        assert r.mix_size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.mix_taken <= 2 * r.mix_size
        sizes[r.source] += r.mix_size
    order = sorted(sizes, key=lambda s: (s is None, s))
    expected = slow_targets(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for source in order:
        own = [r for r in rows if r.source == source]
        assert own[0].mix_target == pytest.approx(expected[source])
        assert sum(r.mix_taken for r in own) == round(own[0].mix_target)
        assert own[0].mix_source_size == sizes[source]
    assert sorted(map(str, rows)) == sorted(map(str, mixture.plan(docs.repartition(7), FLAT).collect()))


def test_rising_weight_puts_documents_late(docs):
    rows = mixture.plan(docs.where("source in ('a', 'b', 'c')"), FLAT).select("source", F.explode("mix_positions").alias("p")).groupBy("source").agg(F.avg("p")).collect()
    mean = dict(map(tuple, rows))
    assert mean["b"] < mean["c"] and all(0 <= p <= 1 for p in mean.values())


def slow_repeats(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})


@pytest.mark.parametrize("text", ["", "a b c d e", "a b c d e a b c d e", "w " * 30, "x y " * 9 + "z", "é é é é é é é", "#a *b\n#a *b\n \n\t\nq <|>"])
def test_text_statistics(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    assert outliers.measure(text) == (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
                                      sum(line in lines[:i] for i, line in enumerate(lines)), slow_repeats(text))


def test_outliers_go_and_ordinary_documents_stay(spark):
    rnd = random.Random(3)
    rows = [(i, words(rnd, 80), "en", rnd.choice(["a", None])) for i in range(300)]
    rows += [(1000 + i, words(rnd, 80).replace(" ", "### "), "en", "a") for i in range(9)] + [(2000, None, None, None), (2001, words(rnd, 50), "xx", "few")]
    measured = outliers.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "doc_id")
    kept = {r.doc_id for r in outliers.judge(measured, outliers.fit(measured)).where("kept").collect()}
    assert kept == {*range(300), 2001}


def test_odd_word_lengths_are_outliers_and_short_documents_are_not(spark):
    """Made-up junk: words twice as long as usual, or a symbol behind every other word."""
    rnd = random.Random(6)
    rows = [(i, words(rnd, 12 if i % 2 else 400), "en", "a") for i in range(400)]
    rows += [(1000 + i, " ".join(w + w for w in words(rnd, 100).split()), "en", "a") for i in range(9)]
    rows += [(2000 + i, " ".join(w + "#" * (k % 2) for k, w in enumerate(words(rnd, 100).split())), "en", "a") for i in range(9)]
    measured = outliers.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "doc_id")
    kept = {r.doc_id for r in outliers.judge(measured, outliers.fit(measured)).where("kept").collect()}
    assert max(kept) < 400 and len(kept) >= 398


def test_small_groups_are_judged_by_their_language_or_all_documents(spark):
    """Made-up junk in groups of ten documents, and in the only document of a language."""
    rnd = random.Random(7)
    rows = [(i, words(rnd, 80), "en", str(i // 10)) for i in range(200)]
    rows += [(1000 + i, words(rnd, 80).replace(" ", "### "), lang, "5") for i, lang in enumerate(["en", "xx"])]
    measured = outliers.measured(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), "doc_id")
    assert {r.doc_id for r in outliers.judge(measured, outliers.fit(measured)).where("not kept").collect()} == {1000, 1001}


def test_toxicity_on_held_out_rows(spark):
    """Made-up insults, so that the labels have something to show."""
    rnd = random.Random(4)
    rows = [(i, f"{words(rnd, 30)} {rnd.choice(['zorkhead', 'blatz', 'You Zorkish'])}! {words(rnd, 9)}" if i % 4 == 0 else words(rnd, 40), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows + [(600, None, 0), (601, "", None)], "doc_id long, text string, toxic int")
    scored = table.withColumn("score", toxicity.fit(table.where("doc_id < 400")).score(F.col("text"))).where("doc_id >= 400").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scored)
    assert toxicity.fit(table.where("toxic = 0")).score is not None


def test_resampling_keeps_text_like_the_examples(spark):
    rnd = random.Random(5)
    rows = [(i, words(rnd, 60) if i % 3 else "spam offer " * 30) for i in range(300)] + [(None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    weighed = resampling.weigh(table, table.where("doc_id % 3 > 0 and doc_id < 150").select("doc_id"))
    out = resampling.resample(weighed, 200 / 301).collect()
    assert len(out) == 301 and sum(r.kept for r in out) == 200
    assert sum(r.kept for r in out if r.doc_id and r.doc_id % 3 == 0) <= 2


def test_no_task_ranks_all_draws(spark):
    """Draws spread widely, and many rows that tie at the cut."""
    rows = [(i, 10.0 * i) for i in range(500)] + [(None, 2500.0)] * 300
    out = resampling.resample(spark.createDataFrame(rows, "doc_id long, log_weight double"), 0.5)
    assert "Window" not in out._jdf.queryExecution().toString()
    taken = sorted(out.collect(), key=lambda r: -r.draw)
    assert [r.kept for r in taken].count(True) == 400
    assert min(r.draw for r in taken if r.kept) == max(r.draw for r in taken if not r.kept)


def test_licence_notices(spark):
    rows = [(1, "Text before.\nLicensed under the Apache Licence, Version 2.0.\nMore."), (2, "released under the MIT License."), (3, "All rights reserved."), (4, None), (5, "plain words")]
    out = {r.doc_id: (r.licence, r.differences) for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert out == {1: ("Apache-2.0", ["-License +Licence"]), 2: ("MIT", []), 3: (None, None)}


def found_licences(text):
    known = tuple((name, t) for name, texts in licenses.TEMPLATES.items() for t in texts)
    return [(name, text[start + at:].startswith(part)) for start, block in licenses.blocks(text) for at, part, name, *_ in licenses.licences(block, known)]


def test_licence_names_and_versions_must_agree():
    assert found_licences("Released under the BSD License.") == []
    for version in "23":
        assert found_licences(f"This work is licensed under the GNU General Public License, version {version}.") == [(f"GPL-{version}.0", True)]
    for name, texts in licenses.TEMPLATES.items():
        for text in texts:
            assert found_licences(f"Some words first. {text} And more.") == [(name, True)], text


def test_wrapped_and_dual_licences_are_found_in_their_places():
    wrapped = "\n".join(" * " + line for line in textwrap.wrap(licenses.TEMPLATES["MIT"][2], 60))
    assert [name for name, _ in found_licences("/*\n * Copyright (c) 2020 A. Person\n *\n" + wrapped)] == ["MIT"]
    assert found_licences("Released under the MIT License. Licensed under the Apache License, Version 2.0.") == [("MIT", True), ("Apache-2.0", True)]


def test_archive_round_trip_and_audit(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>é {i}</p>\r\n\r\nend") for i in range(40)] + [(40, None, None)], "page_id long, url string, html string")
    records = archives.write_records(pages)
    read = archives.read_records(records).collect()
    assert all(r.sound for r in read)
    assert {(r.url, r.html) for r in read} == {(r.url or "", r.html or "") for r in pages.collect()}
    tree = archives.digest_tree(records)
    assert archives.audit(tree, tree).collect() == []
    damaged = records.withColumn("record", F.when(F.col("page_id").isin(3, 29), F.concat("record", F.lit(" "))).otherwise(F.col("record")))
    found = archives.audit(tree, archives.digest_tree(damaged)).join(records, ["archive", "offset"]).collect()
    assert {r.page_id for r in found} == {3, 29}


def test_audit_names_only_lost_added_and_shortened_records(spark):
    """Made-up damage that moves all later records of the archive."""
    rows = [(i, f"http://h/{i}", f"<p>{i}</p>") for i in range(60)] + [(7, "http://h/7", "<p>7</p>"), (None, None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    damaged = [(i, u, h[:3] if i == 20 else h) for i, u, h in rows if i != 3][:-2] + [(None, None, "x"), (60, "http://h/60", "new")]
    first, second = (archives.digest_tree(archives.write_records(p)) for p in (pages, spark.createDataFrame(damaged, pages.schema)))
    found = {(r.page_id, r.first_digest is None, r.second_digest is None) for r in archives.audit(first, second).collect()}
    assert found == {(3, False, True), (7, False, True), (20, False, False), (60, True, False)}


def test_stages_carry_all_columns_and_take_odd_rows(spark, docs):
    for name, stage in [("quality", stages.keep_quality), ("near", stages.drop_near_duplicates), ("repeats", stages.cut_repeats), ("mix", stages.mix_sources)]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        assert out.count() > 0
        assert stage(spark, docs.limit(0), "").count() == 0
    near = [r.doc_id for r in stages.drop_near_duplicates(spark, docs, "").collect()]
    assert len(near) == len(set(near)) and 0 in near and len({300, 301} & {*near}) == 1


@pytest.mark.parametrize("notice", ["Released under the MIT License.", "Licensed under the MIT License."])
def test_the_template_that_saves_most_bytes_names_the_licence(notice):
    known = tuple((name, text) for name, texts in licenses.TEMPLATES.items() for text in texts)
    (_, text, licence, _, differences), = licenses.licences(f"some words {notice} and more", known)
    assert (text, licence, differences) == (notice, "MIT", [])  # either template fits both notices, with one word changed
