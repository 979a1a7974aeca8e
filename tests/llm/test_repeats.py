import hashlib
import random

import pytest

from rankfold.llm import repeats


def slow(texts, length):
    """Every byte under a window that starts at two places or more."""
    data = [(t or "").encode() for t in texts]
    seen = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        left = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not p for g, p in zip(gone, [False, *gone]))
        out.append((len(d), sum(gone), spans, hashlib.sha256(left).hexdigest()))
    return out


def corpus():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeéß ") for _ in range(rnd.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(60)
    texts = [prose(rnd.randint(1, 120)) for _ in range(30)]
    texts += [prose(20) + passage + prose(20) for _ in range(6)] + [passage[5:], passage[:-3] + "x", passage]
    texts += [texts[3], texts[3], None, "", "a" * 900, "ab " * 400, "the same words " * 60, prose(30) + "ab " * 90, "x" * 199, "x" * 200]
    return texts + [texts[1] + texts[2][:250] + texts[2][:260]]


@pytest.mark.parametrize("most", [2000, 3, 1])
def test_matches_marking_every_window(spark, monkeypatch, most):
    """With few texts per shard, common anchors are dealt among several."""
    monkeypatch.setattr(repeats, "MOST", most)
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, k1 string")
    rows = repeats.remove_repeats(docs.repartition(3)).orderBy("doc_id").select("repeats.*").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows] == slow(texts, 200)


def test_shards_of_one_group_each(spark, monkeypatch):
    texts = corpus()
    parts = [t.encode() for t in texts if t and len(t.encode()) >= 50]
    found = repeats.repeated_windows([*dict.fromkeys(parts)], [parts.count(p) for p in dict.fromkeys(parts)], 50)
    windows = [p[i:i + 50] for p in parts for i in range(len(p) - 49)]
    often = {w for w in windows if windows.count(w) > 1} if len(windows) < 5000 else None
    if often is None:
        from collections import Counter
        often = {w for w, n in Counter(windows).items() if n > 1}
    for part, again in zip(dict.fromkeys(parts), found):
        assert [part[i:i + 50] in often for i in range(len(part) - 49)] == again.tolist()


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
