import numpy as np
import pytest
import xxhash

from rankfold.llm import simhash
from rankfold.llm.components import components


def slow_fingerprint(text, width):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


TEXTS = [None, "", " \n\t", "One", "one TWO\tthree", "É é x A\x0bB c d e f", "a b c d " * 40, "w " * 5000,
         "the quick brown fox jumps over the lazy dog"]


@pytest.mark.parametrize("text", TEXTS)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.fingerprint_text(text, 4) % (1 << 64) == slow_fingerprint(text, 4)


def slow_groups(codes, most):
    group = list(range(len(codes)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(codes):
            for j, b in enumerate(codes):
                if (a ^ b).bit_count() <= most and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return group


def test_groups_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    codes = set()
    for centre in centres:
        for flips in range(12):
            code = int(centre)
            for bit in rng.integers(0, 64, flips // 2):
                code ^= 1 << int(bit)
            codes.add(code)
    codes = sorted(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    edges = simhash.links(spark.createDataFrame([(c,) for c in signed], "code long"), 4, 6)
    roots = {r.node: r.root for r in components(edges).collect()}
    found = [roots.get(c, c) for c in signed]
    expected = slow_groups(codes, 4)
    assert len({*zip(found, expected)}) == len(set(found)) == len(set(expected))


def test_dense_cluster_is_one_group():
    """All codes over 12 free bits: far more pairs than links are needed."""
    codes = np.arange(1 << 12, dtype=np.uint64)
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    assert (simhash.near(np.zeros(len(codes), int), codes, 4) == 0).all()
    assert len(set(simhash.near(np.arange(len(codes)), codes, 4))) == len(codes)


def test_odd_rows(spark):
    rows = [(3, None, "x"), (1, "", "y"), (2, "a b c d e", None), (2, "a b c d e", None), (None, "A b c  d e", "z"), (9, "other words " * 9, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    out = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert out == [(0, 2), (1, 1), (2, 2), (2, 2), (3, 1), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(500, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {100 + i: 100 for i in range(1, 50)} | {500: 100}
