import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rankfold.llm import alignment

#: Made-up texts with other scripts, special tokens as text, white space and long words.
TEXTS = [None, "", " ", "one text", "one text", "a▁b", "한국어 텍스트 😀 <|endoftext|> <s> \x00", "漢字かな交じり文" * 30, "\n\n \t x  ", "a" * 3000, "don't 12345 it's"]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def test_shared_cuts_are_the_common_offsets():
    random = np.random.default_rng(3)
    for size in (1, 2, 30, 1000):
        a, b = (np.unique(np.r_[random.integers(1, 3 * size + 1, size), 3 * size + 1]) for _ in range(2))
        assert a[alignment.shared_cuts(a, b)].tolist() == np.intersect1d(a, b).tolist()
    assert alignment.shared_cuts(np.array([], int), np.array([], int)).tolist() == []


def test_equals_a_plain_alignment(spark, files):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    aligned = alignment.alignments(docs.withColumn("a_ids", docs.doc_id), *files)
    found = {r.doc_id: r for r in alignment.measure(aligned, alignment.link_counts(aligned, *files), *files).collect()}
    known = alignment.tokenizers(*files)
    tokens = [b.to_pylist() for b in known.bytes]
    expected, links = {}, Counter()
    for n, text in enumerate(TEXTS):
        data = f" {text}".encode()
        ids = (known.first.encode_ordinary(f" {text}"), known.second.encode(text)) if text else ([], [])
        if any(b"".join(t[i] for i in side) != data for side, t in zip(ids, tokens)):
            ids = [], []
        ends = [{sum(len(t[i]) for i in side[:k + 1]): k + 1 for k in range(len(side))} for side, t in zip(ids, tokens)]
        groups, last = [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            now = ends[0][end], ends[1][end]
            groups.append([side[i:j] for side, i, j in zip(ids, last, now)])
            last = now
        expected[n] = [len(s) for s in ids], groups
        links.update((a[-1], b[-1]) for a, b in groups)
    best = {b: max(n for (_, other), n in links.items() if other == b) for _, b in links}
    for n, (sizes, groups) in expected.items():
        row, written = found[n], ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        counts = [(links[a[-1], b[-1]], best[b[-1]]) for a, b in groups]
        assert [row.n_a, row.n_b, row.n_groups, row.n_links] == [*sizes, len(groups), len(groups)]
        assert (row.count_sum, row.n_best) == (sum(c for c, _ in counts), sum(c == b for c, b in counts))
        assert row.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
    assert found[5].n_a == 0 and found[6].n_a > 0


def test_ranks_file_encodes_as_the_tokenizer_file(files):
    known, plain = alignment.tokenizers(*files), Tokenizer.from_file(files[0].replace(".tiktoken", ".json"))
    plain.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert known.first.encode_ordinary(text) == plain.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, files):
    aligned = alignment.alignments(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert alignment.measure(aligned, alignment.link_counts(aligned, *files), *files).count() == 0
