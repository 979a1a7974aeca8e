import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rankfold.llm import divergence

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCHEMA = "text string, lang string, source string"
ROWS = [("apple Apple pear", "en", "a"), ("apple fig ÄPFEL", "en", "b"), ("pear pear fig", "en", "b"), ("apple", "en", None),
        (None, "en", "c"), ("", "en", "a"), ("42 !?", "en", "a"), ("apple fig ÄPFEL", "en", "b"), ("eins zwei", "de", "a"),
        ("drei", "de", "b"), ("apple", None, "a"), ("apple", None, None), ("Apfel é", "de", "a"), (" \x00Birne\u3000`Birne{ ", "de", "b")] + [("common word's", "en x", "a b")] * 3


def plain(rows, least, most):
    """The same audit with dictionaries."""
    low = {c: c + 32 for c in range(65, 91)}
    groups, found_in = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(TERM, (text or "").translate(low))
        groups[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in groups.items():
        kept = [t for t, n in found_in[lang].items() if n >= least]
        shares = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        p, q = shares(own), shares(sum((c for (k, _), c in groups.items() if k == lang), Counter()))
        pairs = [(-sum(abs(p[t] - shares(c)[t]) for t in kept), s.encode()) for (k, s), c in groups.items() if k == lang and s != source]
        terms = [(q[t] - p[t], t.encode()) for t in kept if own[t] and p[t] > q[t]]
        for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:most]):
            out |= {(lang, source, part, item.decode(), -value, n) for n, (value, item) in enumerate(items, 1)}
    return out


@pytest.mark.parametrize("least", [1, 2, 50])
def test_equals_a_plain_audit(spark, least):
    found = divergence.audit(spark.createDataFrame(ROWS, SCHEMA), least=least, most=2).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain(ROWS, least, 2)


def test_empty_table(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_of_large_counts_are_exact(spark):
    row = spark.range(1).select(divergence.share(*(divergence.F.lit(n).cast("long") for n in (12_345_678_901_234, 98_765_432_109_876, 77)))).first()
    assert row[0] == 1 + 10**9 * (12_345_678_901_234 + 5) // (98_765_432_109_876 + 5 * 77)


def test_texts_of_a_source_share_a_list():
    rows = pa.RecordBatch.from_pydict({"lang": ["en", "de", "en", "en"], "source": ["b", "a", "b", "c"], "text": ["Fig pear", "eins", " fig ", ""]})
    found = [r for part in divergence.terms_by_source([rows]) for r in part.to_pylist()]
    assert found == [{"source": "a", "terms": ["de eins"]}, {"source": "b", "terms": ["en fig", "en pear", "en fig"]}, {"source": "c", "terms": []}]
