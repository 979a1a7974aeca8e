"""Toxicity scores from weak supervision.

Many weak voters look at each text: does it hold a certain word, or a word with a certain
beginning, and does its punctuation or case stand out.  The words come from labelled rows.
A generative model explains the votes by a hidden label: expectation maximisation
estimates how often each voter fires on either class, and voters that agree beyond what
the label explains share their weight.  A linear classifier is then trained on the
model's posterior labels and scores every text.

The lexicon and both models are fitted on at most ``SAMPLE`` labelled rows, taken by hash.

Defined results: a null or empty text fires no voter and gets the score of a text without
signs.  Without labelled toxic rows there are no word voters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE = 20_000
TERMS = 150
#: Correlation, given the label, from which voters count as tied and share their weight.
TIED = 0.6
#: Word beginnings of these lengths can be voters, as can whole words.
STEMS = (4, 5, 6)
#: Shouting and agitation.
PATTERNS = (re.compile(r"!!"), re.compile(r"(?:\b[A-Z]{2,}\b\W+){4}"), re.compile(r"\?!|!\?"))


@lru_cache(maxsize=4)
def finder(terms: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for n, term in enumerate(terms):
        found.add_word(term.rstrip("*"), (n, len(term.rstrip("*")), term[-1] == "*"))
    found.make_automaton()
    return found


def votes(text: str, terms: tuple[str, ...]) -> np.ndarray:
    """One number for each voter: how often a term occurs (``stem*`` for word beginnings), then the patterns."""
    row = np.zeros(len(terms) + len(PATTERNS), np.float32)
    low = text.lower()
    if terms:
        for end, (n, size, stem) in finder(terms).iter(low):
            start = end + 1 - size
            if (not start or not low[start - 1].isalpha()) and (stem or end + 1 == len(low) or not low[end + 1].isalpha()):
                row[n] += 1
    row[len(terms):] = [p.search(text) is not None for p in PATTERNS]
    return row


def vote_column(text: Column, terms: tuple[str, ...]) -> Column:
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([votes(t.as_py() or "", terms).tolist() for t in texts], pa.list_(pa.float32()))

    return F.arrow_udf(count, "array<float>")(text)


def lexicon(labelled: DataFrame) -> tuple[str, ...]:
    """The words and word beginnings that tell toxic rows of ``labelled (text, toxic)`` apart best.

    Copies of a text count once, so that no group of them makes its own words stand out.
    """
    labelled = labelled.dropDuplicates(["text"])
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*"))) for n in STEMS]
    terms = labelled.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"))
    total = labelled.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).first()
    if not total["bad"]:
        return ()
    counted = terms.groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).where("bad >= 4")
    odds = F.log((F.col("bad") + 0.5) / (total["bad"] + 1) * (total["n"] - total["bad"] + 1) / (F.col("n") - F.col("bad") + 0.5))
    best = counted.where(odds > 3).orderBy(F.desc(F.col("bad") * odds), F.desc(F.length("term")), "term").limit(20 * TERMS)
    kept: dict[str, int] = {}
    for term, _, bad in best.collect():
        text = term.rstrip("*")
        if len(kept) < TERMS and not any(bad <= 1.2 * n and (text.startswith(k := other.rstrip("*")) or k.startswith(text)) for other, n in kept.items()):
            kept[term] = bad
    return tuple(sorted(kept))


def label_model(fired: np.ndarray, known: np.ndarray, steps: int = 2) -> np.ndarray:
    """Posterior probability of the hidden label for each row of 0/1 ``fired``.

    A voter that doesn't fire abstains.  That all abstain is a vote of its own.  The
    ``known`` labels start the estimate; few steps keep the hidden label close to their meaning.
    """
    prior = float(np.clip(known.mean(), 0.001, 0.5))
    fired = np.c_[fired, ~fired.any(1)]
    posterior = np.clip(known, 0.01, 0.99)
    for _ in range(steps):
        rates = [(w @ fired + 0.1) / (w.sum() + 1) for w in (1 - posterior, posterior)]
        left = fired - np.outer(posterior, rates[1]) - np.outer(1 - posterior, rates[0])
        spread = np.sqrt((left ** 2).mean(0)) + 1e-6
        tied = left.T @ left / len(left) / np.outer(spread, spread)
        tied[tied < TIED] = 0
        weight = np.log(rates[1] / rates[0]) / np.maximum(tied.sum(1), 1)
        posterior = 1 / (1 + np.exp(-np.clip(np.log(prior / (1 - prior)) + fired @ weight, -30, 30)))
    return posterior


def fit_linear(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, steps: int = 25) -> np.ndarray:
    """Logistic regression weights, the constant last, by Newton's method; ``y`` may be soft."""
    x = np.c_[x, np.ones(len(x))]
    penalty = np.diag(np.r_[np.full(x.shape[1] - 1, ridge), 1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-6)[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    return w


@dataclass
class Scorer:
    """A fitted model: its terms and the weights of its voters, the constant last."""

    terms: tuple[str, ...] = ()
    weights: list[float] = field(default_factory=lambda: [0.0] * len(PATTERNS) + [-3.0])

    def score(self, text: Column) -> Column:
        """The probability, 0 to 1, that a text is toxic."""
        terms, weights = self.terms, np.array(self.weights)

        def scores(texts: pa.Array) -> pa.Array:
            logits = [np.log1p(votes(t.as_py() or "", terms)) @ weights[:-1] + weights[-1] for t in texts]
            return pa.array(1 / (1 + np.exp(-np.clip(np.array(logits, float), -30, 30))))

        return F.arrow_udf(scores, "double")(text)


def fit(labelled: DataFrame) -> Scorer:
    """Fits a scorer on ``labelled (doc_id, text, toxic)``."""
    sample = labelled.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE).select("text", "toxic")
    terms = lexicon(sample)
    rows = sample.select("toxic", vote_column(F.col("text"), terms).alias("votes")).toPandas()
    if not rows["toxic"].sum():
        return Scorer()
    x = np.array(rows["votes"].tolist(), float)
    posterior = label_model((x > 0).astype(float), rows["toxic"].to_numpy(float))
    return Scorer(terms, fit_linear(np.log1p(x), posterior).tolist())
