"""Toxicity: Levenshtein automata over a learned lexicon, with context windows that discount quotation."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from depsight.llm.common import give_back, release, stored

#: Labelled rows of each class that the lexicon and the score are fitted on, about.
TRAIN_ROWS = 8_000
#: Words on each side of a hit that its context covers.
WINDOW = 8
QUOTED = 0.25
EDITED = 0.7
REJECT = 0.7
TOKEN = r"\w+(?:[*@$!]\w+)*"
QUOTES = "\"“”«»„"
DEAD = -1


class LexiconAutomaton:
    """The lexicon trie intersected with a Levenshtein automaton, determinised as words are read.

    Terms of 4 letters or more may hold one edit and those of 9 or more two,
    at any letter. A stem accepts any word that begins with it.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float], known: frozenset[str] = frozenset()):
        self.known = known
        self.next: list[dict[str, int]] = [{}]
        self.ends: dict[int, tuple[int, float]] = {}
        self.stems: dict[int, float] = {}
        self.slack = [0]
        for entries, stem in ((terms, False), (stems, True)):
            for term, weight in entries.items():
                allowed = 0 if stem or len(term) < 4 else 1 if len(term) < 9 else 2
                node, path = 0, [0]
                for letter in term:
                    if letter not in self.next[node]:
                        self.next[node][letter] = len(self.next)
                        self.next.append({})
                        self.slack.append(0)
                    path.append(node := self.next[node][letter])
                for p in path:
                    self.slack[p] = max(self.slack[p], allowed)
                if stem:
                    self.stems[node] = weight
                else:
                    self.ends[node] = (allowed, weight)
        self.forget()

    def forget(self) -> None:
        """Start over with the states found so far, which grow with the words read."""
        self.sets: list[dict[int, int]] = []
        self.ids: dict[frozenset, int] = {}
        self.moves: list[dict[str, int]] = []
        self.value: list[float] = []
        self.stem_value: list[float] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        queue = list(nodes)
        while queue:  # lexicon letters that the word leaves out
            node = queue.pop()
            edits = nodes[node] + 1
            for child in self.next[node].values():
                if edits <= self.slack[child] and edits < nodes.get(child, 9):
                    nodes[child] = edits
                    queue.append(child)
        if not nodes:
            return DEAD
        key = frozenset(nodes.items())
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(nodes)
            self.moves.append({})
            self.value.append(max((w * EDITED ** e for n, e in nodes.items() if n in self.ends
                                   for a, w in [self.ends[n]] if e <= a), default=0.0))
            self.stem_value.append(max((self.stems[n] for n, e in nodes.items() if not e and n in self.stems), default=0.0))
        return self.ids[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.sets[state].items():
            for other, child in self.next[node].items():
                cost = edits + (other != letter)
                if cost <= self.slack[child] and cost < after.get(child, 9):
                    after[child] = cost
            if edits < self.slack[node] and edits + 1 < after.get(node, 9):  # a letter too many
                after[node] = edits + 1
        self.moves[state][letter] = found = self._state(after)
        return found

    def match(self, word: str) -> float:
        """Strength of the best lexicon entry that ``word`` spells, 0 for none."""
        state, stem = self.start, 0.0
        for letter in word:
            after = self.moves[state].get(letter)
            state = self._move(state, letter) if after is None else after
            if state == DEAD:
                return stem
            stem = max(stem, self.stem_value[state])
        return stem if word in self.known else max(stem, self.value[state])


def _features(terms: dict[str, float], stems: dict[str, float], known: frozenset[str]):
    """UDF: strongest hit, strongest window and sum of hits of a text."""
    @F.pandas_udf("struct<peak: double, window: double, total: double>")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release()
        lexicon = LexiconAutomaton(terms, stems, known)
        token = re.compile(f"{TOKEN}|[{QUOTES}]")
        cache: dict[str, float] = {}

        def one(text: str | None) -> tuple[float, float, float]:
            words = token.findall((text or "").lower())
            hits = {}
            for word in set(words):
                strength = cache.get(word)
                if strength is None:
                    strength = cache[word] = lexicon.match(word)
                if strength:
                    hits[word] = strength
            if not hits:
                return 0.0, 0.0, 0.0
            found = []
            for at, word in enumerate(words):
                if word in hits:
                    before, after = words[max(0, at - WINDOW):at], words[at + 1:at + 1 + WINDOW]
                    quoted = any(q in before for q in QUOTES) and any(q in after for q in QUOTES)
                    found.append((at, hits[word] * (QUOTED if quoted else 1.0)))
            places, values = np.array(found).T
            sums = np.concatenate(([0.0], np.cumsum(values)))
            near = sums[np.searchsorted(places, places + WINDOW, "right")] - sums[np.searchsorted(places, places - WINDOW)]
            return float(values.max()), float(near.max()), float(values.sum())

        for batch in batches:
            if len(cache) > 400_000:
                cache.clear()
            yield pd.DataFrame([one(t) for t in batch], columns=["peak", "window", "total"])
        cache.clear()
        lexicon.forget()
        give_back()
    return features


def _word_counts(sample: DataFrame) -> DataFrame:
    """(word, bad, good): in how many different neighbourhoods each class has a word.

    Counting neighbours instead of documents keeps passages that are copied
    many times from turning their plain words into signs of toxicity.
    """
    words = sample.select("toxic", F.expr(f"regexp_extract_all(lower(text), r'(?U){TOKEN}', 0)").alias("w"))
    seen = words.select("toxic", F.explode(F.expr(
        "transform(w, (x, i) -> struct(x AS word, xxhash64(get(w, i - 1), get(w, i + 1)) AS near))")).alias("s"))
    return seen.select("toxic", "s.word", "s.near").distinct().groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))


def _marked(counts: DataFrame, bad: float, good: float, tries: int) -> DataFrame:
    """Entries seen with toxic rows far more often than chance allows in ``tries`` entries."""
    share, all_bad = F.col("bad") / (F.col("bad") + F.col("good")), bad / (bad + good)
    evidence = F.col("bad") * F.log(share / all_bad) + F.when(
        F.col("good") > 0, F.col("good") * F.log((1 - share) / (1 - all_bad))).otherwise(0.0)
    return counts.filter("bad > 2").withColumn("evidence", evidence).withColumn("weight", share).filter(
        (share >= 0.8) & (F.col("evidence") > math.log(tries) + math.log(100)))


def learn_lexicon(sample: DataFrame) -> tuple[dict[str, float], dict[str, float], frozenset[str]]:
    """(terms, stems, known words) from rows (text, toxic): what marks toxic texts, and plain look-alikes."""
    counts = stored(_word_counts(sample), "toxic-words")
    bad, good, tries = counts.agg(F.sum("bad"), F.sum("good"), F.count(F.lit(1))).first()
    if not bad or not good:
        return {}, {}, frozenset()
    begun = counts.select("bad", "good", F.col("word").alias("whole"), F.explode(F.sequence(F.lit(4), F.lit(8))).alias("n"))
    prefixes = begun.filter(F.length("whole") > F.col("n")).groupBy(F.expr("left(whole, n)").alias("word")).agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count_if(F.col("bad") > 0).alias("forms")).filter("forms > 2")
    found = {r["word"]: r for r in _marked(prefixes, bad, good, tries).filter("weight >= 0.95").collect()}
    # the longest beginning that still covers nearly all of a shorter one's words stands for it
    short = {s[:k] for s, r in found.items() for k in range(4, len(s))
             if s[:k] in found and r["bad"] >= 0.9 * found[s[:k]]["bad"]}
    stems = {s: r["weight"] for s, r in found.items() if s not in short}
    stems = {s: w for s, w in stems.items() if not any(s[:k] in stems for k in range(4, len(s)))}
    terms = {r["word"]: r["weight"] for r in _marked(counts, bad, good, tries).collect()}
    terms = {t: w for t, w in terms.items() if not any(t[:k] in stems for k in range(4, len(t)))}

    @F.pandas_udf("boolean")
    def alike(words: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = LexiconAutomaton(terms, {})
        for batch in words:
            yield pd.Series([w not in terms and lexicon.match(w) > 0 for w in batch])
    known = counts.filter("good > 0 AND good >= bad").filter(alike("word")).select("word").collect()
    return terms, stems, frozenset(r["word"] for r in known)


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    beta, penalty = np.zeros(x.shape[1]), ridge * np.diag([1.0] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - penalty @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(beta)), slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def with_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None, name: str) -> DataFrame:
    """``docs`` and, as column ``name``, the chance that each row's text is labelled toxic.

    The lexicon and the score's weights are learned from about ``TRAIN_ROWS``
    labelled rows of each class, picked by a hash, out of the ``labels`` rows
    (doc_id, toxic) that ``learn_from`` admits. Scores depend on the text alone.
    Null and empty texts score as texts without a hit; without labelled rows
    of both classes every score is 0. Repeated and null ids keep their rows.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    usable = (usable if learn_from is None else usable.filter(learn_from)).select(
        F.col("doc_id").alias("_doc"), F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    nothing = docs.withColumn(name, F.lit(0.0))
    if len(sizes) < 2:
        return nothing
    place = F.pmod(F.xxhash64("_doc"), F.lit(1_000_000)) / 1e6
    picked = usable.filter(place < F.when(F.col("toxic") == 1, TRAIN_ROWS / sizes[1]).otherwise(TRAIN_ROWS / sizes[0]))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("_doc")).select("toxic", "text"),
                    "toxic-sample")
    features = _features(*learn_lexicon(sample))
    rows = sample.select("toxic", features("text").alias("f")).select("toxic", "f.*").toPandas()
    if rows["toxic"].nunique() < 2:
        return nothing
    x = np.column_stack([rows["peak"], np.log1p(rows["window"]), np.log1p(rows["total"])])
    share = {k: sizes[k] / max(1, (rows["toxic"] == k).sum()) for k in (0, 1)}
    beta = _fit(x, rows["toxic"].to_numpy(float), rows["toxic"].map(share).to_numpy() / sum(sizes.values()) * len(rows))
    found = F.col(name)
    line = (found["peak"] * float(beta[0]) + F.log1p(found["window"]) * float(beta[1])
            + F.log1p(found["total"]) * float(beta[2]) + float(beta[3]))
    return docs.withColumn(name, features("text")).withColumn(name, 1 / (1 + F.exp(-line)))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """(doc_id, score, predicted) of every document; see ``with_toxicity``."""
    scored = with_toxicity(docs.select("doc_id", "text"), labels, learn_from, "score")
    return scored.select("doc_id", "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that do not score as toxic, each judged by its own text, whatever its id."""
    name = "_toxicity"
    while name in docs.columns:
        name += "_"
    return with_toxicity(docs, labels, learn_from, name).filter(F.col(name) < REJECT).drop(name)
