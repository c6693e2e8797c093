"""Toxicity by a classifier chain over the words of a document.

The categories are predicted one after the other, each by a linear model on
which telling words occur, and on the probabilities of the categories before
it.  Those probabilities come from models that did not see the document
(out-of-fold), so that later models learn how far to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import arrays
from tidelog.llm.saved import saved

#: Labelled documents of each combination of categories that the chain learns
#: from, and how many telling words of each category it may use.
SAMPLE = 1000
WORDS = 150
FOLDS = 5
STEPS = 120
PENALTY = 1e-4


@dataclass
class Chain:
    """Word hashes (sorted), and per category the weights of the words and of
    the earlier probabilities, a bias and the least probability that counts."""

    words: np.ndarray
    categories: list[str] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)
    thresholds: list[float] = field(default_factory=list)


def _words(column: pa.Array):
    """Each text's distinct word hashes; a word is a run of letters."""
    for texts in arrays.slices(pc.utf8_lower(pc.fill_null(column, "").cast(pa.large_string()))):
        hashes, _, bounds = arrays.words(texts, arrays.LETTER)
        yield texts, hashes, bounds


def _word_rows(categories):
    def run(batches):
        for batch in batches:
            for texts, hashes, bounds in _words(batch.column("text")):
                hashes, bounds = arrays.distinct(hashes, bounds)
                rows = batch.slice(texts.start, texts.stop - texts.start)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in categories), arrays.lists(hashes.view(np.int64), bounds, pa.int64())],
                    [*categories, "words"])

    return run


def _fit(features: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression; the last one is the bias."""
    features = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights, speed = np.zeros(features.shape[1], np.float32), np.zeros(features.shape[1], np.float32)
    rate = 4.0 / max(1.0, float((features**2).sum(1).mean()))
    for _ in range(STEPS):
        ahead = weights + 0.9 * speed
        slope = features.T @ (_sigmoid(features @ ahead) - target) / len(target) + PENALTY * ahead
        speed = 0.9 * speed - rate * slope
        weights = weights + speed
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return _sigmoid(features @ weights[:-1] + weights[-1])


def _threshold(found: np.ndarray, target: np.ndarray) -> float:
    """The middle of the gap in the probabilities that best parts the classes
    (F-measure that weighs precision twice as much as recall)."""
    order = np.argsort(-found, kind="stable")
    hits = np.cumsum(target[order])
    score = 1.25 * hits / (np.arange(1, len(order) + 1) + 0.25 * max(1, target.sum()))
    last = int(score.argmax())
    ranked = found[order]
    below = ranked[last + 1] if last + 1 < len(ranked) else 0.0
    return float((ranked[last] + below) / 2)


def train(labelled: DataFrame, categories: list[str], sample: int = SAMPLE) -> Chain:
    """A chain from ``labelled (doc_id, text, <categories>)`` with categories
    0 or 1, in the order in which they are predicted.  Rows with a NULL label
    or text teach nothing; without rows the chain finds nothing."""
    order = Window.partitionBy(*categories).orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = labelled.where(" AND ".join(f"{c} IS NOT NULL" for c in ["text", *categories]))
    ranked = labelled.select("doc_id", *categories).withColumn("rank", F.row_number().over(order))
    ids = F.broadcast(ranked.where(F.col("rank") <= sample).select("doc_id").distinct())  # a sample at most for each combination
    chosen = labelled.join(ids, "doc_id", "left_semi")
    rows = saved(chosen.select("text", *(F.col(c).cast("int").alias(c) for c in categories)).mapInArrow(
        _word_rows(categories), ", ".join(f"{c} int" for c in categories) + ", words array<bigint>"))
    totals = rows.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    if not totals["n"]:
        return Chain(np.zeros(0, np.uint64))
    counts = rows.select(*categories, F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where(F.col("n") > 2)
    telling = None
    for c in categories:
        ones, zeros = totals[c] or 0, totals["n"] - (totals[c] or 0)
        inside, outside = F.col(c) / max(1, ones), (F.col("n") - F.col(c)) / max(1, zeros)
        contrast = F.abs(inside - outside) / F.sqrt((F.col("n") + 1) / totals["n"])
        best = counts.orderBy(contrast.desc(), "word").limit(WORDS).select("word")
        telling = best if telling is None else telling.union(best)
    words = np.unique(np.array([r["word"] for r in telling.collect()], np.int64).view(np.uint64))
    known = F.array_intersect("words", F.array(*(F.lit(int(w)) for w in words.view(np.int64))))
    table = sorted(rows.select(*categories, known.alias("words")).toPandas().itertuples(index=False, name=None), key=repr)
    table = [table[i] for i in np.random.default_rng(1).permutation(len(table))]
    features = np.zeros((len(table), len(words) + len(categories)), np.float32)
    for line, row in zip(features, table):
        line[np.searchsorted(words, np.asarray(row[-1], np.int64).view(np.uint64))] = 1
    fold = np.arange(len(table)) % FOLDS
    chain = Chain(words)
    for k, category in enumerate(categories):
        target = np.array([row[k] for row in table], np.float32)
        used = features[:, : len(words) + k]
        unseen = np.zeros(len(table), np.float32)
        for f in range(FOLDS):
            if (fold != f).any() and (fold == f).any():
                unseen[fold == f] = _predict(_fit(used[fold != f], target[fold != f]), used[fold == f])
        chain.categories.append(category)
        chain.weights.append(_fit(used, target))
        chain.thresholds.append(_threshold(unseen, target) if target.any() else 1.0)
        features[:, len(words) + k] = unseen
    return chain


def classify(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``p_<category>`` (probability) and ``is_<category>`` for
    every category of ``chain``, from the whole ``text``.  A text without any
    telling word, NULL and empty ones included, belongs to no category."""
    added = [f"{kind}_{c}" for c in chain.categories for kind in ("p", "is")]
    names = [c for c in docs.columns if c not in added]
    schema = docs.select(*names).schema
    for column in added:
        schema = schema.add(column, "double" if column.startswith("p_") else "boolean")
    words = chain.words

    def run(batches):
        member = np.zeros(1 << 16, bool)
        member[(words & np.uint64(0xFFFF)).astype(int)] = True
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("text"))
            for texts, hashes, bounds in _words(column):
                rows = len(bounds) - 1
                near = np.flatnonzero(member[(hashes & np.uint64(0xFFFF)).astype(np.int64)])
                at = np.minimum(np.searchsorted(words, hashes[near]), max(0, len(words) - 1))
                hit = words[at] == hashes[near] if len(words) else np.zeros(0, bool)
                text = np.searchsorted(bounds, near[hit], "right") - 1
                text, at = np.divmod(np.unique(text * max(1, len(words)) + at[hit]), max(1, len(words)))
                told = np.bincount(text, minlength=rows) > 0
                earlier: list[np.ndarray] = []
                columns = []
                for weights, least in zip(chain.weights, chain.thresholds):
                    total = np.bincount(text, weights[at], rows) + weights[-1]
                    total += sum(w * p for w, p in zip(weights[len(words) : -1], earlier))
                    earlier.append(_sigmoid(total))
                    columns += [pa.array(earlier[-1]), pa.array(told & (earlier[-1] >= least))]
                part = batch.slice(texts.start, texts.stop - texts.start)
                yield pa.RecordBatch.from_arrays([*(part.column(part.schema.get_field_index(n)) for n in names), *columns], [*names, *added])

    return docs.select(*names).mapInArrow(run, schema)


def labelled_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain for low quality, then toxicity, from judgements of documents."""
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max((F.col("quality") == 0).cast("int")).alias("low_quality"), F.max("toxic").alias("toxic"))
    return train(docs.select("doc_id", "text").join(marks, "doc_id"), ["low_quality", "toxic"])


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Probabilities and verdicts for all ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return classify(docs, labelled_chain(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))).drop("text")
