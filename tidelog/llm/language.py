"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its subwords, which are the runs of
three and four letters (bytes) including the edges of words, hashed into
``BUCKETS`` rows; a linear softmax turns the average into probabilities.  Both
are trained together by stochastic gradient descent.  Part of the sample
calibrates the probabilities (one temperature) and the score below which a
prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.llm import arrays

BUCKETS = 1 << 13
DIMENSIONS = 16
#: Texts of each language that the model learns from, and the share of them
#: that calibrates it.
SAMPLE = 600
CALIBRATION = 4
PASSES = 12
#: Accepted predictions on the calibration texts are right at least this often.
PRECISION = 0.99
UNKNOWN = "und"


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # subword bucket x language: embedding times softmax layer
    bias: np.ndarray
    temperature: float
    accept: float

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        return _softmax((averages + self.bias) / self.temperature)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def _subwords(column: pa.Array) -> Iterator[tuple[arrays.Texts, np.ndarray, np.ndarray]]:
    """The bucket of every subword of each text, and each text's bounds."""
    for texts in arrays.slices(pc.utf8_lower(column.cast(pa.large_string()))):
        data = np.where(arrays.LETTER[texts.data], texts.data, 32).astype(np.uint32)
        if len(data) < 3:
            yield texts, np.zeros(0, np.int64), np.zeros(len(texts.offsets), np.int64)
            continue
        three = data[:-2] + (data[1:-1] << 8) + (data[2:] << 16)
        three[(data[1:-1] == 32)] = 0
        four = three[:-1] + (data[3:] << 24)
        four[(three[:-1] == 0) | (data[2:-1] == 32)] = 0
        grams = np.zeros(2 * len(data), np.uint32)
        grams[: 2 * len(three) : 2], grams[1 : 2 * len(four) : 2] = three, four
        at = np.arange(len(data))
        text = np.repeat(np.arange(len(texts.offsets) - 1), np.diff(texts.offsets))
        within = texts.offsets[1:][text] - at
        grams[::2][within < 3] = 0
        grams[1::2][within < 4] = 0
        there = np.flatnonzero(grams)
        buckets = (grams[there] * np.uint32(2654435761)) >> np.uint32(32 - 13)
        yield texts, buckets.astype(np.int64), np.searchsorted(there, 2 * texts.offsets)


def _features(batches):
    for batch in batches:
        languages = batch.column("lang")
        for texts, buckets, bounds in _subwords(batch.column("text")):
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if b > a:
                    index, count = np.unique(buckets[a:b], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [languages.slice(texts.start + i, 1), pa.array([index.astype(np.uint16).tobytes()]),
                         pa.array([(count / (b - a)).astype(np.float32).tobytes()])], ["lang", "buckets", "shares"])


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model | None:
    """A model from ``labelled (doc_id, text, lang)``, or None without rows.
    It learns from at most ``sample`` whole texts of each language, chosen by a
    hash of their id; their subword shares are all that reaches the driver."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("lang", "doc_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample)
    texts = labelled.join(F.broadcast(chosen.select("lang", "doc_id").distinct()), ["lang", "doc_id"], "left_semi")
    rows = texts.select("lang", "text").mapInArrow(_features, "lang string, buckets binary, shares binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (bytes(r["buckets"]), bytes(r["shares"]), r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    random = np.random.default_rng(1)
    rows = [rows[i] for i in random.permutation(len(rows))]
    target = np.array([languages.index(r["lang"]) for r in rows])

    def dense(of: np.ndarray) -> np.ndarray:
        out = np.zeros((len(of), BUCKETS), np.float32)
        for line, i in zip(out, of):
            line[np.frombuffer(rows[i]["buckets"], np.uint16)] = np.frombuffer(rows[i]["shares"], np.float32)
        return out

    held = len(rows) // CALIBRATION
    learn = np.arange(held, len(rows))
    embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = random.normal(0, 0.3, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for turn in range(PASSES):
        rate = 1 - turn / PASSES
        for batch in np.array_split(random.permutation(learn), -(-len(learn) // 32)):
            shares = dense(batch)
            hidden = shares @ embedding
            error = _softmax(hidden @ layer + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            back = error @ layer.T
            layer -= rate * hidden.T @ error
            bias -= 0.1 * rate * error.sum(0)
            embedding -= 200 * rate * shares.T @ back
    model = Model(languages, embedding @ layer, bias, 1.0, 0.0)
    if held:
        averages = np.concatenate([dense(part) @ model.weights for part in np.array_split(np.arange(held), -(-held // 256))])
        right = np.arange(held), target[:held]
        losses = {}
        for temperature in np.geomspace(0.25, 8, 31):
            model.temperature = float(temperature)
            losses[model.temperature] = -np.log(model.probabilities(averages)[right] + 1e-9).mean()
        model.temperature = min(losses, key=losses.get)
        found = model.probabilities(averages)
        order = np.argsort(-found.max(1), kind="stable")
        correct = np.cumsum((found.argmax(1) == target[:held])[order]) / np.arange(1, held + 1)
        good = np.flatnonzero(correct >= PRECISION)
        model.accept = float(found.max(1)[order][good[-1]]) if len(good) else 1.0
    return model


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected``, from ``text``.

    A text that is NULL or has no letter is ``und`` with score 0 and rejected;
    so is every text without a model.  Any other has its likeliest language
    and that language's calibrated probability, and is rejected if the model
    would not accept a prediction of so low a score.
    """
    names = [c for c in docs.columns if c not in ("text", "lang_pred", "score", "rejected")]
    schema = docs.select(*names).schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def run(batches):
        for batch in batches:
            column = pc.fill_null(batch.column("text"), "")
            best, score = np.zeros(len(column), int), np.zeros(len(column))
            for texts, buckets, bounds in _subwords(column) if model else ():
                each = arrays.per_text(model.weights[buckets], bounds, np.add, 0) if len(buckets) else None
                sums = np.zeros((len(bounds) - 1, len(model.languages))) if each is None else each
                found = model.probabilities(sums / np.maximum(np.diff(bounds), 1)[:, None])
                best[texts.start : texts.stop], score[texts.start : texts.stop] = found.argmax(1), found.max(1)
            known = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False) & (model is not None)
            languages = np.array(model.languages if model else [UNKNOWN], object)[best]
            score = np.where(known, score, 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(np.where(known, languages, UNKNOWN), pa.string()),
                 pa.array(score), pa.array(~known | (score < (model.accept if model else 1)))], [*names, "lang_pred", "score", "rejected"])

    return docs.select(*names, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    learn = docs.where(~held_out & F.col("doc_id").isNotNull()).select("doc_id", "text", "lang")
    out = identify(docs.select("doc_id", held_out.alias("held_out"), "text"), train(learn))
    return out.select("doc_id", "held_out", "lang_pred", "score", "rejected")
