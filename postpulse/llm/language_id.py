"""Text classification by character n-grams, used to identify languages.

A sparse multinomial logistic regression over TF-IDF weighted character
n-grams of one to three signs. Document frequencies cover every labelled text.
The weights are trained on a bounded sample per class with
follow-the-regularised-leader and elastic-net penalties, and a temperature
fitted on held-back sample rows turns scores into calibrated probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from postpulse.llm.tables import id_remainder, in_batches, raw_texts, read_corpus, rows_of

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
SAMPLE_PER_CLASS = 500   # training rows of each class
EPOCHS = 3
SCALE = 30.0             # relative frequencies are small; this brings features near one
MIN_SCORE = 0.3          # below it the pipeline's language stage rejects a document
PART = 1 << 20
_PRIMES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))
UNDETERMINED = "und"


def gram_slots(text: str):
    """Hash slots of the 1- to 3-grams of a lower-cased text, in parts of bounded size."""
    for start in range(0, len(text), PART):
        codes = np.frombuffer(text[start:start + PART + 2].lower().encode("utf-32-le", "replace"), np.uint32)
        h = codes[:PART] * _PRIMES[0]
        grams = [h]
        for n in (1, 2):
            if len(codes) > n:
                following = codes[n:]
                h = (h[:len(following)] ^ (h[:len(following)] >> np.uint32(15))) * _PRIMES[n] + following[:len(h)] * _PRIMES[0]
                grams.append(h)
        h = np.concatenate(grams)
        h = (h ^ (h >> np.uint32(16))) * np.uint32(0x7FEB352D)
        yield h >> np.uint32(32 - SLOT_BITS)


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    """Number of labelled texts with each slot; the last entry counts the texts."""

    def count(batches):
        found = np.zeros(SLOTS + 1, np.int64)
        seen = np.zeros(SLOTS, bool)
        for b in batches:
            for text in raw_texts(b.column(0)):
                seen[:] = False
                for slots in gram_slots(text.decode("utf-8", "replace")):
                    seen[slots] = True
                found[:-1] += seen
                found[-1] += 1
        used = np.flatnonzero(found)
        if len(used):
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["slot", "n"])

    rows = labelled.select("text").transform(in_batches, count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    out = np.zeros(SLOTS + 1)
    table = rows.toArrow()
    out[table.column("slot").to_numpy()] = table.column("n").to_numpy()
    return out


def _sample(labelled: DataFrame, per_class: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Class, slots and relative frequencies of a fixed pseudo-random sample."""
    rows = labelled.select("doc_id", "label", F.xxhash64("doc_id").alias("order"))
    sizes = rows.groupBy("label").count()
    # Only the lowest hashes can be chosen; a large class leaves the others in their tasks.
    # The sizes have one row per class, far less than the weights of a class.
    lowest = rows.join(F.broadcast(sizes), "label").where(
        F.pmod("order", F.lit(1 << 30)) <= (1 << 30) * 4.0 * (per_class + 10) / F.col("count"))
    order = Window.partitionBy("label").orderBy(F.pmod("order", F.lit(1 << 30)), "doc_id")
    chosen = lowest.withColumn("at", F.row_number().over(order)).where(F.col("at") <= per_class).select("doc_id")

    def features(batches):
        schema = pa.schema([("label", pa.string()), ("slots", pa.binary()), ("shares", pa.binary())])
        for b in batches:
            slots, shares = [], []
            for text in raw_texts(b.column(1)):
                parts = list(gram_slots(text.decode("utf-8", "replace"))) or [np.zeros(0, np.uint32)]
                used, n = np.unique(np.concatenate(parts), return_counts=True)
                slots.append(used.astype(np.int32).tobytes())
                shares.append((n / max(1, n.sum())).astype(np.float32).tobytes())
            yield from rows_of(schema, [b.column(0), slots, shares])

    # The chosen ids are a bounded list: the sample size times the number of classes.
    rows = labelled.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("label", "text").transform(
        in_batches, features, "label string, slots binary, shares binary").collect()
    out = [(r[0], np.frombuffer(r[1], np.int32), np.frombuffer(r[2], np.float32)) for r in rows]
    return sorted(out, key=lambda r: (r[1].tobytes(), r[0]))


def follow_the_leader(rows, n_classes: int, epochs: int = EPOCHS, rate: float = 0.5,
                      l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """Weights ``(SLOTS + 1, classes)``, the last row being the bias, by FTRL-proximal steps.

    ``rows`` holds ``(class number, slots, values)``.
    """
    z = np.zeros((SLOTS + 1, n_classes))
    n = np.zeros_like(z)

    def weights(i):
        return np.where(np.abs(z[i]) <= l1, 0.0, (np.sign(z[i]) * l1 - z[i]) / ((1 + np.sqrt(n[i])) / rate + l2))

    shuffle = np.random.default_rng(7)
    for _ in range(epochs):
        for k in shuffle.permutation(len(rows)):
            wanted, slots, x = rows[k]
            i, x = np.r_[slots, SLOTS], np.r_[x, 1.0]
            w = weights(i)
            error = softmax(x @ w)
            error[wanted] -= 1
            g = x[:, None] * error
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate * w
            n[i] += g * g
    return weights(slice(None))


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class GramClassifier:
    """Class names and, for each slot, its weight times its inverse document frequency."""

    classes: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, text: str) -> np.ndarray:
        total, size = np.zeros(len(self.classes)), 0
        for slots in gram_slots(text):
            total += np.bincount(slots, minlength=SLOTS) @ self.weights if len(slots) > 4 * SLOTS else self.weights[slots].sum(axis=0)
            size += len(slots)
        return softmax(self.bias + total / max(1, size))


def train(labelled: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> GramClassifier:
    """Fit a classifier on rows ``doc_id, text, label``; rows without a label are left out."""
    labelled = labelled.where("label IS NOT NULL")
    frequencies = _document_frequencies(labelled)
    idf = np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])) + 1
    sample = _sample(labelled, per_class)
    classes = sorted({r[0] for r in sample})
    if not classes:
        return GramClassifier([UNDETERMINED], np.zeros((SLOTS, 1), np.float32), np.zeros(1))
    rows = [(classes.index(c), slots, SCALE * shares * idf[slots]) for c, slots, shares in sample]
    held, fitted = rows[::5], [r for i, r in enumerate(rows) if i % 5] or rows
    weights = follow_the_leader(fitted, len(classes))
    scores = np.array([x @ weights[slots] + weights[-1] for _, slots, x in held])
    wanted = np.array([c for c, _, _ in held])

    def loss(temperature):
        return -np.log(softmax(scores / temperature)[np.arange(len(wanted)), wanted] + 1e-12).mean()

    temperature = min(np.geomspace(0.1, 10, 60), key=loss)
    return GramClassifier(classes, (SCALE * idf[:, None] * weights[:-1] / temperature).astype(np.float32),
                          weights[-1] / temperature)


def identified(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, lang_pred, score`` of every whole text, learned from ``labelled`` (``doc_id, text, label``).

    A text that is null or has no letter is ``und`` with score 0.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled))
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def predict(batches):
        for b in batches:
            names, scores = [], []
            for text in raw_texts(b.column(1)):
                text = text.decode("utf-8", "replace")
                if any(map(str.isalpha, text)):
                    p = model.value.probabilities(text)
                    names.append(model.value.classes[int(p.argmax())])
                    scores.append(float(p.max()))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield from rows_of(schema, [b.column(0), names, scores])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, predict, "doc_id long, lang_pred string, score double")


def _training_rows(docs: DataFrame) -> DataFrame:
    return docs.where(id_remainder(5) != 0).select("doc_id", "text", F.col("lang").alias("label"))


def in_known_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without texts in no recognisable language; columns unchanged."""
    found = identified(docs, _training_rows(docs))
    rejected = found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < min_score)).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def languages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of the whole ``documents`` table; a fifth of the ids is never learned from."""
    docs = read_corpus(spark, data_dir)
    return identified(docs, _training_rows(docs)).select(
        "doc_id", (id_remainder(5) == 0).alias("held_out"), "lang_pred", "score")
