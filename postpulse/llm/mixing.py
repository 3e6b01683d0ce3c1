"""Mixing a corpus to target weights with soft domain membership.

A classifier learned from a labelled table gives each document a probability
for every domain. Document rates are then fitted so that the expected tokens of
each domain match the targets: nonnegative least squares by projected gradient
steps. A step is one pass over a narrow table; only one sum per domain comes
back to the driver, and a document's rate follows from the steps so far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import language_id
from postpulse.llm.tables import in_batches, labelled_texts, raw_texts, read_corpus, rows_of, stored

#: Domains of the labelled table and their wanted shares of all tokens.
TARGETS = {"good": 0.95, "poor": 0.05}
STEPS = 40
KEEP_NEAR_ONE = 0.01   # weight of the penalty on rates away from one
HEADROOM = 1.02        # the largest domain gets this multiple of the tokens it has


def domain_weights(docs: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``doc_id, n_tokens, weights``: words of each whole text and its probability for each domain."""
    model = language_id.train(labelled)
    at = [domains.index(c) if c in domains else None for c in model.classes]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("weights", pa.list_(pa.float64()))])

    def weigh(batches):
        for b in batches:
            sizes, weights = [], []
            for text in raw_texts(b.column(1)):
                own = np.zeros(len(domains))
                for i, p in zip(at, shared.value.probabilities(text.decode("utf-8", "replace"))):
                    if i is not None:
                        own[i] = p
                sizes.append(len(text.split()))
                weights.append(own.tolist())
            yield from rows_of(schema, [b.column(0), sizes, weights])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, weigh, "doc_id long, n_tokens long, weights array<double>")


def rates_after(weights: np.ndarray, steps: list[tuple[np.ndarray, float, float]]) -> np.ndarray:
    """Rates of documents after ``steps``, each a residual per domain, a step size and a momentum."""
    rate = ahead = np.ones(len(weights))
    for residual, size, momentum in steps:
        new = np.maximum(0, ahead - size * (weights @ residual + KEEP_NEAR_ONE * (ahead - 1)))
        rate, ahead = new, new + momentum * (new - rate)
    return rate


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, width)


def fit(weighed: DataFrame, targets: dict[str, float], steps: int = STEPS) -> list[tuple[np.ndarray, float, float]]:
    """Projected gradient steps, with momentum, towards the target tokens of each domain."""
    wanted, k = np.array(list(targets.values())) / sum(targets.values()), len(targets)

    def sums(history, second: bool = False):
        def add(batches):
            total = np.zeros((k, k) if second else k)
            for b in batches:
                w, n = _matrix(b.column(1), k), b.column(0).to_numpy()
                total += (w.T * n) @ w if second else (n * rates_after(w, history)) @ w
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "total"])

        rows = (weighed.select("n_tokens", "weights").transform(in_batches, add, "at long, total double")
                .groupBy("at").agg(F.sum("total")).collect())
        out = np.zeros(k * k if second else k)
        for at, total in rows:
            out[at] = total
        return out

    now = sums([])
    main = int(wanted.argmax())
    whole = HEADROOM * now[main] / wanted[main]
    if not whole:
        return []
    steepest = np.linalg.eigvalsh(sums([], second=True).reshape(k, k) / whole).max() + KEEP_NEAR_ONE
    history, before, ahead, pace = [], now, now, 1.0
    for _ in range(steps):
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        history.append((ahead / whole - wanted, 1 / steepest, (pace - 1) / faster))
        now = sums(history)
        ahead, pace = now + history[-1][2] * (now - before), faster
        if np.abs(now - before).max() < 1e-5 * whole:
            break
        before = now
    return history


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """How often each document goes into the mixture.

    ``labelled`` has the rows ``doc_id, text, label`` to learn from, ``targets``
    the wanted share of each label. Returns ``doc_id, n_tokens, weights`` (one
    probability per target, in its order), ``rate`` and ``copies``, a whole
    number that the rate is the mean of, fixed by the id. Null and empty texts
    have no tokens and follow the rate of their probabilities.
    """
    targets = targets or TARGETS
    weighed = stored(domain_weights(docs, labelled, list(targets)), "domain-weights")
    steps, k = fit(weighed, targets), len(targets)

    def rate(batches):
        for b in batches:
            rates = rates_after(_matrix(b.column(2), k), steps)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(rates)], names=[*b.schema.names, "rate"])

    chance = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return weighed.transform(in_batches, rate, "doc_id long, n_tokens long, weights array<double>, rate double").withColumn(
        "copies", F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long"))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id, label``: good or poor, from the column ``quality``."""
    return labels.select("doc_id", F.expr("CASE quality WHEN 1 THEN 'good' WHEN 0 THEN 'poor' END").alias("label"))


def mixed(docs: DataFrame, labels: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with each row as often as the mixture wants it; columns unchanged."""
    copies = mixing_rates(docs, labelled_texts(docs, label_domains(labels)), targets).select("doc_id", "copies")
    changed = copies.where("copies <> 1").select("doc_id", F.col("copies").alias("_copies"))
    # A document without an entry stays as it is.
    return (docs.join(changed, "doc_id", "left")
            .withColumn("_copies", F.explode(F.expr("CASE WHEN _copies IS NULL THEN array(1L) WHEN _copies < 1 THEN array() "
                                                    "ELSE sequence(1L, _copies) END")))
            .select(*docs.columns))


def mixing_rates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates for the whole ``documents`` table, with domains from its ``labels``."""
    docs = read_corpus(spark, data_dir)
    return mixing_rates(docs, labelled_texts(docs, label_domains(read_corpus(spark, data_dir, "labels"))))
