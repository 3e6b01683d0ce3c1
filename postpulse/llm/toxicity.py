"""Toxicity scores from two Kneser-Ney language models.

One bigram model is counted over texts labelled toxic and one over ordinary
texts. Both back off from word pairs to words and from words to continuation
counts that they share, so an expression too rare to tell the classes apart
weighs the same in both. A text counts each expression once, or a few texts
that repeat one phrase would mark it. A text's score compares the two log-likelihoods per
word over the whole text, and notes its most telling expression.

Counts and parameters are Spark tables that grow with the labelled texts. Tasks
hold the most frequent entries; a text's other expressions are joined to the
tables, so how many entries tasks hold changes no score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.repeat_filter import may_repeat, repeat_table, used_slots
from postpulse.llm.tables import id_remainder, in_batches, labelled_texts, raw_texts, read_corpus, rows_of, stored

DISCOUNT = 0.75
MIN_COUNT = 3              # texts that must show a word ...
MIN_PAIR_COUNT = 20        # ... or a pair; fewer say more about those texts than about a class
EVIDENCE = 3               # texts that a word's ratio starts from
CALIBRATION_ROWS = 20_000  # labelled rows, at most, kept out of the counts to calibrate scores
COUNTED = 1 << 21          # expressions that a task counts together
FREQUENT = 1 << 20         # entries that tasks hold
FILTER_BITS = 27           # a 16 MB table of the other entries' keys
REMEMBERED = 1 << 19
TOXIC_FROM = 0.3
_WORD = re.compile(r"[^\W_]+")
_CLASSES = ("ordinary", "toxic")


class _Keys(dict):
    """64-bit keys of words; the last words stay remembered."""

    def __missing__(self, word):
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = key = xxhash.xxh3_64_intdigest(word) - (1 << 63)
        return key


def _word_keys(text: bytes, keys: _Keys) -> np.ndarray:
    return np.fromiter(map(keys.__getitem__, _WORD.findall(text.decode("utf-8", "replace").lower())), np.int64)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((mixed ^ (mixed >> np.uint64(29))) + second.view(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ (mixed >> np.uint64(32))).view(np.int64)


def _count(batches):
    """In how many texts of each class each word (``first`` is 0) and each pair occurs."""
    schema = pa.schema([(n, pa.int64()) for n in ("first", "second", *_CLASSES)])
    keys, held, size = _Keys(), [], 0

    def rows():
        key, first, second, toxic = (np.concatenate(c) for c in zip(*held))
        _, at, which = np.unique(key, return_index=True, return_inverse=True)
        n, marked = np.bincount(which), np.bincount(which, toxic).astype(np.int64)
        yield from rows_of(schema, [first[at], second[at], n - marked, marked])

    for b in batches:
        for text, toxic in zip(raw_texts(b.column(0)), b.column(1).to_pylist()):
            words = _word_keys(text, keys)
            pairs, at = np.unique(pair_keys(words[:-1], words[1:]), return_index=True)
            alone = np.unique(words)
            held.append((np.r_[alone, pairs], np.r_[np.zeros_like(alone), words[at]], np.r_[alone, words[at + 1]] if len(at) else alone,
                         np.full(len(alone) + len(pairs), toxic, np.int8)))
            size += len(alone) + len(pairs)
            if size > COUNTED:
                yield from rows()
                held, size = [], 0
    if size:
        yield from rows()


def _with_pair_keys(batches):
    for b in batches:
        key = pair_keys(b.column(0).to_numpy(), b.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(key), *b.columns[2:]], names=["key", *b.schema.names[2:]])


class ClassModels(NamedTuple):
    """Log-likelihood ratios of toxic to ordinary text."""

    words: DataFrame    # key, ratio, backoff: of the words that tasks don't hold
    pairs: DataFrame    # key, ratio
    held: Broadcast     # keys in order, ratios, backoffs, filter of the other keys, ratio of a rare word


def train(labelled: DataFrame, frequent: int = FREQUENT) -> ClassModels:
    """Count both models over all rows ``text, toxic`` (0 or 1)."""
    seen = F.col("ordinary") + F.col("toxic")
    every = (labelled.select("text", "toxic").transform(in_batches, _count, "first long, second long, ordinary long, toxic long")
             .groupBy("first", "second").agg(*(F.sum(c).alias(c) for c in _CLASSES)))
    # Of the rare pairs, most of all, only their number for each second word is kept.
    whole = (F.col("first") == 0) | (seen >= MIN_PAIR_COUNT)
    counts = stored(every.select(F.when(whole, F.col("first")).alias("first"), "second", *(F.when(whole, F.col(c)).alias(c) for c in _CLASSES),
                                 (F.col("first") != 0).cast("long").alias("before"))
                    .groupBy("first", "second").agg(*(F.sum(c).alias(c) for c in (*_CLASSES, "before"))), "expression-counts")
    pairs = counts.where("first <> 0").drop("before")
    before = counts.groupBy("second").agg(F.sum("before").alias("before"))
    words = stored(counts.where("first = 0").drop("first", "before").join(before, "second")
                   .withColumnRenamed("second", "key"), "word-counts")
    own = seen >= MIN_COUNT
    sums = words.agg(
        F.count_if(own).alias("n"), F.sum("before").alias("before"), F.sum(F.when(~own, F.col("before"))).alias("rare_before"),
        *(F.sum(c).alias(c) for c in _CLASSES), *(F.sum(F.when(~own, F.col(c))).alias(f"rare_{c}") for c in _CLASSES),
        *(F.sum(F.when(own, F.least(F.col(c), F.lit(DISCOUNT)))).alias(f"left_{c}") for c in _CLASSES)).first().asDict()
    sums = {k: float(v or 0) for k, v in sums.items()}
    left = {c: sums[f"left_{c}"] + min(sums[f"rare_{c}"], DISCOUNT) + 1 for c in _CLASSES}

    # Each word starts with a few texts of both classes in their usual shares, so that few texts don't outweigh many.
    usual = {c: EVIDENCE * (sums[c] + 1) / (sums["ordinary"] + sums["toxic"] + 2) for c in _CLASSES}

    def probability(c, n, continuations):
        shared = (continuations + 1) / (sums["before"] + sums["n"] + 1)
        return (n + left[c] * shared + usual[c]) / (max(sums[c], 1) + 1)

    rare = [probability(c, max(sums[f"rare_{c}"] - DISCOUNT, 0), sums["rare_before"]) for c in _CLASSES]
    less = lambda c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
    ratio = lambda name: F.log(F.col(f"{name}_toxic") / F.col(f"{name}_ordinary"))
    after = pairs.groupBy(F.col("first").alias("key")).agg(
        *(F.sum(c).alias(f"all_{c}") for c in _CLASSES), *(F.sum(less(c)).alias(f"spent_{c}") for c in _CLASSES))
    context = lambda c: F.greatest(F.col(c), F.coalesce(f"all_{c}", F.lit(0))) + 1
    words = words.where(own).join(after, "key", "left").select(
        "key", seen.alias("n"), *(context(c).alias(f"context_{c}") for c in _CLASSES),
        *(probability(c, less(c), F.col("before")).alias(f"p_{c}") for c in _CLASSES),
        *((1 - F.coalesce(f"spent_{c}", F.lit(0.0)) / context(c)).alias(f"backoff_{c}") for c in _CLASSES))
    words = stored(words, "word-model")
    first = words.select(F.col("key").alias("first"), *(f"{x}_{c}" for c in _CLASSES for x in ("context", "backoff")))
    second = words.select(F.col("key").alias("second"), *(f"p_{c}" for c in _CLASSES))
    pairs = pairs.join(first, "first").join(second, "second").select("first", "second", seen.alias("n"), *(
        (less(c) / F.col(f"context_{c}") + F.col(f"backoff_{c}") * F.col(f"p_{c}")).alias(f"pair_{c}") for c in _CLASSES))
    pairs = stored(pairs.select("first", "second", "n", ratio("pair").alias("ratio"))
                   .transform(in_batches, _with_pair_keys, "key long, n long, ratio double"), "pair-model")
    words = words.select("key", "n", ratio("p").alias("ratio"), ratio("backoff").alias("backoff"))

    entries = words.unionByName(pairs.withColumn("backoff", F.lit(0.0)))
    sizes = entries.groupBy("n").count().orderBy(F.desc("n")).toArrow()
    fits = int((np.cumsum(sizes.column("count").to_numpy()) <= frequent).sum())
    least = sizes.column("n")[fits - 1].as_py() if fits else 1 << 62
    held = entries.where(F.col("n") >= least).toArrow()
    order = np.argsort(held.column("key").to_numpy())
    others = entries.where(F.col("n") < least).select("key").transform(
        # The filter keeps what it meets twice.
        in_batches, lambda batches: used_slots((np.repeat(b.column(0).to_numpy().view(np.uint64), 2) for b in batches), FILTER_BITS),
        "segment int, used binary, again binary")
    return ClassModels(words.where(F.col("n") < least), pairs.where(F.col("n") < least), labelled.sparkSession.sparkContext.broadcast((
        held.column("key").to_numpy()[order], *(held.column(c).to_numpy()[order] for c in ("ratio", "backoff")),
        repeat_table(others, FILTER_BITS), float(np.log(rare[1] / rare[0])))))


def logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression, the bias last, by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + 1e-2 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), slope)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def _features(texts: DataFrame, model: ClassModels) -> DataFrame:
    """``doc_id, whole, expression`` for rows ``doc_id, text``: ratio per word, and of the most toxic expression."""
    open_fields = [("pair", "long"), ("before", "long"), ("word", "long"), ("ratio", "double"), ("backoff", "double")]
    ddl = f"row long, doc_id long, words long, total double, most double, open array<struct<{', '.join(f'{n}: {t}' for n, t in open_fields)}>>"
    entry = pa.struct([(n, pa.int64() if t == "long" else pa.float64()) for n, t in open_fields])
    held = model.held

    def score(batches):
        keys, ratios, backoffs, others, rare = held.value
        known_words = _Keys()

        def look(wanted):
            if not len(keys):
                return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            return at, keys[at] == wanted

        def other(wanted, known):
            found = ~known
            found[found] = may_repeat(others, wanted[found].view(np.uint64), FILTER_BITS)
            return found

        for b in batches:
            sizes, totals, most, opened, ends = [], [], [], [], [0]
            for text in raw_texts(b.column(2)):
                words = _word_keys(text, known_words)
                sizes.append(len(words))
                if not len(words):
                    totals.append(0.0), most.append(None), ends.append(ends[-1])
                    continue
                at, known = look(words)
                ratio, backoff = np.full(len(words), rare), np.zeros(len(words) + 1)
                ratio[known], backoff[1:][known] = ratios[at[known]], backoffs[at[known]]
                unsure = np.r_[False, other(words, known)]
                # A phrase repeated over and over says no more than once. The first word has none before it.
                pairs, place = np.unique(np.r_[words[:1], pair_keys(words[:-1], words[1:])], return_index=True)
                at, known = look(pairs)
                value = ratio[place] + backoff[place]
                value[known] = ratios[at[known]]
                left = ~known & (unsure[place] | unsure[place + 1])
                left |= other(pairs, known)
                value, where, pair = value[~left], place[left], pairs[left]
                totals.append(float(value.sum())), most.append(float(value.max()) if len(value) else None)
                ends.append(ends[-1] + len(where))
                if len(where):
                    # A word that is settled goes by the pair's key, which no word has, so common words don't meet in one task.
                    opened.append((pair, np.where(unsure[where], words[where - 1], pair), np.where(unsure[where + 1], words[where], pair),
                                   ratio[where], backoff[where]))
            columns = [np.concatenate(c) for c in zip(*opened)] or [np.zeros(0)] * len(open_fields)
            items = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, entry)], fields=list(entry))
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:2], pa.array(sizes, pa.int64()), pa.array(totals, pa.float64()), pa.array(most, pa.float64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)], names=["row", "doc_id", "words", "total", "most", "open"])

    scored = stored(texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
                    .transform(in_batches, score, ddl), "settled-expressions")
    value = F.coalesce("pair_ratio", F.coalesce("word_ratio", "ratio") + F.coalesce("before_backoff", "backoff"))
    rest = (scored.select("row", F.inline("open"))
            .join(model.pairs.select(F.col("key").alias("pair"), F.col("ratio").alias("pair_ratio")), "pair", "left")
            .join(model.words.select(F.col("key").alias("word"), F.col("ratio").alias("word_ratio")), "word", "left")
            .join(model.words.select(F.col("key").alias("before"), F.col("backoff").alias("before_backoff")), "before", "left")
            .groupBy("row").agg(F.sum(value).alias("rest"), F.max(value).alias("rest_most")))
    return scored.join(rest, "row", "left").select(
        "doc_id", ((F.col("total") + F.coalesce("rest", F.lit(0.0))) / F.greatest("words", F.lit(1))).alias("whole"),
        F.coalesce(F.greatest("most", "rest_most"), F.lit(0.0)).alias("expression"))


def calibration_ids(labelled: DataFrame, most: int = CALIBRATION_ROWS) -> DataFrame:
    """``doc_id`` of the rows that calibrate the scores: a fifth of all, up to a fixed number. All others are counted."""
    ids = labelled.select("doc_id").distinct()
    return F.broadcast(stored(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(min(most, ids.count() // 5)), "calibration-ids"))


def toxicity_scores(docs: DataFrame, labelled: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``doc_id, score`` of every whole text, learned from rows ``doc_id, text, toxic``.

    Scores are probabilities of the label on unseen text. A text without words,
    null included, gets the score of a neutral text. Without labelled rows of
    both kinds every score is 0.
    """
    rows = stored(labelled, "labelled-texts")
    sample = calibration_ids(rows)
    model = train(rows.join(sample, "doc_id", "left_anti"), frequent)
    seen = _features(rows.join(sample, "doc_id", "left_semi"), model).join(rows.select("doc_id", "toxic"), "doc_id").toPandas()
    scores = _features(docs, model)
    if seen.toxic.nunique() < 2:
        return scores.select("doc_id", F.lit(0.0).alias("score"))
    a, b, bias = (float(w) for w in logistic_fit(seen[["whole", "expression"]].to_numpy(), seen.toxic.to_numpy()))
    return scores.select("doc_id", (1 / (1 + F.exp(-(a * F.col("whole") + b * F.col("expression") + bias)))).alias("score"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table; a quarter of the ids is never learned from."""
    docs = read_corpus(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    learned = labelled_texts(docs.where(id_remainder(4) != 2), labels)
    return toxicity_scores(docs, learned).select(
        "doc_id", (id_remainder(4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
