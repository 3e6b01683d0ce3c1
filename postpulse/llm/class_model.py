"""Log-probabilities of texts under a class-based bigram model.

Exchange clustering sorts the words into classes: a word moves to the class
that makes the classes of neighbouring words most likely. A word's probability
is then that of its class after the class before, times that of the word within
its class. All words are counted, however many there are; tasks hold the most
frequent ones, and a text's other words are joined to the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import id_remainder, in_batches, raw_texts, read_corpus, rows_of, stored

CLASSES = 66             # the end of a text is class 0, and words too rare for a class share class 1
MIN_COUNT = 20           # occurrences that a word needs to be sorted into a class
HELD = 1 << 20           # words that tasks hold; of the others none gets a class of its own
FIRST_WORDS = 1 << 13    # the most frequent words form the classes before the others join them
ROUNDS = 6               # of these words; each one moves half of them
COUNTED = 1 << 23        # words, or neighbours, that a task counts together
UNSEEN = 0.1             # added to the count of a word without a class
PRIOR = 10.0             # tokens after each class that a transition's probability starts from
BUCKETS = 64             # of word counts for each doubling
_TEXT_BYTES = 1 << 21    # of texts whose words are found together
_LONG = 32               # bytes of a word that are hashed side by side with those of other words
_MIX = np.uint64(0x9E3779B97F4A7C15)
_IN_WORD = np.array([c not in b" \t\n\v\f\r" for c in range(256)])
#: A value for each byte; only A-Z change case.
_VALUES = (np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)


def word_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit keys of all words between white space, and how many words each text has."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.r_[0, edges]
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    keys, open_words = sizes.astype(np.uint64), np.arange(len(starts))
    for k in range(min(_LONG, sizes.max(initial=0))):
        open_words = open_words[sizes[open_words] > k]
        mixed = (keys[open_words] ^ _VALUES[data[starts[open_words] + k]]) * _MIX
        keys[open_words] = mixed ^ (mixed >> np.uint64(32))
    for i in np.flatnonzero(sizes > _LONG).tolist():
        keys[i] ^= np.uint64(xxhash.xxh3_64_intdigest(data[starts[i]:starts[i] + sizes[i]].tobytes().lower()))
    ends = np.cumsum([len(t) + 1 for t in texts])
    return keys.view(np.int64), np.diff(np.searchsorted(starts, ends), prepend=0)


def _some_texts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``_TEXT_BYTES``."""
    start, size = 0, 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size >= _TEXT_BYTES or i == len(texts):
            yield start, i
            start, size = i, 0


def word_counts(texts: DataFrame) -> DataFrame:
    """``key, n``: how often each word occurs, by its 64-bit key."""
    schema = pa.schema([("key", pa.int64()), ("n", pa.int64())])

    def count(batches):
        held, size = [], 0
        for b in batches:
            found = raw_texts(b.column(0))
            for start, stop in _some_texts(found):
                held.append(word_keys(found[start:stop])[0])
                size += len(held[-1])
                if size > COUNTED:
                    yield from rows_of(schema, np.unique(np.concatenate(held), return_counts=True))
                    held, size = [], 0
        if size:
            yield from rows_of(schema, np.unique(np.concatenate(held), return_counts=True))

    return texts.select("text").transform(in_batches, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """The most frequent words. Those with a class are numbered from 2 by falling count; 1 stands for the others, 0 for a text's end."""

    least: int               # lowest bucket of the counts that are held
    keys: np.ndarray         # of all held words, in order
    counts: np.ndarray
    numbers: np.ndarray
    numbered: np.ndarray     # count of each number; the first two are 0


def _bucket(n="n"):
    return F.floor(F.log2(n) * BUCKETS).cast("int")


def frequent_words(counts: DataFrame, held: int = HELD, min_count: int = MIN_COUNT) -> Vocabulary:
    """The ``held`` most frequent words or somewhat fewer: words of about the same count are held together."""
    sizes = counts.groupBy(_bucket().alias("bucket")).count().orderBy(F.desc("bucket")).collect()
    fits = int((np.cumsum([r["count"] for r in sizes]) <= held).sum())
    least = sizes[fits - 1]["bucket"] if fits else 1 << 30
    found = counts.where(_bucket() >= least).toArrow()
    keys, n = (found.column(c).to_numpy() for c in ("key", "n"))
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    falling = np.lexsort((keys, -n))
    falling = falling[n[falling] >= min_count]
    numbers = np.ones(len(keys), np.int32)
    numbers[falling] = np.arange(2, len(falling) + 2)
    return Vocabulary(least, keys, n, numbers, np.r_[0, 0, n[falling]].astype(np.int64))


def encoded(texts: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Texts as word numbers.

    Columns ``row, doc_id, held_out, words, known`` (words that are held),
    ``logs`` and ``rare_logs`` (sums of their counts' logarithms, of all and of
    those without a class), ``numbers``, and ``others``: keys of the words that
    are not held.
    """
    names = ("row", "doc_id", "held_out", "words", "known", "logs", "rare_logs", "numbers", "others")
    kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.binary())
    schema = pa.schema(list(zip(names, kinds)))

    def encode(batches):
        held = vocabulary.value
        logs = np.log10(np.r_[held.counts, 1] + UNSEEN)
        keys, numbers = np.r_[held.keys, (1 << 63) - 1], np.r_[held.numbers, np.int32(1)]
        for b in batches:
            columns = [[] for _ in range(6)]
            found = raw_texts(b.column(3))
            for start, stop in _some_texts(found):
                own, sizes = word_keys(found[start:stop])
                different, which = np.unique(own, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, different), len(keys) - 1)
                is_held = (keys[at] == different) & (at < len(held.keys))
                known = is_held[which]
                number, log = np.where(is_held, numbers[at], np.int32(1))[which], np.where(is_held, logs[at], 0.0)[which]
                for size, stop in zip(sizes.tolist(), np.cumsum(sizes).tolist()):
                    part = slice(stop - size, stop)
                    for column, item in zip(columns, (size, int(known[part].sum()), float(log[part].sum()), float(log[part][number[part] == 1].sum()),
                                                      number[part].tobytes(), own[part][~known[part]].tobytes())):
                        column.append(item)
            yield from rows_of(schema, [*b.columns[:3], *columns])

    return texts.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text").transform(
        in_batches, encode, "row long, doc_id long, held_out boolean, words long, known long, logs double, rare_logs double, numbers binary, others binary")


def _in_a_row(column: pa.Array) -> np.ndarray:
    """The numbers of all texts, with an end before, between and after them."""
    end = np.int32(0).tobytes()
    return np.frombuffer(b"".join([end, *(part for numbers in column.to_pylist() for part in (numbers, end))]), np.int32)


def transitions(numbers: DataFrame, classes: Broadcast) -> np.ndarray:
    """How often each class follows each other one."""
    schema = pa.schema([("cell", pa.int32()), ("n", pa.int64())])

    def count(batches):
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for b in batches:
            own = classes.value[_in_a_row(b.column(0))].astype(np.int64)
            total += np.bincount(own[:-1] * CLASSES + own[1:], minlength=len(total))
        yield from rows_of(schema, [np.flatnonzero(total), total[total > 0]])

    found = numbers.transform(in_batches, count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CLASSES * CLASSES)
    table[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(CLASSES, CLASSES)


def best_classes(table: np.ndarray, own: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """For each word the class in which it makes the texts most likely, while all others keep theirs.

    ``before`` and ``after`` count the classes beside each word, which is first
    taken out of its ``own`` class. The likelihood is a sum of ``x * log(x)``;
    adding ``n`` to ``x`` changes that by about ``n * log(x + n / 2)``, and a constant.
    """
    words, gains = np.arange(len(own)), np.zeros((len(own), len(table)), np.float32)
    for cells, beside in ((table, before), (table.T, after)):
        middle = cells.astype(np.float32) + beside[:, :, None] / 2
        middle[words, :, own] -= beside
        gains += np.einsum("wcb,wc->wb", np.log(np.maximum(middle, 0.01)), beside)
    n = before.sum(axis=1)
    sizes = table.sum(axis=0).astype(np.float32) + n[:, None] / 2
    sizes[words, own] -= n
    gains -= 2 * n[:, None] * np.log(np.maximum(sizes, 0.01))
    return 2 + np.argmax(gains[:, 2:], axis=1)


def moved(numbers: DataFrame, classes: Broadcast, moving: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words that ``moving`` marks, and the best class of each."""
    table = transitions(numbers, classes)
    cells = pa.schema([("word", pa.int32()), ("cell", pa.int32()), ("n", pa.int64())])
    moving = numbers.sparkSession.sparkContext.broadcast(np.packbits(moving))

    def count(batches):
        wanted = np.unpackbits(moving.value).astype(bool)
        held, size = [], 0

        def rows():
            cell, n = np.unique(np.concatenate(held), return_counts=True)
            yield from rows_of(cells, [cell // (2 * CLASSES), cell % (2 * CLASSES), n])

        for b in batches:
            own = _in_a_row(b.column(0))
            at = np.flatnonzero(wanted[own])
            beside = classes.value[own].astype(np.int64)
            first = own[at].astype(np.int64) * (2 * CLASSES)
            held += [first + beside[at - 1], first + CLASSES + beside[at + 1]]
            size += 2 * len(at)
            if size > COUNTED:
                yield from rows()
                held, size = [], 0
        if size:
            yield from rows()

    choices = pa.schema([("word", pa.int32()), ("best", pa.int32())])

    def choose(batches):
        """Rows come by word; a word's last ones may follow in the next batch."""
        rest = None
        for b in batches:
            part = np.stack([c.to_numpy().astype(np.int64) for c in b.columns])
            part = part if rest is None else np.concatenate([rest, part], axis=1)
            last = np.searchsorted(part[0], part[0, -1])
            rest = part[:, last:]
            yield from best(part[:, :last])
        if rest is not None:
            yield from best(rest)

    def best(part):
        words, which = np.unique(part[0], return_inverse=True)
        found = []
        for start in range(0, len(words), 64):
            few = words[start:start + 64]
            low, high = np.searchsorted(which, [start, start + len(few)])
            beside = np.bincount((which[low:high] - start) * 2 * CLASSES + part[1, low:high], part[2, low:high], len(few) * 2 * CLASSES)
            beside = beside.astype(np.float32).reshape(-1, 2, CLASSES)
            found.append(best_classes(table, classes.value[few].astype(np.int64), beside[:, 0], beside[:, 1]))
        if found:
            yield from rows_of(choices, [words, np.concatenate(found)])

    found = (numbers.transform(in_batches, count, "word int, cell int, n long").repartition("word").sortWithinPartitions("word")
             .transform(in_batches, choose, "word int, best int").toArrow())
    return found.column("word").to_numpy(), found.column("best").to_numpy()


def word_classes(numbers: DataFrame, words: int) -> np.ndarray:
    """The class of each word number; ``words`` is how many there are, the first two included."""
    context = numbers.sparkSession.sparkContext
    number = np.arange(words)
    classes = np.where(number < FIRST_WORDS, 2 + number % (CLASSES - 2), 1).astype(np.int16)
    classes[:2] = number[:2]
    frequent = (number >= 2) & (number < FIRST_WORDS)
    for moving in [*(frequent & (number % 2 == r % 2) for r in range(ROUNDS)), ~frequent & (number >= 2)]:
        if moving.any():
            at, best = moved(numbers, context.broadcast(classes), moving)
            classes = classes.copy()
            classes[at] = best
    return classes


def text_scores(docs: DataFrame, held: int = HELD, min_count: int = MIN_COUNT) -> DataFrame:
    """Log10-probability of every whole text, learned from the rows where ``held_out`` is false.

    ``docs`` has ``doc_id, text, held_out``. Columns ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``; a text's end counts as a
    token, and a null text has no other. ``base_score`` is that of the word
    counts alone. Rows that repeat an id are texts of their own.
    """
    learned = docs.where(~F.col("held_out"))
    counts = stored(word_counts(learned), "word-counts")
    ends = learned.count()
    types, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    vocabulary = frequent_words(counts, held, min_count)
    numbered, least = vocabulary.numbered, vocabulary.least
    texts = stored(encoded(docs, docs.sparkSession.sparkContext.broadcast(vocabulary)), "numbered-words")
    numbers = texts.where(~F.col("held_out")).select("numbers")
    classes = word_classes(numbers, len(numbered))

    table = transitions(numbers, docs.sparkSession.sparkContext.broadcast(classes))
    shares = (table.sum(axis=0) + 1) / (table.sum() + CLASSES)
    after = np.log10((table + PRIOR * shares) / (table.sum(axis=1, keepdims=True) + PRIOR))
    within = np.zeros(len(numbered))
    within[2:] = np.log10(numbered[2:] / np.bincount(classes, numbered, CLASSES)[classes[2:]])
    model = docs.sparkSession.sparkContext.broadcast((classes, after, within))
    rare = float(np.log10(tokens - numbered.sum() + UNSEEN * (types - (len(numbered) - 2) + 1)))
    base = float(np.log10(tokens + ends + UNSEEN * (types + (ends > 0) + 1)))
    end_log = float(np.log10(ends + UNSEEN))

    def score(batches):
        classes, after, within = model.value
        for b in batches:
            own = _in_a_row(b.column(b.num_columns - 1))
            kinds = classes[own]
            starts = np.r_[0, np.cumsum(b.column(3).to_numpy() + 1)[:-1]]
            sums = np.add.reduceat(after[kinds[:-1], kinds[1:]] + within[own[1:]], starts)
            without = np.add.reduceat(own[1:] == 1, starts)
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(without, pa.int64()), pa.array(sums)],
                                             names=[*b.schema.names[:-1], "rare", "classed"])

    scored = texts.select("row", "doc_id", "held_out", "words", "known", "logs", "rare_logs", "numbers").transform(
        in_batches, score, "row long, doc_id long, held_out boolean, words long, known long, logs double, rare_logs double, rare long, classed double")

    def other_words(batches):
        schema = pa.schema([("row", pa.int64()), ("key", pa.int64()), ("times", pa.int64())])
        for b in batches:
            for row, keys in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                keys, times = np.unique(np.frombuffer(keys, np.int64), return_counts=True)
                yield from rows_of(schema, [np.full(len(keys), row), keys, times])

    others = (texts.where(F.length("others") > 0).select("row", "others").transform(in_batches, other_words, "row long, key long, times long")
              .join(counts.where(_bucket() < least), "key", "left").groupBy("row")
              .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("other_logs"),
                   F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("other_known")))
    other_logs = F.coalesce("other_logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + F.coalesce("other_known", F.lit(0)) + int(ends > 0)).alias("n_known"), F.lit(tokens + ends).cast("long").alias("train_tokens"),
        (F.col("logs") + other_logs + end_log - (F.col("words") + 1) * base).alias("base_score"),
        (F.col("classed") + F.col("rare_logs") + other_logs - F.col("rare") * rare).alias("score"))


def text_scores_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table; a tenth of the ids is never learned from."""
    return text_scores(read_corpus(spark, data_dir).select("doc_id", "text", F.coalesce(id_remainder(10) == 0, F.lit(False)).alias("held_out")))
