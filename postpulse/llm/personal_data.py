"""Finding personal data, and words that give it away.

Addresses, numbers and cards are found by their form. For other words the
corpus decides: for each protected value and each word of the documents that
hold it, their co-occurrence says how much doubt about the value the word
leaves. A word that leaves a bit or less is itself personal data, wherever it
stands. In a sanitised text it is generalised to its class, or removed where it
has none.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_batches, raw_texts, read_corpus, rows_of, stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
DOUBT = 1.0             # bits of doubt about a value that a word must leave
MIN_EVIDENCE = 3        # different texts that must show a value and a word together
MORE_THAN_CHANCE = 4    # times as often together as if they had nothing to do with each other
TERM_SLOTS = 1 << 22
HELD_TERMS = 1 << 22    # telling words that tasks look for at once
COUNTED = 1_000_000
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_SIGNS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: Every ip, card and phone number lies within such a run of signs (a phone's plus sign stands before it).
_NUMERIC = re.compile(r"[0-9][0-9 ().\-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_WORD = re.compile(r"[^\W_]+")
_DIGITS = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind number, start, end)`` of all values found by their form, in this order."""
    found, after, at = [], 0, text.find("@")
    while at >= 0:
        if (domain := _DOMAIN.match(text, at + 1)) is not None:
            start = at
            while start > after and text[start - 1] in _LOCAL_SIGNS:
                start -= 1
            if start < at:
                after = domain.end()
                found.append((0, start, after))
        at = text.find("@", max(at + 1, after))
    for run in _NUMERIC.finditer(text):
        low, high = run.span()
        for m in _IP.finditer(text, low, high):
            if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split("."))):
                found.append((1, *m.span()))
        for m in _CARD.finditer(text, low, high):
            if m.end() - m.start() >= 13 and 13 <= len(digits := _DIGITS.sub("", m[0])) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        if low and text[low - 1] == "+":
            number = run[0].rstrip(" ().-")
            if len(number) > 2 and 9 <= len(_DIGITS.sub("", number)) <= 15:
                found.append((3, low - 1, low + len(number)))
    return sorted(found)


def words_outside(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Each word that no span touches, in lower case, with its start and end."""
    taken, at, reach = sorted((start, end) for _, start, end in spans), 0, 0
    for m in _WORD.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][0] < end:
            reach = max(reach, taken[at][1])
            at += 1
        if reach <= start:
            yield m[0].lower(), start, end


def _terms(text: str) -> set[str]:
    return set(map(str.lower, set(_WORD.findall(text))))


def _values(text: str, spans: list[tuple[int, int, int]]) -> set[int]:
    return {xxhash.xxh3_64_intdigest(f"{kind}:{text[a:b].lower()}") - (1 << 63) for kind, a, b in spans}


def _as_text(spans, kinds=KINDS) -> str:
    return ",".join(f"{kinds[k]}:{a}:{b}" for k, a, b in spans)


def values_found(docs: DataFrame) -> DataFrame:
    """One row per document: counts, spans, and its different values."""
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{k}", pa.int64()) for k in KINDS), ("spans", pa.string()),
                        ("held", pa.list_(pa.int64()))])

    def find(batches):
        for b in batches:
            columns = [[] for _ in range(6)]
            for text in raw_texts(b.column(1)):
                text = text.decode("utf-8", "replace")
                spans = base_spans(text)
                for column, item in zip(columns, [*(sum(s[0] == k for s in spans) for k in range(4)), _as_text(spans), list(_values(text, spans))]):
                    column.append(item)
            yield from rows_of(schema, [b.column(0), *columns])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        in_batches, find, ", ".join(["doc_id long", *(f"n_{k} long" for k in KINDS), "spans string", "held array<long>"]))


class _Wanted(dict):
    """Whether a word is or may be a wanted one, by its 64-bit key; the last words stay remembered."""

    def __init__(self, holds: Callable[[int], bool]):
        self.holds = holds

    def __missing__(self, term):
        if len(self) >= COUNTED // 2:
            self.clear()
        self[term] = found = bool(self.holds(xxhash.xxh3_64_intdigest(term)))
        return found


def _table(slots: DataFrame):
    """Broadcast table of the slots in use; it has a fixed size, and what only shares a slot must be dropped later."""
    used = np.zeros(TERM_SLOTS, bool)
    used[slots.distinct().toArrow().column("slot").to_numpy()] = True
    return slots.sparkSession.sparkContext.broadcast(used)


def _term_keys(terms: DataFrame) -> DataFrame:
    """``key``: the 64-bit key of each word."""

    def keys(batches):
        for b in batches:
            own = np.array([xxhash.xxh3_64_intdigest(t) for t in b.column(0).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64))], names=["key"])

    return terms.select("term").transform(in_batches, keys, "key long")


def documents_per_pair(docs: DataFrame, values: DataFrame, min_evidence: int) -> DataFrame:
    """``value, term, together``: how many documents hold a wanted value and a word, wherever they stand.

    Only pairs that ``min_evidence`` different texts show count; copies of a text are no further evidence.
    """
    table = _table(values.select(F.pmod("value", F.lit(TERM_SLOTS)).alias("slot")))
    schema = pa.schema([("value", pa.int64()), ("term", pa.string()), ("n", pa.int64()), ("texts", pa.list_(pa.int64()))])

    def count(batches):
        counts, shown, seen, size = defaultdict(Counter), defaultdict(dict), set(), 0

        def rows():
            for value, terms in counts.items():
                yield from rows_of(schema, [[value] * len(terms), list(terms), list(terms.values()), [shown[value][t] for t in terms]])

        for b in batches:
            for text in raw_texts(b.column(0)):
                key = xxhash.xxh3_64_intdigest(text) - (1 << 63)
                text = text.decode("utf-8", "replace")
                spans = base_spans(text)
                wanted = [v for v in _values(text, spans) if table.value[v % TERM_SLOTS]]
                terms = {t for t, _, _ in words_outside(text, spans)} if wanted else ()
                for v in wanted:
                    size -= len(counts[v])
                    counts[v].update(terms)
                    size += len(counts[v])
                    if (v, key) not in seen:
                        seen.add((v, key))
                        for term in terms:
                            texts = shown[v].setdefault(term, [])
                            if len(texts) < min_evidence:
                                texts.append(key)
                    if size > COUNTED:
                        yield from rows()
                        counts.clear(), shown.clear(), seen.clear()
                        size = 0
        yield from rows()

    return (docs.select("text").transform(in_batches, count, "value long, term string, n long, texts array<long>")
            .groupBy("value", "term").agg(F.sum("n").alias("together"), F.size(F.array_distinct(F.flatten(F.collect_list("texts")))).alias("texts"))
            .where(F.col("texts") >= min_evidence).drop("texts"))


def documents_per_term(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term, n_term``: in how many of all texts each wanted word occurs."""
    table = _table(_term_keys(terms).select(F.pmod("key", F.lit(TERM_SLOTS)).alias("slot")))
    schema = pa.schema([("term", pa.string()), ("n", pa.int64())])

    def count(batches):
        counts, wanted = Counter(), _Wanted(lambda key: table.value[key % TERM_SLOTS])

        def rows():
            yield from rows_of(schema, [list(counts), list(counts.values())])
            counts.clear()

        for b in batches:
            for text in raw_texts(b.column(0)):
                counts.update(filter(wanted.__getitem__, _terms(text.decode("utf-8", "replace"))))
                if len(counts) > COUNTED:
                    yield from rows()
        yield from rows()

    return docs.select("text").transform(in_batches, count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n_term"))


def places_of(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, terms``: every occurrence of the words outside the values found by form, as spans.

    Tasks hold the words' keys, ``HELD_TERMS`` at once; more words take further passes over the texts.
    """
    keys = stored(_term_keys(terms), "telling-keys")
    passes = -(-keys.count() // HELD_TERMS)
    schema = pa.schema([("doc_id", pa.int64()), ("places", pa.list_(pa.list_(pa.int64())))])

    def one_pass(part):
        own = np.sort(keys.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == part).toArrow().column("key").to_numpy().view(np.uint64))
        held = docs.sparkSession.sparkContext.broadcast(np.r_[own, np.uint64(2**64 - 1)])

        def find(batches):
            wanted = _Wanted(lambda key: held.value[np.searchsorted(held.value, np.uint64(key))] == key)
            for b in batches:
                ids, places = [], []
                for doc, text in zip(b.column(0).to_pylist(), raw_texts(b.column(1))):
                    text = text.decode("utf-8", "replace")
                    if here := set(filter(wanted.__getitem__, _terms(text))):
                        if found := [(start, stop) for term, start, stop in words_outside(text, base_spans(text)) if term in here]:
                            ids.append(doc), places.append(found)
                yield from rows_of(schema, [ids, places])

        return docs.select(F.col("doc_id").cast("long"), "text").transform(in_batches, find, "doc_id long, places array<array<long>>")

    found = docs.sparkSession.createDataFrame([], "doc_id long, places array<array<long>>")
    for part in range(passes):
        found = found.unionByName(one_pass(part))
    together = found.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("at"))
    return together.select("doc_id", F.expr(f"array_join(transform(at, s -> concat('{TERM}:', s[0], ':', s[1])), ',')").alias("terms"))


def personal_spans(docs: DataFrame, doubt: float = DOUBT, min_evidence: int = MIN_EVIDENCE) -> DataFrame:
    """All personal data of each document.

    Columns ``doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans``; spans
    are ``kind:start:end`` in characters, comma-joined, ``term`` for words that
    give a value away. When ``n_term`` documents hold a word and ``together`` of
    them a value too, the word leaves ``log2(n_term / together)`` bits of doubt.
    These shares don't depend on the number of documents. Null texts have no
    spans. A value counts once for rows that repeat a ``doc_id``.
    """
    found = stored(values_found(docs), "personal-values")
    total = found.count()
    # A value of fewer documents can't share enough of them with any word.
    per_value = stored(found.select("doc_id", F.explode("held").alias("value")).groupBy("value")
                       .agg(F.countDistinct("doc_id").alias("n_value")).where(F.col("n_value").between(min_evidence, total - 1)), "shared-values")
    together = stored(documents_per_pair(docs, per_value, min_evidence).join(per_value, "value"), "values-with-words")
    per_term = documents_per_term(docs, together)
    tells = ((F.log2(F.col("n_term") / F.col("together")) <= doubt)
             & (F.col("together") * total >= MORE_THAN_CHANCE * F.col("n_value").cast("double") * F.col("n_term")))
    telling = stored(together.join(per_term, "term").where(tells).select("term").distinct(), "telling-words")
    terms = places_of(docs, telling)
    return found.join(terms, "doc_id", "left").select(
        "doc_id", *(f"n_{k}" for k in KINDS), F.col("spans").alias("base_spans"),
        F.concat_ws(",", F.nullif("spans", F.lit("")), "terms").alias("spans"))


def sanitise(text: str, spans: str) -> str:
    """``text`` with each value as its kind, and each telling word as its class or removed."""
    out, at = [], 0
    for kind, start, stop in sorted((s.split(":") for s in spans.split(",") if s), key=lambda s: int(s[1])):
        start, stop = int(start), int(stop)
        word = text[start:stop]
        general = kind.upper() if kind != TERM else "NUMBER" if word.isnumeric() else "NAME" if word[:1].isupper() else ""
        if stop > at:
            out.append(text[at:max(at, start)] + (f"[{general}]" if general else ""))
            at = stop
    return "".join(out) + text[at:]


def sanitised(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` without personal data."""
    spans = personal_spans(docs).select("doc_id", "spans")
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def clean(batches):
        for b in batches:
            texts = [t.decode("utf-8", "replace") for t in raw_texts(b.column(1))]
            yield from rows_of(schema, [b.column(0), [sanitise(t, s or "") for t, s in zip(texts, b.column(2).to_pylist())]])

    return docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left").transform(
        in_batches, clean, "doc_id long, text string")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table."""
    found = personal_spans(read_corpus(spark, data_dir))
    return found.select("doc_id", *(f"n_{k}" for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
