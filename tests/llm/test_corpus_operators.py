"""Corpus operators against brute-force versions on small rows, odd ones included."""

import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from postpulse.llm import (bpe, exact_dedup, language_id, line_dedup, mixing, personal_data, repeated_passages,
                           simhash, toxicity, vector_search)
from postpulse.llm.tables import labelled_texts

LONG = "the quick brown fox jumps over the lazy dog and runs far away from it"
# Made-up texts: null, empty, blank, copies, shared lines, mixed scripts, one long word, and made-up personal data.
TEXTS = [
    None, "", " ", "\t \n", "one", "One", LONG, LONG.upper(), LONG.replace(" ", "  "), LONG + "\n" + LONG,
    *(f"{i} intro\n  {LONG}\t\nend {i}" for i in range(7)),
    "ÄÖÜ äöü 日本語   emoji 😀😀", "x" * 3000, "ab" * 40 + LONG, LONG + "ab" * 40,
    "mail a.b@c.example.org, c@d@e.example.org; ip 1.2.3.4.5.6.7.8 or 256.1.1.1; call +1 (555) 010-9999.",
    "card 4111 1111 1111 1111 and 4111-1111-1111-1112 <|endoftext|> done",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "x", 1) for i, t in enumerate(TEXTS)]
    # Extra columns whose names operators use for their own.
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, kept int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i * 3 + 1: t or "" for i, t in enumerate(TEXTS)}


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


@pytest.mark.parametrize("bits", [16, 27])
def test_exact_copies(docs, texts, bits):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub("[ \t-\r]+", " ", t)].append(i)
    want = {i: (min(g), len(g), i == min(g), sha(t)) for t, g in groups.items() for i in g}
    found = exact_dedup.equal_text_groups(docs, filter_bits=bits)
    assert by_id(found, "keep_id", "group_size", "kept", "text_sha256") == want
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns and left.count() == len(groups)


def test_line_bitmaps(docs, texts):
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    maps = {r.doc_id: r for r in line_dedup.keep_bitmaps(docs).collect()}
    assert maps
    for i, t in texts.items():
        stays = [x for x in t.split("\n") if not (len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and i != max(holders[key(x)]))]
        assert line_dedup.apply_bitmap(t.encode(), maps[i].keep if i in maps else None).decode() == "\n".join(stays)


def test_near_duplicates(docs, texts):
    prints = {}
    for i, t in texts.items():
        words = re.findall("[^ \t-\r]+", ascii_lower(t))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[j:j + 3]).encode(), 42) for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    root[a] = root[b] = min(root[a], root[b])
    want = {i: (f"{p:016x}", root[i]) for i, p in prints.items()}
    assert by_id(simhash.near_duplicate_groups(docs), "fingerprint", "component_id") == want


@pytest.mark.parametrize("block", [8, 1000])
def test_links_across_blocks_and_bands(spark, block):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, 6, dtype=np.uint64)
    prints = np.unique([c ^ np.uint64(1 << int(a)) ^ np.uint64(1 << int(b)) for c in centres for a, b in rng.integers(0, 64, (15, 2))])
    nodes = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "node long, print long")
    found = {r.node: r.root for r in simhash.connected(simhash.near_links(nodes, 2, block)).collect()}
    pairs = [(a, b) for a in range(len(prints)) for b in range(a) if (int(prints[a]) ^ int(prints[b])).bit_count() <= 2]
    label = list(range(len(prints)))
    for _ in label:
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert [found.get(i, i) for i in range(len(prints))] == label


@pytest.mark.parametrize("crowded", [0, 3, 10_000])
def test_repeated_passages(docs, texts, crowded):
    spans = defaultdict(list)
    for r in repeated_passages.repeated_spans(docs, filter_bits=20, crowded=crowded, sampled=1).collect():
        spans[r.doc_id].append((r.start, r.stop))
    first = {}
    for i, t in sorted(texts.items()):
        raw, gone = t.encode(), set()
        for a in range(len(raw) - 49):
            if first.setdefault(raw[a:a + 50], i) < i:
                gone.update(range(a, a + 50))
        kept, _ = repeated_passages.cut_spans(raw, spans[i])
        assert kept == bytes(c for a, c in enumerate(raw) if a not in gone), i


def test_a_short_common_line_does_not_gather_in_one_group(spark):
    # Made-up texts: one 47-byte line, with other text around it in each.
    line = "this line of forty-seven bytes is in all texts."
    docs = spark.createDataFrame([(i, f"{sha(str(i))}{line}{sha(str(-i - 1))}") for i in range(300)], "doc_id long, text string")
    table = spark.sparkContext.broadcast(np.full(1 << 17, 255, np.uint8))
    many = repeated_passages.crowded_keys(docs, table, 50, 20, 100, 1)
    pieces = repeated_passages._pieces(docs, table, 50, 20, many)
    assert len(many) and pieces.groupBy("key").count().agg({"count": "max"}).first()[0] <= 100


def test_byte_pair_encoding_equals_the_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("no vocabulary file")
    library = tokenizers.Tokenizer.from_file(path)
    tokens = bpe.tokenized(docs, path)
    want = {i: (np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes(),) for i, t in texts.items()}
    assert {i: (bytes(t),) for i, (t,) in by_id(tokens, "token_ids").items()} == want
    assert by_id(bpe.detokenized(tokens, path), "text") == {i: (t,) for i, t in texts.items()}
    short = bpe.Tokenizer(path, chunk=1)
    piece = "thequickbrownfox" * 300
    assert list(short.stream(piece.encode())) == library.encode(piece).ids


def test_values_by_form(docs, texts):
    kinds = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s, d: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s, d: all(int(p) < 256 for p in s.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda s, d: 13 <= len(d) <= 19 and personal_data.passes_luhn(d)),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s, d: 9 <= len(d) <= 15)]
    want = {i: (",".join(f"{k}:{m.start()}:{m.end()}" for k, rx, good in kinds for m in re.finditer(rx, t)
                         if good(m[0], re.sub("[^0-9]", "", m[0]))),) for i, t in texts.items()}
    assert by_id(personal_data.personal_spans(docs), "base_spans") == want


def test_a_name_that_gives_an_address_away_is_generalised(spark):
    # Made-up people and addresses.
    rows = [(i, f"Ask Quillon at q.team@mail.example.org about topic {i}") for i in range(4)]
    rows += [(i, f"ask about topic {i} at the usual place") for i in range(4, 60)]
    clean = by_id(personal_data.sanitised(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert clean[0][0] == "Ask [NAME] at [EMAIL] about topic 0"
    assert clean[30][0] == rows[30][1]


def test_a_telling_name_is_found_wherever_it_stands(spark):
    # Made-up people and addresses. The name stands far from the address, and in a text without it.
    rows = [(i, f"Quillon will see to it that all questions about topic {i} get an answer; write to q.team@mail.example.org") for i in range(4)]
    rows += [(i, f"all questions about topic {i} that get an answer will see to it; write") for i in range(4, 60)]
    rows += [(60, "Quillon called again, and QUILLON wrote")]
    clean = by_id(personal_data.sanitised(spark.createDataFrame(rows, "doc_id long, text string")), "text")
    assert clean[0][0] == rows[0][1].replace("Quillon", "[NAME]").replace("q.team@mail.example.org", "[EMAIL]")
    assert clean[60][0] == "[NAME] called again, and [NAME] wrote"
    assert clean[30][0] == rows[30][1]


def test_telling_words_do_not_depend_on_the_number_of_copies(spark):
    # Made-up people and addresses; Brandt meets the address in copies of one text only, and "note" is everywhere.
    rows = [f"note {i}: Quillon, q.team@mail.example.org" for i in range(4)] + ["note: Brandt, q.team@mail.example.org"] * 9
    rows += [f"note {i} about nothing" for i in range(60)] + ["1." + "0" * 5000 + ".2.3 note " + "0" * 5000 + "300.1.1.1"]
    spans = {}
    for times in (1, 5):
        docs = spark.createDataFrame([(i, t) for i, t in enumerate(rows * times)], "doc_id long, text string")
        spans[times] = [s for _, s in sorted(by_id(personal_data.personal_spans(docs), "spans").items())]
    assert spans[5] == spans[1] * 5
    assert ["term" in (s[0] or "") for s in spans[1]] == [True] * 4 + [False] * (len(rows) - 4)
    assert spans[1][-1][0] == "ip:0:5006"


def test_only_the_calibration_rows_are_not_counted(spark, monkeypatch):
    rows = spark.createDataFrame([(i, f"word{i % 7} text", i % 2) for i in range(100)], "doc_id long, text string, toxic int")
    for most, want in ((20_000, 20), (3, 3)):
        ids = toxicity.calibration_ids(rows, most)
        counted, train = [], toxicity.train
        monkeypatch.setattr(toxicity, "calibration_ids", lambda labelled: ids)
        monkeypatch.setattr(toxicity, "train", lambda labelled, frequent: counted.append(labelled.count()) or train(labelled, frequent))
        assert toxicity.toxicity_scores(rows, rows).count() == 100 and ids.count() == want and counted == [100 - want]
        monkeypatch.undo()


def test_exact_search(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=12)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(15)]  # ties
    rows += [(400, None), (401, [None] * 12), (402, [float("nan")] * 12), (500, [1.0, 2.0]), (501, [3.0, 4.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in
           vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect()}
    whole = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in rows if i < 400 or i >= 500}
    want = {}
    for q in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert got == want


def test_language_and_mixture(spark):
    words = {"aa": "der die und nicht ist ein".split(), "bb": "the of and that is one".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[c], 12)), c) for i in range(120) for c in [("aa", "bb", "bb")[i % 3]]]
    rows += [(900, None, "aa"), (901, "123 !!", "bb"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found = by_id(language_id.identified(docs, docs), "lang_pred")
    assert all(found[i][0] == c for i, _, c in rows[:120])
    assert {found[i][0] for i in (900, 901, 902)} == {"und"}
    mix = mixing.mixing_rates(docs, docs, {"aa": 0.5, "bb": 0.5}).toPandas()
    share = (np.stack(mix.weights) * (mix.rate * mix.n_tokens).to_numpy()[:, None]).sum(axis=0)
    assert abs(share[0] / share.sum() - 0.5) < 0.03
    assert (mix.rate >= 0).all()


def test_toxic_texts_score_higher(spark):
    # Made-up labels: texts with the made-up insult "zorg" are toxic.
    rng = np.random.default_rng(2)
    plain = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.permutation([*rng.choice(plain, 30), *["zorg"] * (i % 4 == 0)])), int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows + [(9000, None, None), (9001, "", None)], "doc_id long, text string, toxic int")
    learned = labelled_texts(docs.select("doc_id", "text"), docs.where("toxic IS NOT NULL AND doc_id % 2 = 0").select("doc_id", "toxic"))
    scores = by_id(toxicity.toxicity_scores(docs.select("doc_id", "text"), learned), "score")
    right = [(scores[i][0] >= 0.5) == bool(t) for i, _, t in rows if i % 2]
    assert np.mean(right) > 0.95
    assert 0 <= scores[9000][0] == scores[9001][0] <= 1


def test_words_of_few_texts_count_in_a_large_corpus(spark):
    # Made-up labels: each made-up insult stands in ten toxic texts, among a million other words.
    rng = np.random.default_rng(4)
    plain = np.array([f"w{i}" for i in range(3000)])
    text = lambda i: " ".join([*rng.permutation(plain)[:1000], *[f"zorg{i // 2 % 60}"] * (i % 2)])
    learned = spark.createDataFrame([(i, text(i), i % 2) for i in range(1200)], "doc_id long, text string, toxic int")
    docs = spark.createDataFrame([(i, text(i)) for i in range(2000, 2120)], "doc_id long, text string")
    scores = by_id(toxicity.toxicity_scores(docs, learned), "score")
    assert np.mean([(s >= 0.5) == i % 2 for i, (s,) in scores.items()]) > 0.95
    joined = by_id(toxicity.toxicity_scores(docs, learned, frequent=500), "score")
    assert joined.keys() == scores.keys() and all(abs(joined[i][0] - s) < 1e-6 for i, (s,) in scores.items())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    labelled = spark.createDataFrame([], "doc_id long, text string, label string")
    for found in (exact_dedup.equal_text_groups(none), line_dedup.keep_bitmaps(none), simhash.near_duplicate_groups(none),
                  repeated_passages.repeated_spans(none), personal_data.personal_spans(none),
                  language_id.identified(none, labelled), mixing.mixing_rates(none, labelled),
                  toxicity.toxicity_scores(none, spark.createDataFrame([], "doc_id long, text string, toxic int")),
                  vector_search.nearest(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2)):
        assert found.count() == 0
