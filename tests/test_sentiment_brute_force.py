"""The JVM scoring expression against a plain-Python scorer of the same rules, on every title."""

import math
import re

import pytest

from postpulse.plans import archive_jobs as A
from postpulse.sources.tables import read_table

EDGE_PUNCT = re.compile(r"^[!-/:-@\[-`{-~]+|[!-/:-@\[-`{-~]+$")
ASCII_SPACE = re.compile(r"[ \t\n\x0b\f\r]+")


def python_compound(title, valences, kinds):
    if title is None:
        return None
    tokens = [t for t in (EDGE_PUNCT.sub("", w) for w in ASCII_SPACE.split(title)) if len(t) >= 2]
    lower = [t.lower() for t in tokens]
    upper = [t == t.upper() and t != t.lower() for t in tokens]
    cap_diff = any(upper) and not all(upper)
    but = lower.index("but") if "but" in lower else -1
    s = 0.0
    for i, w in enumerate(lower):
        if w not in valences:
            continue
        v = valences[w]
        if cap_diff and upper[i]:
            v = v + 0.733 if v > 0 else v - 0.733
        negations = 0
        for k, scale in ((1, 1.0), (2, 0.95), (3, 0.9)):
            j = i - k
            if j < 0:
                continue
            step = {"booster": 0.293, "dampener": -0.293}.get(kinds.get(lower[j]), 0.0)
            v += step * (-1 if v < 0 else 1) * scale
            negations += kinds.get(lower[j]) == "negator" or lower[j].endswith("n't")
        v *= (-0.74) ** negations
        if but >= 0 and i != but:
            v *= 0.5 if i < but else 1.5
        s += v
    if s != 0:
        amp = min(title.count("!"), 4) * 0.292
        q = title.count("?")
        amp += 0.96 if q > 3 else (q * 0.18 if q > 1 else 0.0)
        s = s + amp if s > 0 else s - amp
    return round(s / math.sqrt(s * s + 15), 4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scores_equal_python_scorer(spark, folder):
    from tests.conftest import sf_dir
    d = sf_dir(folder)
    lex = read_table(spark, d, "lexicon").collect()
    valences = {r["word"].lower(): r["valence"] for r in lex
                if r["word"] and r["kind"] == "word" and r["valence"] is not None}
    kinds = {r["word"].lower(): r["kind"] for r in lex if r["word"] and r["kind"] in ("booster", "dampener", "negator")}
    titles = {r["id"]: r["title"] for r in A.current(spark, d).select("id", "title").collect()}
    got = {r["id"]: r["compound"] for r in A.score_sentiment_job(spark, d).collect()}
    assert set(got) == set(titles)
    bad = [(titles[i], got[i], python_compound(titles[i], valences, kinds)) for i in titles
           if (got[i] is None) != (python_compound(titles[i], valences, kinds) is None)
           or (got[i] is not None and abs(got[i] - python_compound(titles[i], valences, kinds)) > 1e-4)]
    assert not bad, bad[:5]
