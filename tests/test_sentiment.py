"""Hand-worked sentiment cases with a small test lexicon of our own."""

import pytest

from postpulse.functions.sentiment import Lexicon, register_sentiment_function, with_sentiment
from postpulse.sources.tables import read_table

# A small lexicon and titles made up for the test.
LEX = Lexicon.from_dict(
    {"great": 3.0, "love": 3.0, "good": 2.0, "passable": 0.2, "bad": -2.0, "awful": -2.0,
     "terrible": -2.5},
    boosters=["very"], dampeners=["slightly"], negators=["not"])

# (title, compound, label), sums worked by hand from the scoring rules.
CASES = [
    ("great news about", 0.6124, "good"),
    ("terrible week for", -0.5423, "bad"),
    ("not good for", -0.3570, "bad"),
    ("very good day for", 0.5095, "good"),
    ("GREAT update on", 0.6940, "good"),
    ("good idea but awful plan for", -0.4588, "bad"),
    ("weekly thread on", 0.0, "bad"),
    ("love it!!! more", 0.7074, "good"),
    ("passable take on", 0.0516, "neutral"),
    ("bad bad release of", -0.7184, "bad"),
    ("a long and winding question about nothing in particular except", 0.0, "bad"),
    # dampener: 2.0 - 0.293
    ("slightly good", 0.4033, "good"),
    # n't negates: 3.0 * -0.74
    ("don't love", -0.4973, "bad"),
    # booster two tokens back scales by 0.95: 2.0 + 0.27835
    ("very nice good", 0.5070, "good"),
    # two question marks add 0.36; more than three add 0.96
    ("good??", 0.5204, "good"),
    ("good????", 0.6072, "good"),
    # punctuation is stripped from token ends; single characters are dropped
    ("(good), a b", 0.4588, "good"),
    ("", 0.0, "bad"),
    (None, None, None),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CASES)], "i int, title string")
    return {r["i"]: r for r in with_sentiment(df, LEX, compound_col="compound").collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_hand_worked(scored, i):
    _, compound, label = CASES[i]
    row = scored[i]
    if compound is None:
        assert row["compound"] is None and row["sentiment"] is None
    else:
        assert row["compound"] == pytest.approx(compound, abs=1e-9)
        assert row["sentiment"] == label


def test_label_boundaries(spark):
    from pyspark.sql import functions as F
    from postpulse.functions.sentiment import label_from_compound
    vals = [(0.0, "bad"), (0.0299, "bad"), (0.03, "neutral"), (0.08, "neutral"), (0.0801, "good"),
            (-0.5, "bad")]
    df = spark.createDataFrame(vals, "c double, want string")
    got = df.select(label_from_compound(F.col("c")).alias("l"), "want").collect()
    assert all(r["l"] == r["want"] for r in got)


def test_sql_function_equals_dataframe_path(spark):
    titles = [(t,) for t, _, _ in CASES]
    df = spark.createDataFrame(titles, "title string")
    register_sentiment_function(spark, LEX)
    df.createOrReplaceTempView("titles_under_test")
    via_sql = sorted((r[0] or "", r[1] or "") for r in spark.sql(
        "SELECT title, sentiment(title) FROM titles_under_test").collect())
    via_df = sorted((r[0] or "", r[1] or "") for r in with_sentiment(df, LEX).collect())
    assert via_sql == via_df


def test_lexicon_from_table_is_case_insensitive(spark):
    df = spark.createDataFrame([("Good", 2.0, "word"), ("VERY", None, "booster")],
                               "word string, valence double, kind string")
    lex = Lexicon.from_table(df)
    assert lex.valences == {"good": 2.0} and lex.kinds == {"very": "booster"}


def test_lexicon_size_is_checked(spark):
    df = spark.range(30).selectExpr("CAST(id AS STRING) AS word", "1.0 AS valence", "'word' AS kind")
    large = Lexicon.from_table(df, max_entries=10)
    assert large.table is not None and not large.valences
    from postpulse.functions.sentiment import compound_sql
    with pytest.raises(ValueError):
        compound_sql("title", large)
    assert Lexicon.from_table(df, max_entries=30).table is None


def test_large_lexicon_join_path_equals_inline(spark):
    import os
    from postpulse.sources.tables import read_table
    from pyspark.sql import functions as F
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = read_table(spark, d, "lexicon")
    inline = Lexicon.from_table(table)
    joined = Lexicon.from_table(table, max_entries=10)
    assert joined.table is not None and inline.table is None
    posts = read_table(spark, d, "post_archive").select("id", "fetched_at", "title")
    a = with_sentiment(posts, inline, compound_col="c").select("id", "fetched_at", "c", "sentiment")
    b = with_sentiment(posts, joined, compound_col="c").select("id", "fetched_at", "c", "sentiment")
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_a_lexicon_of_fifty_thousand_words_works_in_streams_and_in_sql(spark, sf0001, scratch):
    words = read_table(spark, sf0001, "lexicon")
    more = spark.range(50_000).selectExpr("concat('filler', id) AS word", "'word' AS kind", "1.5D AS valence")
    large = Lexicon.from_table(words.select("word", "kind", "valence").unionByName(more))
    assert large.table is not None
    posts = read_table(spark, sf0001, "post_archive").select("id", "fetched_at", "title").distinct()
    odd = [("a", "filler7 and FILLER49999 day!"), ("b", None), ("c", ""), ("d", "not filler3, but terrible")]
    posts = posts.unionByName(spark.createDataFrame(odd, "id string, title string"), allowMissingColumns=True)
    want = {tuple(r) for r in with_sentiment(posts, large).select("id", "fetched_at", "sentiment").collect()}
    register_sentiment_function(spark, large, "large_sentiment")
    posts.createOrReplaceTempView("some_posts")
    assert {tuple(r) for r in spark.sql("SELECT id, fetched_at, large_sentiment(title) FROM some_posts").collect()} == want
    posts.write.parquet(f"{scratch}/posts")
    stream = with_sentiment(spark.readStream.schema(posts.schema).parquet(f"{scratch}/posts"), large)
    stream.writeStream.format("memory").queryName("scored_posts").trigger(availableNow=True).start().awaitTermination()
    assert {tuple(r) for r in spark.table("scored_posts").select("id", "fetched_at", "sentiment").collect()} == want
