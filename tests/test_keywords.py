import pytest
from pyspark.sql import functions as F

from postpulse.functions import keywords as kw

# Titles made up for the test.
TITLES = ["Spark tips", "pyspark rocks", "sparkling water", "concat cat", "kafka streams", "c++ news",
          None, "nothing here"]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TITLES)], "id int, title string")


def kept(df, words):
    return sorted(r["id"] for r in kw.filter_keywords(df, words).collect())


def test_case_and_substring(posts):
    assert kept(posts, ["spark"]) == [1, 2]
    assert kept(posts, ["cat"]) == [3]


def test_empty_list_or_keyword_passes_every_non_null_title(posts):
    assert kept(posts, []) == [0, 1, 2, 3, 4, 5, 7]
    assert kept(posts, ["zzz", ""]) == [0, 1, 2, 3, 4, 5, 7]


def test_adding_a_keyword_never_removes_a_row(posts):
    assert set(kept(posts, ["spark"])) <= set(kept(posts, ["spark", "kafka"]))


def test_possessive_quantifier_is_a_valid_java_regex(posts):
    # c++ is c followed by a possessive c+, i.e. any title holding a c
    assert kept(posts, ["c++"]) == [1, 3, 5]


def test_invalid_pattern(spark, posts):
    with pytest.raises(ValueError):
        kw.check_keywords(spark, ["(unclosed"])
    with pytest.raises(Exception):
        kw.filter_keywords(posts, ["(unclosed"]).collect()


def test_is_valid_regex_runs_in_the_jvm(spark):
    df = spark.createDataFrame([("(unclosed",), ("c++",), ("",), ("[Ss]park",)], "p string")
    got = [r[0] for r in df.select(kw.is_valid_regex(F.col("p"))).collect()]
    assert got == [False, True, True, True]
