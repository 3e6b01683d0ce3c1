"""Payload parsing, serialization and title helpers on small hand-made messages."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse import schemas
from postpulse.functions.payload import extract_title, parse_posts, serialize_posts, title_preview
from postpulse.operators.messages import rejection_reason

INSTANT = dt.datetime(2024, 4, 13, 9, 20)


def envelopes(spark, payloads):
    rows = [(None, p.encode("utf-8") if p is not None else None, "t", 0, i, INSTANT)
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def parsed(spark, payloads):
    return {r["offset"]: r for r in parse_posts(envelopes(spark, payloads)).collect()}


# Every payload below is made up for the test, including the malformed ones.


def test_created_utc_forms_give_the_same_instant(spark):
    got = parsed(spark, ['{"created_utc": 1713000000}', '{"created_utc": 1713000000.0}',
                         '{"created_utc": "2024-04-13T09:20:00.000Z"}', '{"created_utc": "1713000000"}',
                         '{"created_utc": "yesterday"}'])
    assert [got[i]["created_utc"] for i in range(3)] == [INSTANT] * 3
    assert got[3]["created_utc"] is None and got[4]["created_utc"] is None


def test_bad_integer_nulls_only_that_field(spark):
    got = parsed(spark, ['{"ups": "7", "title": "a"}', '{"ups": 3000000000, "downs": 2}',
                         '{"ups": 1.5, "downs": 3}'])
    assert got[0]["ups"] is None and got[0]["title"] == "a"
    assert got[1]["ups"] is None and got[1]["downs"] == 2
    assert got[2]["ups"] is None and got[2]["downs"] == 3


def test_not_an_object_gives_nulls_and_topic_as_subreddit(spark):
    got = parsed(spark, ["oops", "", "[1, 2]", "42", '{"title": "x", "subreddit": "own"}', None])
    for i in (0, 1, 2, 3, 5):
        assert got[i]["title"] is None and got[i]["subreddit"] == "t"
    assert got[4]["subreddit"] == "own"


def test_keys_match_in_exact_case(spark):
    got = parsed(spark, ['{"Title": "x", "title": "y"}', '{"TITLE": "x"}'])
    assert got[0]["title"] == "y" and got[1]["title"] is None


def test_extract_title(spark):
    df = envelopes(spark, ['{"title": " a\\tb "}', '{"title": null}', '{"x": 1}', "oops", "[1]",
                           '{"title": "caf\\u00e9"}'])
    got = [r[0] for r in df.orderBy("offset").select(extract_title(F.col("value"))).collect()]
    assert got == [" a\tb ", " ", " ", " ", " ", "café"]


def test_rejection_reasons(spark):
    df = envelopes(spark, ["oops", '{"title": "a"}',
                           '{"id": "1", "title": "a", "num_comments": 1, "ups": 1, "downs": 1}',
                           '{"id": "1", "title": "a", "selftext": null, "num_comments": 1, "ups": 1, "downs": 1}',
                           '{"ID": "1"}', None])
    got = [r[0] for r in df.orderBy("offset").select(rejection_reason(F.col("value"))).collect()]
    assert got == ["not_object", "missing_id", "missing_selftext", None, "missing_id", "not_object"]


def test_serialize_round_trip(spark):
    post = ("t é \U0001F600", None, "u", 5, "Deleted", "p1", INSTANT, "/r/x/p1", 7, 2, None, "x")
    df = spark.createDataFrame([post], schemas.CANONICAL_POST)
    encoded = df.select(serialize_posts(df).alias("v"))
    text = encoded.first()["v"]
    assert '"selftext":null' in text and '"num_comments":null' in text
    back = parse_posts(encoded.select(F.lit(None).cast("binary").alias("key"),
                                      F.col("v").cast("binary").alias("value"), F.lit("x").alias("topic"),
                                      F.lit(0).alias("partition"), F.lit(0).cast("long").alias("offset"),
                                      F.lit(None).cast("timestamp").alias("timestamp")))
    assert tuple(back.select(*schemas.POST_FIELDS).first()) == post


@pytest.mark.parametrize("title,want", [("\U0001F600" * 60, "\U0001F600" * 50), ("short", "short"),
                                        (None, None), (" x" * 30, " x" * 25)])
def test_title_preview_counts_code_points(spark, title, want):
    df = spark.createDataFrame([(title,)], "title string")
    assert df.select(title_preview(F.col("title"))).first()[0] == want


def test_only_valid_json_counts(spark):
    # Made-up payloads, most of them malformed on purpose.
    keys = '"id": "a", "selftext": "s", "num_comments": 1, "ups": 1, "downs": 0'
    cases = {
        "{%s, \"title\": \"t\"}" % keys: ("t", "t", None),
        "{%s, \"title\": \"t\"} garbage" % keys: (None, " ", "not_object"),
        "{%s, \"title\": 't'}" % keys: (None, " ", "not_object"),
        "{%s, \"title\": \"a\nb\"}" % keys: (None, " ", "not_object"),
        "{%s, \"title\": \"t\"}, {}" % keys: (None, " ", "not_object"),
        "{%s, \"title\": \"t\", \"x\": 1, \"x\": 2}" % keys: ("t", "t", None),
        "[1]": (None, " ", "not_object"),
        "": (None, " ", "not_object"),
    }
    rows = [(text.encode(), "news", 0, i) for i, text in enumerate(cases)]
    messages = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp())
    parsed = {r["offset"]: r["title"] for r in parse_posts(messages).collect()}
    other = {r["offset"]: (r["t"], r["r"]) for r in messages.select(
        "offset", extract_title(F.col("value")).alias("t"), rejection_reason(F.col("value")).alias("r")).collect()}
    assert [(parsed[i], *other[i]) for i in range(len(cases))] == list(cases.values())


def test_text_fields_take_json_strings_only(spark):
    value = b'{"id": "a", "title": 5, "subreddit": 42}'
    messages = spark.createDataFrame([(value, "news", 0, 0)], "value binary, topic string, partition int, offset long").withColumn(
        "timestamp", F.current_timestamp())
    row = parse_posts(messages).first()
    assert (row["id"], row["title"], row["subreddit"]) == ("a", None, "news")
