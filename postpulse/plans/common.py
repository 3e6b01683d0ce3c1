"""Shared inputs of the jobs: current posts, the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.functions.sentiment import Lexicon
from postpulse.operators.posts import current_posts
from postpulse.sources.tables import read_table


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_archive")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current posts: the latest fetch of each post id, archive columns."""
    return current_posts(archive(spark, data_dir))


def lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, data_dir, "lexicon"))


# DuckDB rendering of the title scoring rules, for the reference SQL of the
# sentiment jobs. It reads a relation ``src(key, text)`` with a unique key and
# ends in ``labelled(key, compound, sentiment)``.
DUCKDB_SCORER_CTE = r"""tok AS (
  SELECT key, text, list_filter(list_transform(string_split_regex(text, '[ \t\n\v\f\r]+'),
      lambda w: regexp_replace(w, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')), lambda w: length(w) >= 2) AS tk
  FROM src WHERE text IS NOT NULL),
cased AS (
  SELECT key, text, list_transform(tk, lambda w: lower(w)) AS lw,
    list_transform(tk, lambda w: w = upper(w) AND w <> lower(w)) AS up FROM tok),
marked AS (
  SELECT *, coalesce(list_bool_or(up) AND NOT list_bool_and(up), false) AS cd,
    coalesce(list_position(lw, 'but'), 0) AS bi FROM cased),
lexw AS (SELECT lower(word) AS w, max(valence) AS v FROM lexicon
  WHERE kind = 'word' AND valence IS NOT NULL AND word IS NOT NULL GROUP BY 1),
lexk AS (SELECT lower(word) AS w, max(kind) AS k FROM lexicon
  WHERE kind IN ('booster', 'dampener', 'negator') AND word IS NOT NULL GROUP BY 1),
pos AS (SELECT key, lw, up, cd, bi, unnest(range(1, len(lw) + 1)) AS i FROM marked),
valued AS (
  SELECT p.*, x.v,
    CASE WHEN p.i > 1 THEN p.lw[p.i - 1] END AS w1,
    CASE WHEN p.i > 2 THEN p.lw[p.i - 2] END AS w2,
    CASE WHEN p.i > 3 THEN p.lw[p.i - 3] END AS w3
  FROM pos p JOIN lexw x ON x.w = p.lw[p.i]),
ruled AS (
  SELECT v.key, v.i, v.bi, v.w1, v.w2, v.w3, k1.k AS k1, k2.k AS k2, k3.k AS k3,
    CASE WHEN v.cd AND v.up[v.i] THEN (CASE WHEN v.v > 0 THEN v.v + 0.733 ELSE v.v - 0.733 END)
         ELSE v.v END AS v1
  FROM valued v LEFT JOIN lexk k1 ON k1.w = v.w1 LEFT JOIN lexk k2 ON k2.w = v.w2
  LEFT JOIN lexk k3 ON k3.w = v.w3),
stepped AS (
  SELECT *,
    v1 + (CASE k1 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END)
       * (CASE WHEN v1 < 0 THEN -1.0 ELSE 1.0 END) AS v2 FROM ruled),
stepped2 AS (
  SELECT *,
    v2 + (CASE k2 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END)
       * (CASE WHEN v2 < 0 THEN -1.0 ELSE 1.0 END) * 0.95 AS v3 FROM stepped),
stepped3 AS (
  SELECT *,
    v3 + (CASE k3 WHEN 'booster' THEN 0.293 WHEN 'dampener' THEN -0.293 ELSE 0.0 END)
       * (CASE WHEN v3 < 0 THEN -1.0 ELSE 1.0 END) * 0.9 AS v4 FROM stepped2),
negated AS (
  SELECT key, v4 * pow(-0.74,
      (CASE WHEN k1 = 'negator' OR ends_with(w1, 'n''t') THEN 1 ELSE 0 END)
    + (CASE WHEN k2 = 'negator' OR ends_with(w2, 'n''t') THEN 1 ELSE 0 END)
    + (CASE WHEN k3 = 'negator' OR ends_with(w3, 'n''t') THEN 1 ELSE 0 END))
    * (CASE WHEN bi = 0 OR i = bi THEN 1.0 WHEN i < bi THEN 0.5 ELSE 1.5 END) AS v FROM stepped3),
summed AS (SELECT key, sum(v) AS s FROM negated GROUP BY key),
emph AS (
  SELECT t.key, coalesce(m.s, 0.0) AS s,
    least(length(t.text) - length(replace(t.text, '!', '')), 4) * 0.292
    + CASE WHEN length(t.text) - length(replace(t.text, '?', '')) > 3 THEN 0.96
           WHEN length(t.text) - length(replace(t.text, '?', '')) > 1
           THEN (length(t.text) - length(replace(t.text, '?', ''))) * 0.18 ELSE 0.0 END AS amp
  FROM tok t LEFT JOIN summed m ON m.key = t.key),
scored AS (
  SELECT key, round(s2 / sqrt(s2 * s2 + 15), 4) AS compound
  FROM (SELECT key, CASE WHEN s > 0 THEN s + amp WHEN s < 0 THEN s - amp ELSE s END AS s2 FROM emph)),
labelled AS (
  SELECT src.key, scored.compound,
    CASE WHEN scored.compound IS NULL THEN NULL WHEN scored.compound > 0.08 THEN 'good'
         WHEN scored.compound < 0.03 THEN 'bad' ELSE 'neutral' END AS sentiment
  FROM src LEFT JOIN scored ON scored.key = src.key)"""

# Parsed message fields in DuckDB, from ``post_messages``: one row per message
# with a unique ``key``; integers outside 32 bits or given as text are null.
DUCKDB_MESSAGES_CTE = r"""msg AS (
  SELECT row_number() OVER () AS key, topic, partition, "offset", timestamp, decode(value) AS t
  FROM post_messages),
valid AS (SELECT *, CASE WHEN json_valid(t) THEN t END AS j FROM msg),
obj AS (SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM valid),
parsed AS (
  SELECT key, topic, partition, "offset", timestamp,
    json_extract_string(o, '$.title') AS title,
    coalesce(CASE WHEN json_type(o, '$.subreddit') = 'VARCHAR'
      THEN json_extract_string(o, '$.subreddit') END, topic) AS subreddit,
    CASE WHEN json_type(o, '$.ups') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(o, '$.ups') AS INTEGER) END AS ups,
    CASE WHEN json_type(o, '$.downs') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(o, '$.downs') AS INTEGER) END AS downs,
    CASE WHEN json_type(o, '$.num_comments') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(o, '$.num_comments') AS INTEGER) END AS num_comments
  FROM obj)"""


# Every canonical field of the parsed messages in DuckDB, as relation ``pp``;
# follows DUCKDB_MESSAGES_CTE in the same WITH clause.
DUCKDB_POSTS_CTE = r"""pp AS (
  SELECT p.key, p.topic, p.partition, p."offset", p.timestamp, p.title,
    json_extract_string(b.o, '$.selftext') AS selftext, json_extract_string(b.o, '$.url') AS url,
    CASE WHEN json_type(b.o, '$.score') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(b.o, '$.score') AS INTEGER) END AS score,
    json_extract_string(b.o, '$.authorName') AS authorName, json_extract_string(b.o, '$.id') AS id,
    CASE WHEN json_type(b.o, '$.created_utc') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN make_timestamp(CAST(round(CAST(json_extract_string(b.o, '$.created_utc') AS DOUBLE) * 1000000) AS BIGINT))
      WHEN json_type(b.o, '$.created_utc') = 'VARCHAR'
       AND regexp_matches(json_extract_string(b.o, '$.created_utc'),
         '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$')
      THEN CAST(TRY_CAST(json_extract_string(b.o, '$.created_utc') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS TIMESTAMP) END AS created_utc,
    json_extract_string(b.o, '$.permalink') AS permalink, p.ups, p.downs, p.num_comments, p.subreddit
  FROM parsed p JOIN obj b ON b.key = p.key)"""


def engagement_sql(keys: str, source: str) -> str:
    """DuckDB totals per ``keys`` and label over ``source`` joined to ``labelled``."""
    return (f"SELECT {keys}{', ' if keys else ''}l.sentiment, count(*) AS sentiment_count, "
            f"CAST(coalesce(sum(p.ups), 0) AS BIGINT) AS total_ups, "
            f"CAST(coalesce(sum(p.downs), 0) AS BIGINT) AS total_downs, "
            f"CAST(coalesce(sum(p.num_comments), 0) AS BIGINT) AS total_num_comments "
            f"FROM {source} p JOIN labelled l ON l.key = p.key WHERE l.sentiment IS NOT NULL "
            f"GROUP BY {keys}{', ' if keys else ''}l.sentiment")
