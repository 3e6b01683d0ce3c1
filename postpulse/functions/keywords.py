"""Keyword matching on titles.

Keywords are case-sensitive, unanchored Java regular expressions. Each is
wrapped in parentheses and the results are joined as alternatives, unescaped,
so ``spark`` matches ``pyspark`` but not ``Spark``. An empty list or an empty
keyword matches every non-null title; a null title never matches.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_KEYWORDS = ("spark", "kafka")


def keyword_pattern(keywords: Sequence[str]) -> str:
    """The alternation ``(k1)|(k2)|...``; ``()`` for an empty list."""
    if not keywords:
        return "()"
    return "|".join(f"({k})" for k in keywords)


def pattern_column(keywords: Column) -> Column:
    """The same pattern built per row from an ``array<string>`` column."""
    return F.when(F.size(keywords) == 0, F.lit("()")).otherwise(
        F.array_join(F.transform(keywords, lambda k: F.concat(F.lit("("), k, F.lit(")"))), "|"))


def is_valid_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression.

    Runs in the executors' JVM: ``try_reflect`` returns null when
    ``Pattern.compile`` throws.
    """
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                           F.lit("compile"), pattern).isNotNull()


def title_matches(title: Column, keywords: Sequence[str]) -> Column:
    return title.rlike(keyword_pattern(keywords))


def filter_keywords(posts: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                    title_col: str = "title") -> DataFrame:
    """Keep rows whose title matches any keyword. An invalid pattern fails the job."""
    return posts.where(F.col(title_col).rlike(keyword_pattern(list(keywords))))


def check_keywords(spark: SparkSession, keywords: Iterable[str]) -> None:
    """Raise ``ValueError`` up front when the combined pattern is not a valid regex."""
    pattern = keyword_pattern(list(keywords))
    ok = (spark.range(1).select(is_valid_regex(F.lit(pattern)).alias("ok")).first()["ok"])
    if not ok:
        raise ValueError(f"invalid keyword pattern: {pattern!r}")


def distinct_keywords(keywords: Iterable[str]) -> list[str]:
    """Keywords in first-seen order, each once."""
    seen: dict[str, None] = {}
    for k in keywords:
        seen.setdefault(k, None)
    return list(seen)
