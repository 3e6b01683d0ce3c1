"""Title tokens as used by term counts and lexicon coverage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.sentiment import tokens_sql


def title_tokens(title_col: str = "title") -> Column:
    """Tokens of a title exactly as the sentiment scorer splits it (null title: no tokens)."""
    return F.coalesce(F.expr(tokens_sql(f"`{title_col}`")), F.array().cast("array<string>"))


def lower_tokens(title_col: str = "title") -> Column:
    return F.transform(title_tokens(title_col), lambda t: F.lower(t))
