"""Lexicon-and-rules sentiment scoring of short texts.

The scorer follows the rule-based method of Hutto and Gilbert (VADER, ICWSM
2014) with a lexicon supplied as a table:

1. Split the text on white space, strip ASCII punctuation from both ends of
   each token and drop tokens shorter than two characters.
2. A token whose lower-cased form is a lexicon ``word`` has that valence;
   other tokens score 0 and skip rules 3-5.
3. An all-capitals valued token gains ``CAPS_BOOST`` away from zero when some
   other token is not all capitals.
4. A booster 1, 2 or 3 tokens earlier adds ``BOOSTER_STEP`` times 1, 0.95 or
   0.9 away from zero; a dampener subtracts the same.
5. Each negator (a lexicon ``negator`` or a token ending in ``n't``) among the
   three earlier tokens multiplies the valence by ``NEGATION_FACTOR``.
6. Valences before the first ``but`` are halved, those after it are scaled
   by 1.5.
7. The sum ``s`` moves away from zero by 0.292 per ``!`` (at most four), and
   by 0.18 per ``?`` for two or three of them, or 0.96 for more.
8. ``compound = round(s / sqrt(s * s + 15), 4)``; the label is ``good`` above
   0.08, ``bad`` below 0.03 and ``neutral`` in between.

The whole scorer is a single Spark SQL expression: tokens are computed once
and bound with a one-element ``transform``, the lexicon becomes two literal
maps, and each rule is an array ``transform``. It is row-local, so scoring
never shuffles and works the same in batch jobs, in streams (ahead of a
stateful aggregation) and inside the SQL function ``sentiment(text)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rule constants of the published method.
CAPS_BOOST = 0.733
BOOSTER_STEP = 0.293
NEGATION_FACTOR = -0.74
BUT_BEFORE = 0.5
BUT_AFTER = 1.5
EXCLAMATION_STEP = 0.292
EXCLAMATION_MAX = 4
QUESTION_STEP = 0.18
QUESTION_MAX = 0.96
NORMALIZATION_ALPHA = 15

# Label thresholds on the compound score.
GOOD_ABOVE = 0.08
BAD_BELOW = 0.03

LABELS = ("good", "neutral", "bad")

# A lexicon beyond this many entries is not inlined into the expression.
MAX_INLINE_LEXICON = 20000
# Target size of each small lookup map.
ENTRIES_PER_BUCKET = 6


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(value: float) -> str:
    return repr(float(value)) + "D"


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Word valences and modifier kinds, keyed by lower-case word.

    A lexicon within the inline bound is held as dictionaries and compiled
    into the scoring expression. A larger one is kept as a DataFrame
    ``table`` of entries ``(w, k, v)``, one row per lower-case word, and
    batch jobs join titles' tokens to it instead.
    """

    valences: dict[str, float]
    kinds: dict[str, str]
    words: frozenset[str] = frozenset()
    table: DataFrame | None = None

    @classmethod
    def from_table(cls, lexicon: DataFrame, max_entries: int = MAX_INLINE_LEXICON) -> "Lexicon":
        """Load a ``word, valence, kind`` table of bounded size.

        The lexicon is a fixed-size lookup table; its size is checked before
        it is brought to the driver, the same bound a broadcast join needs.
        """
        rows = lexicon.select("word", "valence", "kind").limit(max_entries + 1).collect()
        if len(rows) > max_entries:
            return cls({}, {}, frozenset(), table=entry_table(lexicon))
        valences: dict[str, float] = {}
        kinds: dict[str, str] = {}
        words: set[str] = set()
        for word, valence, kind in rows:
            if word is None:
                continue
            key = word.lower()
            words.add(key)
            if kind == "word":
                if valence is not None:
                    valences[key] = float(valence)
            elif kind in ("booster", "dampener", "negator"):
                kinds[key] = kind
        return cls(valences, kinds, frozenset(words))

    @classmethod
    def from_dict(cls, valences: dict[str, float], boosters=(), dampeners=(), negators=()) -> "Lexicon":
        kinds = {w.lower(): "booster" for w in boosters}
        kinds.update({w.lower(): "dampener" for w in dampeners})
        kinds.update({w.lower(): "negator" for w in negators})
        vals = {k.lower(): float(v) for k, v in valences.items()}
        return cls(vals, kinds, frozenset(vals) | frozenset(kinds))

    def _entries(self) -> dict[str, tuple[str, float | None]]:
        entries: dict[str, tuple[str, float | None]] = {w: ("w", v) for w, v in self.valences.items()}
        codes = {"booster": "b", "dampener": "d", "negator": "n"}
        for w, kind in self.kinds.items():
            entries.setdefault(w, (codes[kind], None))
        return entries

    def lookup_sql(self, word: str) -> str:
        """SQL for the lexicon entry ``struct<k: string, v: double>`` of a lower-case word.

        ``k`` is ``w`` for a valued word, or ``b``, ``d``, ``n`` for a booster,
        dampener or negator; null when the word is unknown.
        """
        entries = self._entries()
        values = {w: (f"named_struct('k', '{k}', 'v', "
                      f"{_sql_double(v) if v is not None else 'CAST(NULL AS DOUBLE)'})")
                  for w, (k, v) in entries.items()}
        null = "named_struct('k', CAST(NULL AS STRING), 'v', CAST(NULL AS DOUBLE))"
        return _bucketed_lookup_sql(values, word, null, "STRUCT<k: STRING, v: DOUBLE>")

    def known_sql(self, word: str) -> str:
        """SQL that is true when a lower-case word is in the lexicon (any kind)."""
        if not self.words:
            return "false"
        lookup = _bucketed_lookup_sql({w: "true" for w in self.words}, word, "CAST(NULL AS BOOLEAN)", "BOOLEAN")
        return f"coalesce({lookup}, false)"


def _bucketed_lookup_sql(values: dict[str, str], word: str, null_value: str, value_type: str) -> str:
    """Look ``word`` up in literal maps of at most a few entries each.

    A literal map is searched linearly, so the words are split into small
    maps by a bucket key (first code point and length) that selects one map
    by array index; ``values`` maps each word to a SQL literal.
    """
    # Tokens have at least two characters, so an empty word can never match.
    values = {w: v for w, v in values.items() if w}
    if not values:
        return f"CAST(NULL AS {value_type})"
    buckets = max(1, len(values) // ENTRIES_PER_BUCKET)
    groups: list[list[str]] = [[] for _ in range(buckets)]
    for w in sorted(values):
        groups[(ord(w[0]) * 31 + len(w)) % buckets].append(w)
    maps = []
    for words in groups:
        if not words:
            maps.append(f"map_from_arrays(array(''), array({null_value}))")
            continue
        maps.append("map(" + ", ".join(f"{_sql_string(w)}, {values[w]}" for w in words) + ")")
    return (f"element_at(array({', '.join(maps)}), "
            f"pmod(ascii({word}) * 31 + char_length({word}), {buckets}) + 1)[{word}]")


def entry_table(lexicon: DataFrame) -> DataFrame:
    """Lexicon entries ``(w, k, v)`` with the codes of :meth:`Lexicon.lookup_sql`, one row per word.

    A valued word wins over a modifier of the same lower-case spelling.
    """
    kind = F.col("kind")
    code = (F.when((kind == "word") & F.col("valence").isNotNull(), F.lit("w"))
            .when(kind == "booster", F.lit("b")).when(kind == "dampener", F.lit("d"))
            .when(kind == "negator", F.lit("n")))
    entries = (lexicon.select(F.lower("word").alias("w"), code.alias("k"),
                              F.when(kind == "word", F.col("valence")).alias("v"))
               .where(F.col("w").isNotNull() & F.col("k").isNotNull()))
    return (entries.groupBy("w").agg(F.max_by(F.struct("k", "v"), F.col("k") == "w").alias("e"))
            .select("w", F.col("e.k").alias("k"), F.col("e.v").alias("v")))


def tokens_sql(text: str) -> str:
    """SQL for the token array of ``text`` (rule 1)."""
    return (f"filter(transform(split({text}, '\\\\s+'), "
            f"t -> regexp_replace(t, '^\\\\p{{Punct}}+|\\\\p{{Punct}}+$', '')), "
            f"t -> char_length(t) >= 2)")


def _lowered_tokens_sql(text: str) -> str:
    return f"transform({tokens_sql(text)}, t -> lower(t))"


def _is_upper(tok: str) -> str:
    return f"({tok} = upper({tok}) AND {tok} <> lower({tok}))"


def compound_sql(text: str, lexicon: Lexicon, entries_col: str | None = None) -> str:
    """SQL expression for the compound score of the string expression ``text``.

    Three nested one-element ``transform`` calls bind, per row: the tokens;
    their lower-cased forms and all-capitals flags; and their lexicon
    entries, the capital difference and the position of the first ``but``.
    One indexed ``transform`` then applies rules 3-6 to every token and an
    ``aggregate`` sums the result. With ``entries_col`` the lexicon entries
    of the tokens come from that array column (aligned with the tokens)
    instead of the inline lookup.
    """

    def step(j: str) -> str:
        return (f"CASE get(r.lk, {j}).k WHEN 'b' THEN {_sql_double(BOOSTER_STEP)} "
                f"WHEN 'd' THEN {_sql_double(-BOOSTER_STEP)} ELSE 0D END")

    def away(v: str, j: str, scale: float) -> str:
        return f"({v} + {step(j)} * IF({v} < 0D, -1D, 1D) * {_sql_double(scale)})"

    def negates(j: str) -> str:
        return f"IF(get(r.lk, {j}).k = 'n' OR endswith(get(r.lw, {j}), 'n\\'t'), 1, 0)"

    # Rule 3 applied to the lexicon valence of token i.
    v1 = (f"CASE WHEN r.cd AND r.up[i] THEN IF(e.v > 0D, e.v + {_sql_double(CAPS_BOOST)}, "
          f"e.v - {_sql_double(CAPS_BOOST)}) ELSE e.v END")
    # Rule 4, nearest booster first; each step moves away from zero of the value so far.
    v4 = away(away(away("v", "i - 1", 1.0), "i - 2", 0.95), "i - 3", 0.9)
    per_token = (
        f"transform(r.lk, (e, i) -> CASE WHEN e.k = 'w' AND e.v IS NOT NULL THEN "
        f"transform(array({v1}), v -> {v4} "
        f"* power({_sql_double(NEGATION_FACTOR)}, {negates('i - 1')} + {negates('i - 2')} + {negates('i - 3')}) "
        f"* CASE WHEN r.bi < 0 OR i = r.bi THEN 1D WHEN i < r.bi THEN {_sql_double(BUT_BEFORE)} "
        f"ELSE {_sql_double(BUT_AFTER)} END)[0] ELSE 0D END)")
    total = f"aggregate({per_token}, 0D, (acc, x) -> acc + x)"

    excl = f"least(r.ex, {EXCLAMATION_MAX})"
    ques = "r.qu"
    amp = (f"({excl} * {_sql_double(EXCLAMATION_STEP)} + CASE WHEN {ques} > 3 "
           f"THEN {_sql_double(QUESTION_MAX)} WHEN {ques} > 1 THEN {ques} * {_sql_double(QUESTION_STEP)} "
           f"ELSE 0D END)")
    compound = (f"transform(array({total}), s -> round(transform(array(CASE WHEN s > 0D THEN s + {amp} "
                f"WHEN s < 0D THEN s - {amp} ELSE s END), u -> u / sqrt(u * u + "
                f"{NORMALIZATION_ALPHA}D))[0], 4))[0]")

    if entries_col:
        lookup = f"coalesce({entries_col}, array())"
    else:
        if lexicon.table is not None:
            raise ValueError("this lexicon is too large to inline; score with with_sentiment in a batch job")
        lookup = f"transform(y.lw, w -> {lexicon.lookup_sql('w')})"
    tokens = f"named_struct('txt', {text}, 'tk', {tokens_sql(text)})"
    cased = (f"transform(array({tokens}), x -> named_struct('txt', x.txt, "
             f"'lw', transform(x.tk, t -> lower(t)), "
             f"'up', transform(x.tk, t -> {_is_upper('t')})))[0]")
    looked = (f"transform(array({cased}), y -> named_struct("
              f"'ex', char_length(y.txt) - char_length(replace(y.txt, '!', '')), "
              f"'qu', char_length(y.txt) - char_length(replace(y.txt, '?', '')), "
              f"'lw', y.lw, 'up', y.up, "
              f"'lk', {lookup}, "
              f"'cd', exists(y.up, b -> b) AND exists(y.up, b -> NOT b), "
              f"'bi', array_position(y.lw, 'but') - 1))[0]")
    return (f"CASE WHEN {text} IS NULL THEN CAST(NULL AS DOUBLE) ELSE "
            f"transform(array({looked}), r -> {compound})[0] END")


def label_sql(compound: str) -> str:
    """SQL mapping a compound score to ``good``, ``neutral``, ``bad`` or null."""
    return (f"transform(array({compound}), c -> CASE WHEN c IS NULL THEN CAST(NULL AS STRING) "
            f"WHEN c > {_sql_double(GOOD_ABOVE)} THEN 'good' "
            f"WHEN c < {_sql_double(BAD_BELOW)} THEN 'bad' ELSE 'neutral' END)[0]")


def compound_score(text: Column | str, lexicon: Lexicon) -> Column:
    """Column of compound scores in [-1, 1] for a text column (null for null)."""
    name = text if isinstance(text, str) else None
    if name is None:
        raise TypeError("pass the text column by name")
    return F.expr(compound_sql(f"`{name}`", lexicon))


def label_from_compound(compound: Column) -> Column:
    return (F.when(compound.isNull(), F.lit(None).cast("string"))
            .when(compound > GOOD_ABOVE, F.lit("good"))
            .when(compound < BAD_BELOW, F.lit("bad"))
            .otherwise(F.lit("neutral")))


def with_sentiment(df: DataFrame, lexicon: Lexicon, text_col: str = "title",
                   compound_col: str | None = None, label_col: str = "sentiment") -> DataFrame:
    """Add the label (and optionally the compound score) of ``text_col``.

    The compound score is computed once in its own projection and the label
    derives from it, so each text is scored once.
    """
    tmp = compound_col or "__compound"
    if lexicon.table is not None and df.isStreaming:
        from postpulse.functions.lexicon_index import entries_function
        looked = df.withColumn("__lk", entries_function(lexicon.table)(F.expr(_lowered_tokens_sql(f"`{text_col}`"))))
        out = looked.withColumn(tmp, F.expr(compound_sql(f"`{text_col}`", lexicon, entries_col="__lk"))).drop("__lk")
    elif lexicon.table is not None:
        out = _joined_compound(df, lexicon, text_col, tmp)
    else:
        out = df.withColumn(tmp, compound_score(text_col, lexicon))
    out = out.withColumn(label_col, label_from_compound(F.col(tmp)))
    return out if compound_col else out.drop(tmp)


def _joined_compound(df: DataFrame, lexicon: Lexicon, text_col: str, out_col: str) -> DataFrame:
    """Score with a lexicon too large to inline: tokens are joined to its entries.

    Rows get a stable id (checkpointed once), tokens are exploded with their
    positions and left-joined to the entry table, and each row's entries are
    regrouped in token order; the same rule expression then runs on them.
    Adaptive execution splits a skewed token key in the join.
    """
    from postpulse.session import work_dir
    work_dir(df.sparkSession)
    base = df.withColumn("__row", F.monotonically_increasing_id()).checkpoint(eager=True)
    lowered = F.expr(_lowered_tokens_sql(f"`{text_col}`"))
    toks = base.select("__row", F.posexplode(lowered).alias("__pos", "__w"))
    looked = toks.join(lexicon.table, toks["__w"] == lexicon.table["w"], "left")
    per_row = (looked.groupBy("__row")
               .agg(F.sort_array(F.collect_list(F.struct("__pos", F.struct("k", "v").alias("e")))).alias("__l"))
               .select("__row", F.transform("__l", lambda x: x["e"]).alias("__lk")))
    joined = base.join(per_row, "__row", "left")
    scored = joined.withColumn(out_col, F.expr(compound_sql(f"`{text_col}`", lexicon, entries_col="__lk")))
    return scored.drop("__row", "__lk")


def register_sentiment_function(spark: SparkSession, lexicon: Lexicon,
                                name: str = "sentiment") -> str:
    """Register ``name(text STRING) RETURNS STRING`` as a temporary SQL function.

    The body is the same JVM expression the DataFrame path uses; only a
    lexicon too large to inline is looked up in Python, a batch of texts at once.
    """
    if lexicon.table is None:
        body = label_sql(f"({compound_sql('text', lexicon)})")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
                  f"RETURNS STRING RETURN {body}")
        return name
    from postpulse.functions.lexicon_index import entries_function
    spark.udf.register(f"{name}_entries", entries_function(lexicon.table))
    body = label_sql(f"({compound_sql('text', lexicon, entries_col='entries')})")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}_of_entries(text STRING, entries ARRAY<STRUCT<k: STRING, v: DOUBLE>>) "
              f"RETURNS STRING RETURN {body}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) "
              f"RETURNS STRING RETURN {name}_of_entries(text, {name}_entries({_lowered_tokens_sql('text')}))")
    return name
