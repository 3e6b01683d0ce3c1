"""Lexicon entries looked up in an index that each executor gets once.

It serves lexicons too large for the scoring expression where a join of tokens
can't: in streams and inside SQL functions.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A larger lexicon is not held by executors.
MAX_INDEXED_LEXICON = 2_000_000


def entries_function(lexicon: DataFrame, max_entries: int = MAX_INDEXED_LEXICON):
    """Function from an array of lower-case tokens to their entries in a table ``w, k, v``."""
    found = lexicon.limit(max_entries + 1).toArrow()
    if found.num_rows > max_entries:
        raise ValueError(f"a lexicon of more than {max_entries} words can only score batch data")
    words = {w: i for i, w in enumerate(found.column("w").to_pylist())}
    entries = pa.StructArray.from_arrays([found.column(c).combine_chunks().cast(t) for c, t in (("k", pa.string()), ("v", pa.float64()))], ["k", "v"])
    index = lexicon.sparkSession.sparkContext.broadcast((words, entries))

    @F.arrow_udf("array<struct<k: string, v: double>>")
    def look_up(tokens: pa.Array) -> pa.Array:
        known, entries = index.value
        at = pa.array([known.get(t) for t in tokens.flatten().to_pylist()], pa.int64())
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(tokens), 0).cast(pa.int32()))
        return pa.ListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int32()), ends]), entries.take(at))

    return look_up
