"""Reading corpus tables, and writing intermediate ones to the shared folder."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import run_dir


ID_SLOTS = 1 << 22  # size of the table that keeps unlabelled texts out of a join

_shipped: set[str] = set()


def in_batches(df: DataFrame, function: Callable, ddl: str) -> DataFrame:
    """``df.mapInArrow(function, ddl)``, with this package sent to the executors first.

    Executors that have the package installed lose nothing; others get it as a
    small archive, once for each application.
    """
    context, package = df.sparkSession.sparkContext, Path(__file__).parent.parent
    if context.applicationId not in _shipped and package.is_dir():
        archive = Path(tempfile.mkdtemp(prefix="postpulse-code-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as file:
            for source in package.rglob("*.py"):
                file.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, ddl)


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared working folder, and read back.

    This computes ``df`` once for several readers, cuts its lineage, and lets
    later stages restart from the files when an executor is lost.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(modulus: int):
    """Column: CRC-32 of the decimal ``doc_id`` modulo ``modulus``, used to split rows into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def raw_texts(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a text column; null counts as empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def rows_of(schema: pa.Schema, columns: list) -> Iterator[pa.RecordBatch]:
    """One batch from Python lists or arrays, unless there are no rows."""
    if len(columns[0]):
        yield pa.RecordBatch.from_arrays(
            [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
             for c, f in zip(columns, schema, strict=True)], schema=schema)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the label columns of the documents that ``labels`` covers.

    A fixed-size table of labelled ids keeps most other texts out of the
    shuffle. Of several labels for one id any one counts.
    """
    doc_id = F.col("doc_id").cast("long")
    slot = F.pmod(F.xxhash64(doc_id), F.lit(ID_SLOTS))
    known = labels.withColumn("doc_id", doc_id).dropDuplicates(["doc_id"])
    used = np.zeros(ID_SLOTS, bool)
    used[known.select(slot.alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    table = docs.sparkSession.sparkContext.broadcast(np.packbits(used))

    def known_only(batches):
        for b in batches:
            at = b.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays(b.columns[:2], names=["doc_id", "text"]).filter(
                pa.array((table.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)))

    texts = docs.select(doc_id.alias("doc_id"), "text", slot.alias("slot")).transform(
        in_batches, known_only, "doc_id long, text string")
    return texts.join(known, "doc_id")
