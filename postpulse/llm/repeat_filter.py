"""A Bloom filter of values that may occur more than once.

Each task turns its 64-bit hashes into slots of one large bit table and hands
on, per segment of the table, the slots it used once and the slots it used
again. A merge task walks one segment at a time and keeps the slots that two
values met in. The table has a fixed size, so it can be broadcast whatever the
size of the corpus; a fuller table lets more unique values through, which
costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postpulse.llm.tables import in_batches

SEGMENT = 1 << 16
FLUSH = 1 << 22
USED = pa.schema([("segment", pa.int32()), ("used", pa.binary()), ("again", pa.binary())])


def slots_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The two slots of each hash, shape (n, 2)."""
    mask = np.uint64((1 << bits) - 1)
    return np.stack([hashes & mask, (hashes >> np.uint64(bits)) & mask], axis=1).astype(np.int64)


def _segments(slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    slots.sort()
    first = np.r_[True, slots[1:] != slots[:-1]]
    used = slots[first]
    again = np.unique(slots[~first])
    segments, starts = np.unique(used // SEGMENT, return_index=True)
    stops = np.r_[starts[1:], len(used)]
    low = np.searchsorted(again, segments * SEGMENT)
    high = np.searchsorted(again, (segments + 1) * SEGMENT)
    used16, again16 = (used % SEGMENT).astype(np.uint16), (again % SEGMENT).astype(np.uint16)
    yield pa.RecordBatch.from_arrays([
        pa.array(segments, pa.int32()),
        pa.array([used16[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary()),
        pa.array([again16[a:b].tobytes() for a, b in zip(low, high)], pa.binary())], schema=USED)


def used_slots(hashes: Iterable[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Rows of the ``USED`` schema for all hashes of one task, in bounded memory."""
    held, size = [], 0
    for h in hashes:
        slots = slots_of(h, bits)
        # The two slots of one value must not count as a repeat when they coincide.
        slots[slots[:, 0] == slots[:, 1], 1] ^= 1
        held.append(slots.ravel())
        size += slots.size
        if size >= FLUSH:
            yield from _segments(np.concatenate(held))
            held, size = [], 0
    if size:
        yield from _segments(np.concatenate(held))


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("segment", pa.int32()), ("bits", pa.binary())])
    now, once, twice = None, np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
    for batch in batches:
        for segment, used, again in zip(*(c.to_pylist() for c in batch.columns)):
            if segment != now:
                if now is not None and twice.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([now], pa.int32()), pa.array([np.packbits(twice).tobytes()])], schema=schema)
                now = segment
                once[:], twice[:] = False, False
            used = np.frombuffer(used, np.uint16)
            twice[used[once[used]]] = True
            once[used] = True
            twice[np.frombuffer(again, np.uint16)] = True
    if now is not None and twice.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array([now], pa.int32()), pa.array([np.packbits(twice).tobytes()])], schema=schema)


def repeat_table(used: DataFrame, bits: int) -> np.ndarray:
    """Merge ``used_slots`` rows into the bit table, ``2 ** bits / 8`` bytes on the driver."""
    merged = (used.repartition("segment").sortWithinPartitions("segment")
              .transform(in_batches, _merge, "segment int, bits binary"))
    table = np.zeros((1 << bits) // 8, np.uint8)
    for segment, packed in merged.toLocalIterator():
        table[segment * SEGMENT // 8:(segment + 1) * SEGMENT // 8] = np.frombuffer(packed, np.uint8)
    return table


def may_repeat(table: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """False only for values that certainly occur once."""
    slots = slots_of(hashes, bits)
    slots[slots[:, 0] == slots[:, 1], 1] ^= 1
    hit = (table[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8)) & 1
    return hit.all(axis=1)
