"""Shuffle small fixed-width records, about one per corpus word, as compressed blocks.

As Spark rows, these records would be several times the size of the text. Instead, each task packs
the records for one bucket into a single binary shuffle block, and Spark groups blocks by bucket.
With very many buckets a block would hold only one record, so each mapper writes to at most
``fan_out`` bucket ranges, and each subsequent shuffle narrows the ranges, as in a radix sort.

Intermediate buckets can also combine records with the same key. A key emitted by every mapper then
reaches its final bucket from at most ``fan_out`` intermediate buckets, whatever the mapper count.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

from epipanel.llm.arrays import find_run_offsets
from epipanel.operators.grouping import repartition_across_cores

SHUFFLE_BLOCK_SCHEMA = "bucket int, kind string, records int, payload binary"
FAN_OUT = 256

_RETAINED_PREFIX = "aside:"
_ARROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "kind": pa.string(),
        "records": pa.int32(),
        "payload": pa.binary(),
    }
)


class ShuffleInput:
    """The shuffle blocks of one bucket. A record kind is identified by its field names."""

    def __init__(self, blocks: pa.Table) -> None:
        self._parcels = blocks
        self.bucket: int = blocks["bucket"][0].as_py()

    def kinds(self) -> list[str]:
        """Return the distinct record kinds in this bucket."""
        return self._parcels["kind"].unique().to_pylist()

    def records(self, dtype: np.dtype, aside: bool = False) -> np.ndarray:
        """Return the records of one kind, or with ``aside`` those retained in this bucket."""
        return (
            self.raw(_get_record_kind(dtype, aside), dtype.itemsize)
            .reshape(-1)
            .view(dtype)
        )

    def raw(self, kind: str, width: int | None = None) -> np.ndarray:
        """Return each record's first ``width`` bytes (all by default), in deterministic order."""
        blocks = self._of(kind).to_pydict()
        decompress = zstandard.ZstdDecompressor().decompress
        parts = [
            np.frombuffer(decompress(payload), np.uint8).reshape(-1, count)[:width].T
            for payload, count in sorted(
                zip(blocks["payload"], blocks["records"], strict=True)
            )
        ]
        if not parts:
            return np.empty((0, 0), np.uint8)
        shape = sum(blocks["records"]), parts[0].shape[1]
        return np.concatenate(parts, out=np.empty(shape, np.uint8))

    def unopened(self, dtype: np.dtype, aside: bool = False) -> list[pa.RecordBatch]:
        """Return one kind's compressed blocks, to forward to the same bucket in the next stage."""
        return self.parcels_of(_get_record_kind(dtype, aside))

    def parcels_of(self, kind: str) -> list[pa.RecordBatch]:
        """Return compressed blocks like ``unopened``, selecting the record kind by name."""
        return self._of(kind).cast(_ARROW_SCHEMA).to_batches()

    def _of(self, kind: str) -> pa.Table:
        return self._parcels.filter(pc.equal(self._parcels["kind"], kind))


@dataclass(frozen=True)
class Combiner:
    """Partial aggregation of one record kind in intermediate shuffle stages.

    ``merge`` takes an intermediate bucket's input and returns the records to forward, routed by
    ``buckets_of``, and records of any kind to retain in that intermediate bucket.
    """

    layout: np.dtype
    merge: Callable[[ShuffleInput], tuple[np.ndarray, np.ndarray]]
    buckets_of: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Buckets:
    """Shuffle buckets, with ``count`` chosen so that each bucket fits in a task's memory."""

    count: int
    fan_out: int = FAN_OUT

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the bucket of each 64-bit hash."""
        return ((hashes >> 32) * self.count) >> 32

    def pack(self, records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
        """Pack a structured array into shuffle blocks, given each record's bucket."""
        return self._pack(
            _get_record_kind(records.dtype),
            _serialize_records(records, buckets),
            self._range_widths()[0],
        )

    def set_aside(
        self, records: np.ndarray, buckets: np.ndarray | int
    ) -> pa.RecordBatch:
        """Pack records as a separate retained kind, routed to their buckets in a single shuffle."""
        return self._pack(
            _get_record_kind(records.dtype, aside=True),
            _serialize_records(records, buckets),
            1,
        )

    def deliver(
        self,
        blocks: DataFrame,
        handler: Callable[[ShuffleInput], Iterable[pa.RecordBatch]],
        schema: str = SHUFFLE_BLOCK_SCHEMA,
        combiner: Combiner | None = None,
    ) -> DataFrame:
        """Shuffle the blocks and call ``handler`` per bucket; it must yield at least one batch."""
        for width in self._range_widths()[1:]:
            blocks = _apply_per_bucket(
                blocks, partial(self._relay, width, combiner), SHUFFLE_BLOCK_SCHEMA
            )
        return _apply_per_bucket(blocks, handler, schema)

    def retrace(
        self,
        blocks: DataFrame,
        handler: Callable[[ShuffleInput], Iterable[pa.RecordBatch]],
    ) -> DataFrame:
        """Apply ``handler`` per intermediate stage to pass results back to retained records."""
        for _ in self._range_widths()[1:]:
            blocks = _apply_per_bucket(blocks, handler, SHUFFLE_BLOCK_SCHEMA)
        return blocks

    def _range_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.count:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def _relay(
        self, width: int, combiner: Combiner | None, shuffle_input: ShuffleInput
    ) -> Iterator[pa.RecordBatch]:
        for kind in shuffle_input.kinds():
            if kind.startswith(_RETAINED_PREFIX):
                yield from shuffle_input.parcels_of(kind)
            elif combiner and kind == _get_record_kind(combiner.layout):
                forwarded, retained = combiner.merge(shuffle_input)
                yield self._pack(
                    kind,
                    _serialize_records(forwarded, combiner.buckets_of(forwarded)),
                    width,
                )
                yield self.set_aside(retained, shuffle_input.bucket)
            else:
                yield self._pack(kind, shuffle_input.raw(kind), width)

    def _pack(self, kind: str, rows: np.ndarray, width: int) -> pa.RecordBatch:
        """Pack rows suffixed with their bucket id; each block hashes to a bucket in its range."""
        range_ids = rows[:, -4:].view("<i4")[:, 0] // width
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        rows = rows.take(order, axis=0)
        range_ids = range_ids[order]
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = []
        for start, end in pairwise(find_run_offsets(range_ids).tolist()):
            # Transpose the bytes so that ids and small numbers form long, compressible runs.
            payload = compress(rows[start:end].T.copy())
            first_bucket = int(range_ids[start]) * width
            bucket = first_bucket + zlib.crc32(payload) % min(
                width, self.count - first_bucket
            )
            blocks.append(
                dict(zip(_ARROW_SCHEMA.names, (bucket, kind, end - start, payload)))
            )
        return pa.RecordBatch.from_pylist(blocks, _ARROW_SCHEMA)


def _get_record_kind(dtype: np.dtype, aside: bool = False) -> str:
    return (_RETAINED_PREFIX if aside else "") + ",".join(dtype.names)


def _serialize_records(records: np.ndarray, buckets: np.ndarray | int) -> np.ndarray:
    """Return the bytes of each record, followed by its 4-byte bucket id."""
    rows = np.empty((len(records), records.itemsize + 4), np.uint8)
    rows[:, :-4] = records.view(np.uint8).reshape(-1, records.itemsize)
    rows[:, -4:] = np.array(buckets, "<i4", ndmin=1).view(np.uint8).reshape(-1, 4)
    return rows


def _apply_per_bucket(
    blocks: DataFrame,
    handler: Callable[[ShuffleInput], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    def process_bucket(table):
        return pa.Table.from_batches(list(handler(ShuffleInput(table))))

    return (
        repartition_across_cores(blocks, "bucket")
        .groupBy("bucket")
        .applyInArrow(process_bucket, schema)
    )
