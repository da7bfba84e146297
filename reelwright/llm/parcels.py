"""Shuffling records that are too small and too many to be rows, as compressed Arrow parcels."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelwright.llm.arrays import equal_runs, scramble
from reelwright.llm.batches import with_memory_released

PARCEL_SCHEMA = "bucket bigint, lane bigint, parcel binary"
PARCEL_FIELDS = pa.schema(
    {"bucket": pa.int64(), "lane": pa.int64(), "parcel": pa.binary()}
)

TableFunction = Callable[[pa.Table], pa.Table]


def pack(table: pa.Table) -> bytes:
    """A table as one compressed value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 2), use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write(table)
    return sink.getvalue().to_pybytes()


def unpack(parcels: pa.Array | pa.ChunkedArray) -> pa.Table:
    """The rows of one or more packed tables."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    readers = (
        pa.ipc.open_stream(parcel.as_buffer(), options=options) for parcel in parcels
    )
    return pa.concat_tables([reader.read_all() for reader in readers]).combine_chunks()


@dataclass(frozen=True)
class KeyShuffle:
    """Brings together the records that have the same uniformly spread ``key``.

    A sender fills at most ``fan_out`` parcels, so that they stay large enough to compress. To reach
    more buckets than that, records are regrouped in several ``hops``, as in a tree aggregation.
    Before every hop ``thin`` may mark surplus records of a key as ``settled``; these travel on to
    arbitrary buckets, which is why no key can crowd a bucket however frequent it is.
    """

    fan_out: int
    hops: int
    thin: TableFunction

    @classmethod
    def to_buckets(
        cls, buckets: int, max_fan_out: int, thin: TableFunction
    ) -> "KeyShuffle":
        """The shuffle with the fewest hops that has at least this many buckets."""
        hops = max(1, math.ceil(math.log(buckets, max_fan_out)))
        return cls(math.ceil(buckets ** (1 / hops)), hops, thin)

    def send(self, records: pa.Table, sender: int) -> pa.Table:
        """One sender's records as rows of :data:`PARCEL_SCHEMA`."""
        lane = int(scramble(np.array([sender]))[0]) % self.fan_out**self.hops
        return self._scatter(records, 0, lane, 0)

    def receive(
        self, parcels: DataFrame, handle: TableFunction, schema: str
    ) -> DataFrame:
        """Apply ``handle`` to the records of each bucket."""

        def open_and_handle(rows: pa.Table) -> pa.Table:
            return with_memory_released(handle(unpack(rows["parcel"])))

        for hop in range(1, self.hops):
            parcels = self._regroup(parcels, hop)
        return parcels.groupBy("bucket").applyInArrow(open_and_handle, schema)

    def _regroup(self, parcels: DataFrame, hop: int) -> DataFrame:
        def forward(rows: pa.Table) -> pa.Table:
            bucket = rows["bucket"][0].as_py()
            lane = rows["lane"][0].as_py()
            return self._scatter(unpack(rows["parcel"]), bucket, lane, hop)

        return parcels.groupBy("bucket", "lane").applyInArrow(forward, PARCEL_SCHEMA)

    def _scatter(self, records: pa.Table, bucket: int, lane: int, hop: int) -> pa.Table:
        """Parcel out records by the next digit of their keys; settled ones by their blocks too."""
        records, place = self.thin(records), self.fan_out**hop
        keys = records["key"].to_numpy().astype(np.uint64)
        settled = np.flatnonzero(records["settled"].to_numpy())
        keys[settled] += scramble(records["block"].to_numpy()[settled])
        digits = (keys // place % self.fan_out).astype(np.min_scalar_type(self.fan_out))
        order = np.argsort(digits, kind="stable")
        records, digits = records.take(order), digits[order].astype(np.int64)
        starts, sizes = equal_runs(digits)
        parcels = [
            pack(records.slice(start, size)) for start, size in zip(starts, sizes)
        ]
        lanes = np.full(len(starts), lane // self.fan_out)
        return pa.table(
            [bucket + digits[starts] * place, lanes, parcels], schema=PARCEL_FIELDS
        )
