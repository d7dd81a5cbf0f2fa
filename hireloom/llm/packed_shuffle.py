"""Group word-level records by key, packing many records into each row that Spark shuffles.

As its own Spark row, each small record would cost several times its size. Instead, a task combines its
records map-side, partitions them by 64-bit key and sends one compressed row to each group. To keep those
rows large, fan-out is capped at `MAX_FAN_OUT` groups. A larger corpus takes an extra shuffle step, in which
each group combines its input and repartitions it by the next digit of the key. Fan-in is thus about the
same as fan-out, and even the hottest key brings a group only the pre-combined records of those senders.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, octet_length, pmod

from hireloom.llm.arrays import (
    lengths_to_offsets,
    unpack_binary,
    splitmix64,
    release_memory,
    run_length_encode,
    split_text_batches,
    pack_binary,
)
from hireloom.llm.corpus import group_round_robin
from hireloom.runtime import ship_package

MAX_FAN_OUT = 1024
_PACKED_SCHEMA = "group int, sender bigint, buffers array<binary>"

Step = Callable[[pa.Table], pa.Table]


class PackedShuffle:
    """Shuffle records derived from `texts`. Their `schema` must have only numeric and string columns, without nulls.

    `combine` partially aggregates a table of records and returns them with their unsigned 64-bit keys.
    There is one group per `group_bytes` of text, counting `row_bytes` of overhead for each text. A task's
    output does not depend on its input row order, so a retried task stays consistent with completed
    ones. If the caller sends its records in several equal `passes`, the number of groups is divided by
    that factor, so the group size stays the same.
    """

    def __init__(
        self,
        texts: DataFrame,
        schema: pa.Schema,
        combine: Callable[[pa.Table], tuple[pa.Table, np.ndarray]],
        group_bytes: int,
        row_bytes: int = 0,
        passes: int = 1,
    ):
        ship_package(texts.sparkSession)
        total_bytes = texts.agg(F.sum(octet_length("text") + row_bytes)).first()[0] or 0
        min_groups = max(
            math.ceil(total_bytes / passes / group_bytes),
            texts.sparkSession.sparkContext.defaultParallelism,
            2,
        )
        self._schema = schema
        self._combine = combine
        self._group_bytes = group_bytes
        self._steps = math.ceil(math.log(min_groups, MAX_FAN_OUT))
        self._fan_out = math.ceil(min_groups ** (1 / self._steps))
        self.groups = self._fan_out**self._steps

    def send(
        self, texts: DataFrame, extract_records: Callable[[pa.RecordBatch], pa.Table]
    ) -> DataFrame:
        """Extract records from `texts`, which must be unique by `doc_id`, and return them as packed rows."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches, self._group_bytes):
                [sender] = (
                    splitmix64(chunk["doc_id"][:1].to_numpy().view(np.uint64)) >> 1
                ).tolist()
                yield from self._packed(extract_records(chunk), sender, 0).to_batches()

        return texts.sortWithinPartitions("doc_id").mapInArrow(
            pack_batches, _PACKED_SCHEMA
        )

    def send_on(self, packed_df: DataFrame, finalize: Step) -> DataFrame:
        """Like `gather`, but `finalize` returns records, which are repacked by their new keys."""
        return self._in_groups(
            packed_df,
            lambda records, group: self._packed(finalize(records), group, 0),
            _PACKED_SCHEMA,
        )

    def gather(self, packed_df: DataFrame, finalize: Step, schema: str) -> DataFrame:
        """Shuffle `packed_df` and apply `finalize` to each group. Records with the same key land in the same group."""
        return self._in_groups(packed_df, lambda records, _: finalize(records), schema)

    def round_trip(
        self,
        texts: DataFrame,
        build_requests: Step,
        answer: Step,
        finalize: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Run a request-response exchange and apply `finalize` to each batch of `texts` and its responses.

        Each batch has an `address` below `groups` and sends the records from `build_requests`. Each group
        calls `answer` to turn its requests into responses keyed by address. The texts are shuffled once.
        """
        address = pmod(F.hash("doc_id"), lit(self.groups))
        group = lit(0)
        for step in range(self._steps):
            group = (
                group * self._fan_out
                + floor(address / self._fan_out**step) % self._fan_out
            )
        batches = group_round_robin(
            texts.withColumns({"address": address, "group": group.cast("int")}), "group"
        )
        requests = batches.applyInArrow(
            lambda batch: self._packed(
                build_requests(batch), batch["group"][0].as_py(), 0
            ),
            _PACKED_SCHEMA,
        )
        responses = group_round_robin(
            self._relayed(self.send_on(requests, answer)), "group"
        )

        def process_batch(batch: pa.Table, packed: pa.Table) -> pa.Table:
            result = finalize(
                batch,
                self._unpacked(packed) if len(packed) else self._schema.empty_table(),
            )
            release_memory()
            return result

        return batches.cogroup(responses).applyInArrow(process_batch, schema)

    def _in_groups(
        self,
        packed_df: DataFrame,
        finalize: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        return self._shuffled(self._relayed(packed_df), finalize, schema)

    def _relayed(self, packed_df: DataFrame) -> DataFrame:
        for step in range(1, self._steps):
            packed_df = self._shuffled(
                packed_df, partial(self._packed, step=step), _PACKED_SCHEMA
            )
        return packed_df

    def _shuffled(
        self,
        packed_df: DataFrame,
        func: Callable[[pa.Table, int], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_group(packed: pa.Table) -> pa.Table:
            result = func(
                self._unpacked(packed.sort_by("sender")), packed["group"][0].as_py()
            )
            release_memory()
            return result

        return group_round_robin(packed_df, "group").applyInArrow(process_group, schema)

    def _packed(self, records: pa.Table, sender: int, step: int) -> pa.Table:
        """Combine `records` and compress them into one row per destination group.

        Each step shifts one digit of the key into the group number and one digit of the sender out.
        """
        records, keys = self._combine(records)
        digits = (keys // self._fan_out**step % self._fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        unique_digits, counts = run_length_encode(digits[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        buffers = [
            [compress(values[start:end]) for start, end in pairwise(bounds.tolist())]
            for name in self._schema.names
            for values, bounds in _column_buffers(
                records[name].take(order), lengths_to_offsets(counts)
            )
        ]
        return pa.table(
            {
                "group": unique_digits.astype(np.int32)
                + sender * self._fan_out % self.groups,
                "sender": np.full(len(unique_digits), sender),
                "buffers": pa.array(zip(*buffers), pa.list_(pa.binary())),
            }
        )

    def _unpacked(self, packed: pa.Table) -> pa.Table:
        decompress = zstandard.ZstdDecompressor().decompress
        buffers = (
            b"".join(map(decompress, frames))
            for frames in zip(*packed["buffers"].to_pylist())
        )
        return pa.table(
            [_column(data_type, buffers) for data_type in self._schema.types],
            schema=self._schema,
        )


def _column_buffers(
    column: pa.ChunkedArray, row_offsets: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the buffers of a column, each paired with the positions in it that correspond to `row_offsets`."""
    if not pa.types.is_string(column.type):
        return [(column.to_numpy(), row_offsets)]
    data, offsets = unpack_binary(column, np.uint8)
    return [
        (np.diff(offsets).astype(np.int32), row_offsets),
        (data, offsets[row_offsets]),
    ]


def _column(kind: pa.DataType, buffers: Iterator[bytes]) -> pa.Array:
    if not pa.types.is_string(kind):
        return pa.array(np.frombuffer(next(buffers), kind.to_pandas_dtype()))
    offsets = lengths_to_offsets(np.frombuffer(next(buffers), np.int32))
    return pack_binary(np.frombuffer(next(buffers), np.uint8), offsets).view(kind)
