"""Shuffle messages: Spark rows that carry compressed NumPy columns between the blocks of a job.

Jobs with one record per token would spend nearly all their time and disk space on row overhead. As with the factor
blocks in MLlib's ALS, records are instead batched by destination before the shuffle and processed as arrays.
Each sender pre-aggregates to one record per key, so a hot key costs its receiver only one record per sender.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StructType

from tillbook.llm.staging import materialize
from tillbook.llm.texts import slices
from tillbook.llm.vectors import hash_to_bucket, find_runs
from tillbook.llm.worker_memory import release_memory

# Approximate maximum number of messages that one sender splits its records into.
FAN_OUT = 2048

_SCHEMA = (
    StructType()
    .add("kind", "string")
    .add("to", "long")
    .add("weight", "long")
    .add("columns", ArrayType(BinaryType()))
    .add("route", ArrayType(BinaryType()))
    .add("sender", "long")
)
_ARROW_SCHEMA = to_arrow_schema(_SCHEMA)
_BLOCKS_PER_PARTITION = 1 << 24


class ShuffleMessage(NamedTuple):
    """A batch of compressed columns. `weight` is a counter that the job can sum without decompressing them.

    If a message combines several senders or destinations, `route` holds the sender and destination of each record.
    """

    kind: str
    to: int
    weight: int
    columns: list[bytes]
    route: list[bytes] | None = None


class AddressedRecords(NamedTuple):
    """A batch of records with one destination address per record."""

    kind: str
    to: np.ndarray
    weight: int
    columns: list[np.ndarray]


MessageStream = Iterable[ShuffleMessage | AddressedRecords]


def _as_bytes(column, dtype: np.dtype) -> np.ndarray:
    """Return the column as a 2D byte array with one row per record."""
    values = np.ascontiguousarray(column, dtype)
    return values.view(np.uint8).reshape(
        len(values), values.itemsize * math.prod(values.shape[1:])
    )


def _compress_columns(
    columns: Iterable[np.ndarray], compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    # Byte shuffle: group bytes of equal significance so that small values compress well at any dtype width.
    return [
        column.shape[1].to_bytes(4) + compressor.compress(column.T.tobytes())
        for column in columns
    ]


def _decompress_columns(
    payloads: list[list[bytes]],
) -> tuple[list[int], list[np.ndarray]]:
    """Return the length of each payload's first column, and the concatenated columns as 2D byte arrays."""
    decompress = zstandard.ZstdDecompressor().decompress
    lengths = []
    columns = []
    for chunks in zip(*payloads):
        planes = [
            np.frombuffer(decompress(chunk[4:]), np.uint8).reshape(
                int.from_bytes(chunk[:4]), -1
            )
            for chunk in chunks
        ]
        lengths = lengths or [plane.shape[1] for plane in planes]
        columns.append(np.stack(np.concatenate(planes, axis=1), axis=1))
    return lengths, columns


def _stable_argsort(addresses: np.ndarray) -> np.ndarray:
    return np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )


class RecordType:
    """A named record schema, declared as column names and dtypes."""

    def __init__(self, name: str, **dtypes: type):
        self.name = name
        self.dtypes = [np.dtype(dtype) for dtype in dtypes.values()]

    def parcel(self, destination: int, *columns, weight: int = 0) -> ShuffleMessage:
        """Build a message for a single destination. The columns may differ in length."""
        return ShuffleMessage(
            self.name,
            int(destination),
            int(weight),
            _compress_columns(self._as_bytes(columns), zstandard.ZstdCompressor(1)),
        )

    def scatter(
        self, destinations: np.ndarray, *columns: np.ndarray, weight: int = 0
    ) -> AddressedRecords:
        """Address each record to its own destination, preserving record order."""
        return AddressedRecords(
            self.name, destinations, int(weight), self._as_bytes(columns)
        )

    def _as_bytes(self, columns: Iterable) -> list[np.ndarray]:
        return [
            _as_bytes(column, dtype)
            for column, dtype in zip(columns, self.dtypes, strict=True)
        ]

    def of(self, messages: DataFrame) -> DataFrame:
        return messages.where(col("kind") == self.name)

    def total_weight(self, messages: DataFrame) -> int:
        return self.of(messages).agg(F.sum("weight")).first()[0] or 0


# A block's input rows, serialized as an Arrow IPC stream with any schema.
ROWS = RecordType("rows", arrow_stream=np.uint8)


def serialize_rows(block: int, rows: pa.RecordBatch, weight: int = 0) -> ShuffleMessage:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema) as writer:
        writer.write_batch(rows)
    return ROWS.parcel(block, np.frombuffer(sink.getvalue(), np.uint8), weight=weight)


class Inbox:
    """The messages received by one address. Records are read in sender order."""

    def __init__(self, messages: pa.Table):
        self.address: int = messages["to"][0].as_py()
        self._parcels = messages

    @classmethod
    def holding(cls, messages: MessageStream) -> "Inbox":
        """Build an inbox without a shuffle, for a job whose only address sends messages to itself."""
        return cls(_ExchangeRouter(1, 1).post(0, messages))

    def read_with_senders(self, kind: RecordType) -> list[np.ndarray]:
        """Return the sender of each entry in the first column, followed by the concatenated columns of type `kind`."""
        messages = self._parcels.filter(
            pc.equal(self._parcels["kind"], kind.name)
        ).sort_by("sender")
        if not len(messages):
            return [np.empty(0, dtype) for dtype in (np.int64, *kind.dtypes)]
        lengths, columns = _decompress_columns(messages["columns"].to_pylist())
        if not messages["route"].null_count:
            senders, _ = _decode_routes(messages)
            order = _stable_argsort(senders)
            senders, columns = senders[order], [
                column.take(order, axis=0) for column in columns
            ]
        elif len(messages) == 1:
            senders = np.broadcast_to(messages["sender"][0].as_py(), lengths)
        else:
            senders = np.repeat(messages["sender"].to_numpy(), lengths)
        return [
            senders,
            *(
                column.reshape(-1).view(dtype)
                for column, dtype in zip(columns, kind.dtypes)
            ),
        ]

    def read(self, kind: RecordType) -> list[np.ndarray]:
        return self.read_with_senders(kind)[1:]

    def answers(self, kind: RecordType, asked: np.ndarray) -> list[np.ndarray]:
        """Return the responses to requests scattered to the addresses in `asked`, one row each, in request order."""
        inverse_order = np.empty(len(asked), np.int64)
        inverse_order[_stable_argsort(asked)] = np.arange(len(asked))
        return [
            column.reshape(len(asked), -1).take(inverse_order, axis=0)
            for column in self.read(kind)
        ]

    def rows(self) -> pa.RecordBatch:
        return pa.ipc.open_stream(pa.py_buffer(*self.read(ROWS))).read_next_batch()


def _decode_routes(messages: pa.Table) -> list[np.ndarray]:
    return [
        column.reshape(-1).view(np.int64)
        for column in _decompress_columns(messages["route"].to_pylist())[1]
    ]


def _messages_to_table(sender: int, messages: Iterable[ShuffleMessage]) -> pa.Table:
    return pa.Table.from_pylist(
        [{**message._asdict(), "sender": sender} for message in messages], _ARROW_SCHEMA
    )


def apply_by_address(
    func: Callable[[Inbox], pa.Table], schema: StructType, *message_dfs: DataFrame
) -> DataFrame:
    """Group messages by destination address and apply `func` to each group to produce rows."""

    def process_group(messages: pa.Table) -> pa.Table:
        rows = func(Inbox(messages))
        release_memory()
        return rows

    return (
        reduce(DataFrame.unionByName, message_dfs)
        .groupBy("to")
        .applyInArrow(process_group, schema)
    )


def keep(messages: DataFrame) -> DataFrame:
    """Materialize messages, partitioned by `kind` so that each record type can be read separately."""
    return materialize(messages, partition_by=["kind"])


@dataclass(frozen=True)
class _ExchangeRouter:
    """The executor-side routing logic of an `Exchange`."""

    hops: int
    radix: int

    def post(self, sender: int, outgoing: MessageStream) -> pa.Table:
        messages = []
        for item in outgoing:
            messages += (
                [item]
                if isinstance(item, ShuffleMessage)
                else self._split(1, np.full(len(item.to), sender), item)
            )
        return _messages_to_table(sender, messages)

    def _split(
        self, hop: int, senders: np.ndarray, records: AddressedRecords
    ) -> Iterator[ShuffleMessage]:
        """Yield one message per address that the records reach in this hop. The first carries the total weight."""
        hop_addresses = records.to
        sender_buckets = self.radix ** (self.hops - hop)
        if hop < self.hops:
            hop_addresses = hash_to_bucket(
                records.to, self.radix**hop
            ) * sender_buckets + hash_to_bucket(senders, sender_buckets)
        routes = (
            [
                _as_bytes(endpoints, np.dtype(np.int64))
                for endpoints in (senders, records.to)
            ]
            if self.hops > 1
            else []
        )
        order = _stable_argsort(hop_addresses)
        compressor = zstandard.ZstdCompressor(1)
        for start, length in zip(*find_runs(hop_addresses[order])):
            indices = order[start : start + length]
            columns = _compress_columns(
                (column.take(indices, axis=0) for column in records.columns), compressor
            )
            route = (
                _compress_columns(
                    (column.take(indices, axis=0) for column in routes), compressor
                )
                or None
            )
            yield ShuffleMessage(
                records.kind,
                int(hop_addresses[indices[0]]),
                0 if start else records.weight,
                columns,
                route,
            )

    def forward(self, hop: int, messages: pa.Table) -> pa.Table:
        in_transit = messages.filter(messages["route"].is_valid())
        forwarded = []
        for kind in in_transit["kind"].unique().to_pylist():
            group = in_transit.filter(pc.equal(in_transit["kind"], kind))
            senders, destinations = _decode_routes(group)
            records = AddressedRecords(
                kind,
                destinations,
                pc.sum(group["weight"]).as_py(),
                _decompress_columns(group["columns"].to_pylist())[1],
            )
            forwarded += self._split(hop, senders, records)
        delivered = (
            messages.filter(messages["route"].is_null())
            .select(_ARROW_SCHEMA.names)
            .cast(_ARROW_SCHEMA)
        )
        return pa.concat_tables(
            [delivered, _messages_to_table(messages["to"][0].as_py(), forwarded)]
        )


@dataclass(frozen=True)
class Exchange:
    """Runs the shuffles between the steps of a job.

    If a million blocks each wrote to a million buckets, messages would shrink to single records. Large jobs therefore
    shuffle in several `hops`, like a tree aggregation: each hop resolves one base-`radix` digit of the destination
    and merges the records of `radix` senders. The delivered records do not depend on the number of hops.
    """

    hops: int = 1
    radix: int = 1

    @classmethod
    def among(cls, num_blocks: int) -> "Exchange":
        hops = max(math.ceil(math.log(num_blocks, FAN_OUT)), 1)
        return cls(hops, math.ceil(num_blocks ** (1 / hops)))

    def in_blocks(
        self,
        docs: DataFrame,
        size: int,
        func: Callable[[int, pa.RecordBatch], MessageStream],
    ) -> DataFrame:
        """Split each partition into numbered blocks of about `size` bytes of text and return the messages `func` emits.

        The result is materialized eagerly so that a block id refers to the same rows for the rest of the job.
        """
        router = _ExchangeRouter(self.hops, self.radix)

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block = TaskContext.get().partitionId() * _BLOCKS_PER_PARTITION
            for block, rows in enumerate(slices(batches, size), first_block):
                yield from router.post(block, func(block, rows)).to_batches()
                release_memory()

        messages = keep(docs.mapInArrow(process_partition, _SCHEMA))
        return messages if self.hops == 1 else keep(self._deliver(messages))

    def relay(
        self, func: Callable[[Inbox], MessageStream], *message_dfs: DataFrame
    ) -> DataFrame:
        """Group messages by destination address, apply `func` to each group and route the messages it emits."""
        router = _ExchangeRouter(self.hops, self.radix)
        return self._deliver(
            apply_by_address(
                lambda inbox: router.post(inbox.address, func(inbox)),
                _SCHEMA,
                *message_dfs
            )
        )

    def _deliver(self, messages: DataFrame, hop: int = 2) -> DataFrame:
        if hop > self.hops:
            return messages
        router = _ExchangeRouter(self.hops, self.radix)
        forwarded = messages.groupBy("to").applyInArrow(
            lambda group: router.forward(hop, group), _SCHEMA
        )
        return self._deliver(forwarded, hop + 1)
