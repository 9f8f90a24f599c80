"""Last-write-wins keyed state that holds the latest extracted values for each url.

A document assigns values to named *slots*, for example one per size that it lists. Each slot keeps
the value from the latest fetch, with ties broken by the greater html. A url's *register* retains
only the documents that still supply a slot's value. Merging registers is order-independent and
idempotent, so late data needs no watermark. It also lets each task combine its rows before the
shuffle, which prevents a frequently polled url from becoming a hot key.

Transferring a key's state to Python costs Spark far more than merging a register. Urls are
therefore hashed into shards (the ``lane`` column). Each shard is one state key, and only the
registers affected by a batch are deserialized.
"""

import json
import sys
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfline.session import map_in_small_batches, parallelism

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLOTS_DDL = "map<string, struct<first_at bigint, last_at bigint, value string>>"
# Number of state shards. A checkpoint can only be resumed with the value it was created with.
STATE_LANES = 1 << 16
# Number of input bytes a task buffers before flushing its merged registers.
COMBINED_BYTES = 8 << 20

_MESSAGE_SCHEMA = pa.schema(
    {"url": pa.string(), "lane": pa.int32(), "payload": pa.binary()}
)
_SHARD_STATE_DDL = "urls array<string>, registers array<binary>"


class Register(NamedTuple):
    """Last-write-wins state for one url.

    ``documents`` holds (event time, html, slot values) for each document that supplies a current
    value. ``firsts`` maps each slot to the earliest event time at which it was set.
    """

    documents: list = []
    firsts: dict = {}

    @classmethod
    def merged(cls, registers: Iterable["Register"]) -> "Register":
        documents, first_seen = [], {}
        for register in registers:
            documents += register.documents
            for slot, event_time in register.firsts.items():
                first_seen[slot] = min(event_time, first_seen.get(slot, event_time))
        documents.sort(
            key=lambda doc: (doc[0], doc[1] is not None, doc[1] or ""), reverse=True
        )
        retained_documents, seen_slots = [], set()
        for event_time, html, slot_values in documents:
            if latest_values := {
                slot: value
                for slot, value in slot_values.items()
                if slot not in seen_slots
            }:
                retained_documents.append((event_time, html, latest_values))
                seen_slots.update(latest_values)
        return cls(retained_documents, first_seen)

    @classmethod
    def unpacked(cls, payload: bytes) -> "Register":
        size = int.from_bytes(payload[:4])
        return cls(*json.loads(pa.decompress(payload[4:], size, "zstd", asbytes=True)))

    def packed(self) -> bytes:
        json_bytes = json.dumps(self, ensure_ascii=False).encode()
        return len(json_bytes).to_bytes(4) + pa.compress(
            json_bytes, "zstd", asbytes=True
        )

    def slots(self) -> str:
        """Return the latest value of each slot as JSON matching ``SLOTS_DDL``."""
        latest_values = {
            slot: {"first_at": self.firsts[slot], "last_at": event_time, "value": value}
            for event_time, _, slot_values in self.documents
            for slot, value in slot_values.items()
        }
        return json.dumps(latest_values, ensure_ascii=False)


def track_latest_slot_values(updates: DataFrame) -> DataFrame:
    """Return a stream of (url, json) with all slots (``SLOTS_DDL``) of each url a batch affects.

    ``updates`` has the columns url, ``time`` (microseconds), html and ``claims`` (a map of slot
    values). The ``asks`` array lists additional urls whose current state should be emitted. A
    non-null ``event`` is passed through unchanged with a null url, so each document only has to
    be parsed once.
    """
    num_event_shards = parallelism(updates.sparkSession)

    def build_messages(registers: dict[str, list], events: set[str | None]) -> Iterator:
        """Yield shuffle messages. Lookup-only urls get empty payloads; events use negative shards."""
        payloads = (
            Register.merged(group).packed() if group else b""
            for group in registers.values()
        )
        shards = (zlib.crc32((url or "").encode()) % STATE_LANES for url in registers)
        encoded_events = (event.encode() for event in events - {None})
        rows = list(zip(registers, shards, payloads))
        rows += [
            ("", -1 - zlib.crc32(event) % num_event_shards, event)
            for event in encoded_events
        ]
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), _MESSAGE_SCHEMA)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        registers = defaultdict(list)
        events = set()
        buffered_bytes = 0
        for batch in batches:
            for url, event_time, html, slot_values, lookup_urls, event in zip(
                *batch.to_pydict().values()
            ):
                if slot_values := json.loads(slot_values):
                    first_seen = dict.fromkeys(slot_values, event_time)
                    registers[url].append(
                        Register([(event_time, html, slot_values)], first_seen)
                    )
                for lookup_url in lookup_urls:
                    registers.setdefault(lookup_url, [])
                events.add(event)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= COMBINED_BYTES:
                yield from build_messages(registers, events)
                registers = defaultdict(list)
                events = set()
                buffered_bytes = 0
        yield from build_messages(registers, events)

    def update_state(
        key: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        if key[0] < 0:
            for frame in frames:
                yield pd.DataFrame(
                    {"url": None, "json": frame["payload"].map(bytes.decode)}
                )
            return
        stored = dict(zip(*state.get)) if state.exists else {}
        affected = {}
        for frame in frames:
            for url, payload in zip(frame["url"].tolist(), frame["payload"].tolist()):
                if url not in affected:
                    affected[url] = (
                        Register.unpacked(stored[url]) if url in stored else Register()
                    )
                if payload:
                    affected[url] = Register.merged(
                        [affected[url], Register.unpacked(payload)]
                    )
        if non_empty := {
            url: register for url, register in affected.items() if register.documents
        }:
            updated = stored | {
                url: register.packed() for url, register in non_empty.items()
            }
            if updated != stored:
                state.update((list(updated), list(updated.values())))
            yield pd.DataFrame(
                {
                    "url": list(non_empty),
                    "json": [r.slots() for r in non_empty.values()],
                }
            )

    # Parsing JSON in Python is several times faster than converting an Arrow map.
    serialized = updates.selectExpr(
        "url", "time", "html", "to_json(claims)", "asks", "event"
    )
    messages = map_in_small_batches(
        serialized, combine_partition, "url string, lane int, payload binary"
    )
    return messages.groupBy("lane").applyInPandasWithState(
        update_state,
        "url string, json string",
        _SHARD_STATE_DDL,
        "update",
        GroupStateTimeout.NoTimeout,
    )
