"""Helpers for processing Arrow batches inside Spark tasks."""

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LOW_32_BITS_MASK = 0xFFFFFFFF

_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() or byte == 0x0A else 0x20
    for byte in range(256)
)


def nondeterministic_arrow_udf(function: Callable, return_type: str) -> Callable:
    """Create a nondeterministic Arrow UDF, so the optimizer cannot re-evaluate it in filters."""
    return F.arrow_udf(function, return_type).asNondeterministic()


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` along with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpicklePayload(cloudpickle.dumps(value)))


class _CloudpicklePayload(bytes):
    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (bytes(self),)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, emitting a batch once its ``column`` reaches ``target_bytes``.

    Each row adds a small fixed overhead, so batches of empty strings are bounded too.
    """
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = counts_to_offsets(
            pc.binary_length(batch[column]).to_numpy() + 16
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                len(batch),
            )
            buffer.append(batch.slice(start, stop - start))
            remaining_bytes -= byte_offsets[stop] - byte_offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by ``key`` so that no key spans two batches."""
    buffer = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*buffer, batch])
        keys = combined[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1]))
        if last_key_start:
            yield combined.slice(0, last_key_start)
        buffer = [combined.slice(last_key_start)]
    yield from buffer


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Split ``data`` at ``offsets`` into a binary array; the inverse of ``flatten_to_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase ``texts`` and replace all but letters, marks, digits and line feeds with spaces.

    Non-ASCII characters have low cardinality, so each distinct one is classified only once.
    """
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    padded = bytearray().join([data, bytes(3)]).translate(_PUNCTUATION_TO_SPACE)
    starts = np.flatnonzero(data >= 0xC0)
    normalized = np.frombuffer(padded, np.uint8)
    widths = np.uint32(2) + (data[starts] >= 0xE0) + (data[starts] >= 0xF0)
    raw_codes = np.ndarray(len(data), "<u4", padded, strides=(1,))[starts]
    codes, indices = numbered(pa.array(raw_codes & LOW_32_BITS_MASK >> 32 - 8 * widths))
    characters = [
        code.to_bytes(4, "little").rstrip(b"\0") for code in codes.to_pylist()
    ]
    is_separator = pc.match_substring_regex(
        pa.array(characters, pa.string()), r"[^\pL\pM\pN]"
    )
    mask = is_separator.to_numpy(zero_copy_only=False)[indices]
    normalized[
        np.repeat(starts[mask], widths[mask]) + positions_within_groups(widths[mask])
    ] = 0x20
    return to_binary_array(normalized, offsets).view(pa.large_string())


def _translate_bytes(texts: pa.Array, table: bytes) -> pa.Array:
    data, offsets = flatten_to_bytes(texts)
    return to_binary_array(bytes(data).translate(table), offsets).view(
        pa.large_string()
    )


def build_translation_table(pattern: bytes) -> bytes:
    """Build a byte table that lowercases A-Z and maps bytes not matching ``pattern`` to spaces."""
    return bytes(
        byte if re.match(pattern, bytes([byte])) else 0x20 for byte in range(256)
    ).lower()


def split_terms(texts: pa.Array, table: bytes) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null ``texts`` and return the flattened terms and the term count per text.

    ``table`` comes from ``build_translation_table``.
    """
    trimmed = pc.ascii_trim_whitespace(_translate_bytes(texts, table))
    empty_as_null = pc.if_else(pc.equal(pc.binary_length(trimmed), 0), None, trimmed)
    terms = pc.ascii_split_whitespace(empty_as_null)
    counts = pc.list_value_length(terms).fill_null(0).to_numpy().astype(np.int64)
    return terms.flatten().cast(pa.large_binary()), counts


def numbered(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values`` as (distinct values in order of appearance, indices)."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each binary value."""
    return np.fromiter(map(xxh3_64_intdigest, to_list(values)), np.uint64, len(values))


def to_list(values: pa.Array) -> list:
    """Convert string or binary ``values`` to a list, avoiding ``to_pylist``'s per-value scalars."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return the exact sum of the integer ``values`` for each group ID below ``num_groups``."""
    sums = np.zeros(num_groups, np.int64)
    np.add.at(sums, group_ids, values)
    return sums


def serialize_rows(batch: pa.RecordBatch) -> bytes:
    """Serialize ``batch`` to one compressed value, which Spark transfers much faster than rows."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpack_rows(packed: pa.Scalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_next_batch()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its group, given the group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``values``, followed by the final end offset."""
    return np.concatenate(
        [[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]
    )


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a (start, stop) row for each run of true values in ``mask``."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash, to unsigned 64-bit ``values``."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each (left, right) pair by union-find and return the path-compressed ``roots``."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
