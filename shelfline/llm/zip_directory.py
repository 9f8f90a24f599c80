"""Locate ZIP members using range reads of the central directory and headers (APPNOTE 6.3)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Each record's signature, and the struct format of the fields used here.
_EOCD = b"PK\x05\x06", "<6xHLLH"
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", "<4xQ4x"
_ZIP64_EOCD = b"PK\x06\x06", "<28xQQQ"
_CENTRAL_DIRECTORY_HEADER = b"PK\x01\x02", "<4xHH8xLLHHH8xL"
_LOCAL_HEADER = b"PK\x03\x04", "<22xHH"

_END_BYTES = 22
_LOCATOR_BYTES = 20
_MAX_COMMENT = 0xFFFF
_ZIP64_FIELD, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11


class Member(NamedTuple):
    """A ZIP member: ``size`` bytes of data at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members of a ZIP or ZIP64 ``file``. Raise ``ValueError`` if it is corrupt."""
    count, size, start = _find_central_directory(file)
    directory = pa.BufferReader(read_range(file, start, size))
    offset = 0
    for _ in range(count):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            *lengths,
            header_offset,
        ), offset = _read_record(directory, offset, _CENTRAL_DIRECTORY_HEADER)
        name = read_range(directory, offset, lengths[0])
        name = name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        if flags & _ENCRYPTED:
            raise ValueError(f"{name} is encrypted")
        extra = read_range(directory, offset + lengths[0], lengths[1])
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        offset += sum(lengths)
        # The local header has its own name and extra field, which may differ in length.
        local_lengths, header_end = _read_record(file, header_offset, _LOCAL_HEADER)
        yield Member(name, method, header_end + sum(local_lengths), compressed_size)


def read_range(file: pa.NativeFile, start: int, size: int) -> bytes:
    if start < 0 or size < 0 or start + size > file.size():
        raise ValueError(f"{size} bytes at {start} lie outside the file")
    return file.read_at(size, start)


def _read_record(
    file: pa.NativeFile, start: int, record_type: tuple
) -> tuple[tuple, int]:
    """Return the fields of the record at ``start`` and the offset where they end."""
    signature, struct_format = record_type
    data = read_range(file, start, len(signature) + struct.calcsize(struct_format))
    if not data.startswith(signature):
        raise ValueError(f"no ZIP record {signature!r} at {start}")
    return struct.unpack_from(struct_format, data, len(signature)), start + len(data)


def _find_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and start offset."""
    tail_start = max(file.size() - _END_BYTES - _MAX_COMMENT, 0)
    tail = read_range(file, tail_start, file.size() - tail_start)
    # The archive comment may also contain the signature; the real record's comment ends at EOF.
    offset = max(len(tail) - _END_BYTES + 4, 0)
    while (offset := tail.rfind(_EOCD[0], 0, offset)) >= 0:
        (count, size, start, comment_length), record_end = _read_record(
            file, tail_start + offset, _EOCD
        )
        if record_end + comment_length != file.size():
            continue
        locator_offset = tail_start + offset - _LOCATOR_BYTES
        if (
            locator_offset >= 0
            and read_range(file, locator_offset, 4) == _ZIP64_EOCD_LOCATOR[0]
        ):
            return _read_record(
                file,
                _read_record(file, locator_offset, _ZIP64_EOCD_LOCATOR)[0][0],
                _ZIP64_EOCD,
            )[0]
        return count, size, start
    raise ValueError("no ZIP directory at the end of the file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace ``values`` that overflowed 32 bits with those in the ZIP64 extra field, in order."""
    zip64_data = b""
    while len(extra) >= 4:
        field_id, size = struct.unpack_from("<HH", extra)
        if field_id == _ZIP64_FIELD:
            zip64_data = extra[4 : 4 + size]
        extra = extra[4 + size :]
    if len(zip64_data) < 8 * values.count(_SEE_ZIP64):
        raise ValueError("a ZIP64 field is missing")
    zip64_values = iter(struct.unpack_from(f"<{len(zip64_data) // 8}Q", zip64_data))
    return [next(zip64_values) if value == _SEE_ZIP64 else value for value in values]
