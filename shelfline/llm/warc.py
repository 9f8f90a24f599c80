"""Serialize and parse WARC records (ISO 28500) and CDXJ index lines."""

import base64
import gzip
import hashlib
import json
import re
from urllib.parse import quote

GZIP_MAGIC = b"\x1f\x8b"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_BLANK_LINE = b"\r\n\r\n"
_URL_PARTS_PATTERN = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)/?([^#]*)"
)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def escape_url(url: str) -> str:
    """Percent-encode characters in ``url`` that would break a header or an index line."""
    return quote(url, safe="%/:?#[]@!$&'()*+,;=")


def pack_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a record as a standalone gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip.compress(
        header_bytes + _BLANK_LINE + block + _BLANK_LINE, compresslevel=3, mtime=0
    )


def unpack_record(data: bytes) -> tuple[dict[str, str], int | None, bytes]:
    """Parse a plain or gzipped record into headers (lowercase names), HTTP status and payload."""
    record = gzip.decompress(data) if data.startswith(GZIP_MAGIC) else data
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    version, headers = _fields(header_bytes)
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(rest):
        raise ValueError("not a whole WARC record")
    block = rest[:content_length]
    if not headers.get("content-type", "").startswith("application/http"):
        return headers, None, block
    header_bytes, _, body = block.partition(_BLANK_LINE)
    first_line, http_headers = _fields(header_bytes)
    status_match = re.match(r"HTTP/\S+ ([0-9]{3})", first_line)
    if body and http_headers.get("transfer-encoding", "").lower() == "chunked":
        body = _decode_chunked_body(body)
    return headers, status_match and int(status_match[1]), body


def _fields(header_bytes: bytes) -> tuple[str, dict[str, str]]:
    first_line, *lines = re.sub(
        r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\r\n")
    parts = (line.partition(":") for line in lines)
    return first_line, {name.strip().lower(): value.strip() for name, _, value in parts}


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, offset = [], 0
    while True:
        start = body.index(b"\r\n", offset) + 2
        size = int(body[offset:start].partition(b";")[0], 16)
        if size <= 0:
            return b"".join(chunks)
        chunks.append(body[start : start + size])
        offset = start + size + 2


def format_index_line(url: str, timestamp: str, **fields) -> bytes:
    """Format a CDXJ line. The key reverses the host labels so a site's records sort together."""
    host, path = _URL_PARTS_PATTERN.match(url.lower()).groups()
    surt_key = f"{','.join(reversed(host.split('.')))})/{path}"
    return f"{surt_key} {timestamp} {json.dumps({'url': url, **fields})}\n".encode()


def parse_index_line(line: bytes) -> tuple[str | None, str, int, int]:
    """Parse a CDXJ line into the record's URL, filename, offset and length."""
    try:
        fields = json.loads(line.split(b" ", 2)[2])
        location = str(fields["filename"]), int(fields["offset"]), int(fields["length"])
        return fields.get("url") and str(fields["url"]), *location
    except (LookupError, TypeError, ValueError) as error:
        raise ValueError(f"bad index line {line[:80]!r}") from error
