"""Serialize and parse WARC 1.1 records (ISO 28500), written as one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_CHUNK_BYTES = 32 << 10
_INFLATED_BYTES = 256 << 10
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = b"WARC/"
_NEXT_RECORD = _BLANK_LINE + _RECORD_START
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` in WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def pack_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding the block digest and content length headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    header_bytes = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    ).encode()
    return zlib.compress(
        b"".join([header_bytes, _BLANK_LINE, block, _BLANK_LINE]), level, _GZIP_WINDOW
    )


def read_records(file: BinaryIO) -> Iterator[dict]:
    """Yield the parsed records of an archive in order, holding one record in memory at a time.

    ``offset`` is the start of the record's gzip member, so records compressed together share it. A member that
    fails to decompress is reported with ``offset`` and ``problem``, and reading resumes at the next member.
    """
    offset, pending, resyncing = 0, b"", False
    while pending := pending or file.read(_CHUNK_BYTES):
        member = _GzipMember(file, pending)
        try:
            for content in _frame_records(member):
                yield {"offset": offset, **_parse_record(content)}
                resyncing = False
        except (zlib.error, EOFError) as error:
            if not resyncing:
                yield {
                    "offset": offset,
                    "problem": (
                        "cut member"
                        if isinstance(error, EOFError)
                        else "damaged member"
                    ),
                }
            offset, pending, resyncing = _seek_member(file, offset + 1), b"", True
        else:
            pending = member.read_ahead
            offset = file.tell() - len(pending)


class _GzipMember:
    """Streaming decompressor for one gzip member. Consumes the bytes in ``start``, then reads from ``file``."""

    def __init__(self, file: BinaryIO, start: bytes):
        self._file = file
        self._packed = start
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    @property
    def read_ahead(self) -> bytes:
        """The bytes read from the file past the end of the member."""
        return self._inflater.unused_data

    def inflate(self) -> bytes:
        """Return the next decompressed chunk, capped at ``_INFLATED_BYTES``, or empty bytes at the member's end."""
        chunk = b""
        while not chunk and not self._inflater.eof:
            if not (compressed := self._packed or self._file.read(_CHUNK_BYTES)):
                raise EOFError
            chunk = self._inflater.decompress(compressed, _INFLATED_BYTES)
            self._packed = self._inflater.unconsumed_tail
        return chunk


def _frame_records(member: _GzipMember) -> Iterator[bytes]:
    """Split a member into records by content length, yielding the last only after the gzip checksum is verified.

    If no record starts at an expected boundary, the length was wrong, and the rest of the member is verified
    without being buffered.
    """
    buffer, block_end = bytearray(), None
    while chunk := member.inflate():
        buffer += chunk
        while (block_end := block_end or _find_block_end(buffer)) and len(
            buffer
        ) >= block_end + len(_NEXT_RECORD):
            if not buffer.startswith(_NEXT_RECORD, block_end):
                while member.inflate():
                    pass
                break
            yield bytes(buffer[: block_end + len(_BLANK_LINE)])
            del buffer[: block_end + len(_BLANK_LINE)]
            block_end = None
    yield bytes(buffer)


def _find_block_end(content: bytearray) -> int | None:
    """Return the end offset of the first record's block, or None if its header may still be incomplete."""
    header_end = content.find(_BLANK_LINE)
    if header_end < 0:
        return (
            None
            if _RECORD_START.startswith(content[: len(_RECORD_START)])
            else len(content)
        )
    return (
        header_end
        + len(_BLANK_LINE)
        + (_content_length(_parse_fields(content[:header_end])) or 0)
    )


def _seek_member(file: BinaryIO, offset: int) -> int:
    """Seek to the first gzip magic bytes at or after ``offset``, or to EOF, and return the new position."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES)
        if (magic_index := chunk.find(_GZIP_MAGIC)) >= 0:
            return file.seek(offset + magic_index)
        if len(chunk) < len(_GZIP_MAGIC):
            return file.tell()
        offset += len(chunk) - len(_GZIP_MAGIC) + 1


def _parse_record(content: bytes) -> dict:
    header_bytes, _, rest = content.partition(_BLANK_LINE)
    if not header_bytes.startswith(_RECORD_START):
        return {"problem": "not a WARC record"}
    headers = _parse_fields(header_bytes)
    record = {
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
    }
    length = _content_length(headers)
    if length is None or rest[length:] != _BLANK_LINE:
        return {**record, "problem": "wrong content length"}
    payload = block = rest[:length]
    http_head = b""
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_head, payload, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
    digest_header = headers.get("warc-payload-digest")
    problem = _verify_digest("block", headers.get("warc-block-digest"), block)
    if record["record_type"] == "revisit":
        algorithm, digest = _parse_digest(digest_header or "")
        record["payload_bytes"] = _content_length(_parse_fields(http_head))
        record["payload_sha1"] = (
            digest.hex() if algorithm == "sha1" and digest else None
        )
    else:
        problem = problem or _verify_digest("payload", digest_header, payload)
        record.update(
            payload=payload,
            payload_bytes=len(payload),
            payload_sha1=hashlib.sha1(payload).hexdigest(),
        )
    return {
        **record,
        "http_head": http_head.decode("latin-1") or None,
        "problem": problem,
    }


def _parse_fields(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the first line, keyed by lowercase name. Repeated fields are comma-joined."""
    fields: dict[str, str] = {}
    for line in re.sub(
        r"\r?\n[ \t]+", " ", header_bytes.decode(errors="replace")
    ).split("\n")[1:]:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _content_length(fields: Mapping[str, str]) -> int | None:
    raw_length = fields.get("content-length", "")
    return int(raw_length) if re.fullmatch("[0-9]{1,18}", raw_length) else None


def _parse_digest(digest_header: str) -> tuple[str, bytes | None]:
    """Parse a base32 or hex digest header into (algorithm, digest). The digest is None if unsupported or malformed."""
    label, _, value = digest_header.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return algorithm, None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError:
        return algorithm, None


def _verify_digest(part: str, digest_header: str | None, content: bytes) -> str | None:
    if digest_header is None:
        return None
    algorithm, digest = _parse_digest(digest_header)
    if digest is None:
        return f"unreadable {part} digest"
    return (
        None
        if hashlib.new(algorithm, content).digest() == digest
        else f"wrong {part} digest"
    )
