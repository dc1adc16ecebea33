"""Encode and parse WARC 1.1 records. Each record is one gzip member, framed by length and verified by digests."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_MAX_HEADER_BYTES = 1 << 24


class WarcError(ValueError):
    """Raised when an archive is truncated, is malformed or fails digest verification."""


class Record(NamedTuple):
    """A WARC record with the byte offset of its gzip member. Header names are lowercase."""

    offset: int
    headers: dict[str, str]
    payload: bytes


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return a base32 digest prefixed with the algorithm name, e.g. `sha1:3I42H3S6...`."""
    return f"{algorithm}:{base64.b32encode(hashlib.new(algorithm, data).digest()).decode()}"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the block's digest and length and omitting headers set to None."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return zlib.compress(
        "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR,
        wbits=_GZIP_WBITS,
    )


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Stream an archive's records, holding one in memory at a time. Raises `WarcError` at the first invalid record."""
    reader = _GzipMemberReader(stream)
    while (offset := reader.open_next()) is not None:
        try:
            headers, block = _parse_member(reader.inflate())
            yield Record(offset, headers, _extract_verified_payload(headers, block))
        except (ValueError, zlib.error) as exc:
            raise WarcError(f"record at byte {offset}: {exc}") from exc


class _GzipMemberReader:
    """Sequential reader for the gzip members of a stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""
        self._position = 0

    def _refill(self) -> bool:
        if not self._unread:
            self._unread = self._stream.read(_READ_BYTES)
            self._position += len(self._unread)
        return bool(self._unread)

    def open_next(self) -> int | None:
        """Return the offset of the next member, or None at EOF."""
        return self._position - len(self._unread) if self._refill() else None

    def inflate(self) -> Iterator[bytes]:
        """Decompress the next member, yielding chunks of bounded size."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self._refill():
                raise ValueError("the archive ends inside a gzip member")
            chunk = decompressor.decompress(self._unread, _INFLATE_BYTES)
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Split a member into headers and block, stopping decompression once it exceeds the declared length."""
    buffer = bytearray()
    while (header_end := buffer.find(_HEADER_TERMINATOR)) < 0:
        if len(buffer) > _MAX_HEADER_BYTES or (chunk := next(chunks, None)) is None:
            raise ValueError("the headers do not end")
        buffer += chunk
    headers = _parse_headers(buffer[:header_end].decode(errors="replace"))
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("Content-Length is missing or no number")

    start = header_end + len(_HEADER_TERMINATOR)
    stop = start + int(headers["content-length"])
    while (
        len(buffer) <= stop + len(_HEADER_TERMINATOR)
        and (chunk := next(chunks, None)) is not None
    ):
        buffer += chunk
    if buffer[stop:] != _HEADER_TERMINATOR:
        raise ValueError("the block is not as long as Content-Length says")
    return headers, bytes(buffer[start:stop])


def _parse_headers(header_text: str) -> dict[str, str]:
    version, *lines = (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")
    )
    if not version.startswith("WARC/"):
        raise ValueError("the member is no WARC record")
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _extract_verified_payload(headers: dict[str, str], block: bytes) -> bytes:
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_HEADER_TERMINATOR)[2] if is_http else block
    _verify_digest(headers, "warc-block-digest", block)
    # Revisit and truncated records do not contain the full payload, so their payload digest cannot be verified.
    if headers.get("warc-type") != "revisit" and "warc-truncated" not in headers:
        _verify_digest(headers, "warc-payload-digest", payload)
    return payload


def _verify_digest(headers: dict[str, str], header_name: str, data: bytes) -> None:
    if header_name in headers:
        algorithm, _, expected = headers[header_name].partition(":")
        actual = hashlib.new(algorithm.lower().replace("-", ""), data).digest()
        if expected.upper().rstrip("=") not in (
            base64.b32encode(actual).decode().rstrip("="),
            actual.hex().upper(),
        ):
            raise ValueError(f"{header_name} does not match")
