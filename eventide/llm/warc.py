"""WARC derivatives: linked metadata and plain-text conversion records of captured responses."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.markup import declared_language, visible_text
from eventide.session import ship_package

RECORDS = ("record_id string, type string, refers_to string, target_uri string, date string, "
           "block_digest string, record binary")

_CHARSET = re.compile(r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.IGNORECASE)
_META = re.compile(rb"<meta\s[^<>]*charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)", re.IGNORECASE)
_CHUNK = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and, for text and HTML, a conversion record of each captured response.

    ``responses`` has a WARC response record in each row: ``headers`` (map of its named
    fields) and ``block`` (the HTTP response as received).  Both new records refer to the
    response by ``WARC-Refers-To`` and keep its target, date and digests; the metadata
    record lists the response's HTTP headers and names the conversion.  ``record`` is the
    whole record in WARC/1.1 form, so that records written one after another make a file.

    Record ids derive from the response's, so a task that runs again gives the same ones.  A
    response without a record id gets one from its content.  A null block counts as empty:
    it gives a metadata record only, as does any content that is no text.  Chunked bodies are
    joined and compressed ones (gzip, deflate) unpacked before they are read; other encodings
    count as no text.  Repeated rows give repeated records, and other columns are left out.
    """
    ship_package()
    return responses.select("headers", "block").mapInArrow(_derived, RECORDS)


def derived_records(headers: dict[str, str], block: bytes) -> list[dict]:
    """Rows of RECORDS for one response."""
    named = {name.lower(): value for name, value in headers.items() if value is not None}
    source = named.get("warc-record-id") or _record_id("response", _digest(block))
    head, _, body = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    http = [(name.strip(), value.strip()) for name, colon, value in
            (line.partition(":") for line in lines) if colon]
    field = {name.lower(): value for name, value in reversed(http)}
    content = field.get("content-type", "")
    if "chunked" in field.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    common = {"WARC-Refers-To": source, "WARC-Target-URI": named.get("warc-target-uri"),
              "WARC-Date": named.get("warc-date")}

    rows, conversion = [], None
    plain = unpacked(body, field.get("content-encoding", ""))
    text = _text(plain, content)
    if text is not None:
        conversion = _row("conversion", source, common | {
            "WARC-Source-Payload-Digest": named.get("warc-payload-digest") or _digest(body),
            "Content-Type": "text/plain; charset=utf-8"}, text[0].encode("utf-8", "replace"))
    fields = [("http-status", status), *((f"http-header-{name.lower()}", value) for name, value in http),
              ("source-block-digest", named.get("warc-block-digest") or _digest(block)),
              ("source-payload-digest", named.get("warc-payload-digest") or _digest(body)),
              ("language", text[1] if text else None),
              ("conversion", conversion["record_id"] if conversion else None)]
    lines = [f"{name}: {_line(value)}\r\n" for name, value in fields if value]
    rows.append(_row("metadata", source, common | {"Content-Type": "application/warc-fields"},
                     "".join(lines).encode("utf-8", "replace")))
    return rows + [conversion] * bool(conversion)


def joined_chunks(body: bytes) -> bytes:
    """The body that was sent in chunks; as it is if a crawler has joined them already."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
        if body[at - 2:at] not in (b"\r\n", b""):
            return body
    # The capture may end within the chunks.
    return b"".join(parts) if parts and at >= len(body) else body


def unpacked(body: bytes, encodings: str) -> bytes:
    """The body without its content encodings; empty if one of them is unknown.

    A damaged or cut body gives what can be read of it.  One that isn't compressed,
    whatever its header says, is returned as it is.
    """
    for encoding in reversed([name.strip().lower() for name in encodings.split(",")]):
        if encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflated(body, encoding == "deflate")
        elif encoding not in ("", "identity"):
            return b""
    return body


def _inflated(body: bytes, deflate: bool) -> bytes:
    if not deflate and not body.startswith(b"\x1f\x8b"):
        return body
    for bits in ((zlib.MAX_WBITS, -zlib.MAX_WBITS) if deflate else (zlib.MAX_WBITS | 16,)):
        parts, rest = [], body
        try:
            while rest:
                member = zlib.decompressobj(bits)
                # In steps, so that damage costs only what follows it.
                for first in range(0, len(rest), 1 << 16):
                    parts.append(member.decompress(rest[first:first + (1 << 16)]))
                    if member.eof:
                        rest = member.unused_data + rest[first + (1 << 16):]
                        break
                else:
                    rest = b""
                if deflate:
                    break
        except zlib.error:
            pass
        if any(parts):
            return b"".join(parts)
    return body if deflate else b""


def _text(body: bytes, content: str) -> tuple[str, str | None] | None:
    """Plain text and declared language of a body, if it is text."""
    kind = content.partition(";")[0].strip().lower()
    if not body or kind and not kind.startswith("text/") and "html" not in kind:
        return None
    named, inside = _CHARSET.search(content), _META.search(body)
    charset = named[1] if named else inside[1].decode("ascii") if inside else "utf-8"
    try:
        text = body.decode(charset, "replace")
    except (LookupError, UnicodeError):  # an unknown or unfit charset was declared
        text = body.decode("utf-8", "replace")
    if "html" in kind or not kind and "<" in text:
        return visible_text(text), declared_language(text)
    return text, None


def _row(kind: str, source: str, fields: dict[str, str | None], block: bytes) -> dict:
    record_id, digest = _record_id(kind, source), _digest(block)
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, **fields, "WARC-Block-Digest": digest,
             "Content-Length": str(len(block))}
    head = "".join(f"{name}: {_line(value)}\r\n" for name, value in named.items() if value)
    return {"record_id": record_id, "type": kind, "refers_to": source,
            "target_uri": fields["WARC-Target-URI"], "date": fields["WARC-Date"],
            "block_digest": digest,
            "record": b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"}


def _record_id(kind: str, source: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode("ascii")


def _line(value: str) -> str:
    """A field's value must not break the line."""
    return re.sub(r"[\r\n]+", " ", value)


def _derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.binary() if name == "record" else pa.string())
                        for name in (field.split()[0] for field in RECORDS.split(", "))])
    for batch in batches:
        # A few rows at a time, as texts are held once more in the new records.
        for first in range(0, batch.num_rows, 256):
            part = batch.slice(first, 256)
            rows = [row for headers, block in zip(part.column("headers"), part.column("block"))
                    for row in derived_records(dict(headers.as_py() or []), block.as_py() or b"")]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)
