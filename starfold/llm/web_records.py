"""WARC derivatives: metadata and plain-text conversion records made from response records."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.llm.markup import text_blocks
from starfold.llm.payloads import decode_payload

CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.IGNORECASE)
# Response headers that the metadata record repeats.
SOURCE_HEADERS = ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address", "WARC-Payload-Digest", "WARC-Block-Digest",
                  "WARC-Warcinfo-ID")


def read_headers(head: bytes) -> list[tuple[str, str]]:
    """Named fields of a WARC or HTTP head in order; names keep their case, continued lines are joined."""
    fields: list[tuple[str, str]] = []
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return fields


def values_of(fields: list[tuple[str, str]], name: str) -> list[str]:
    """All values of a field, whatever the case of its name."""
    return [value for other, value in fields if other.lower() == name.lower()]


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.0", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def plain_text(payload: bytes, content_type: str) -> str:
    """Text of an HTML payload, one block a line; other text types are decoded as they are, and
    types without text give an empty string."""
    declared = CHARSET.search(content_type) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        text = payload.decode(declared[1] if declared else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    kind = content_type.split(";")[0].strip().lower()
    if kind in ("", "text/html", "application/xhtml+xml"):
        return "\n".join(block.text for block in text_blocks(text))
    return text if kind.startswith("text/") else ""


def derive(record: bytes) -> list[tuple[str, str, str, bytes]]:
    """Metadata and conversion record (type, id, refers-to, bytes) of one response record.

    Ids follow from the response's id, so reruns write the same. Both refer to the response and,
    as concurrent records, to each other. Chunked transfer and compression are undone before the text is taken; a
    payload that can't be decoded gives an empty text, and the metadata says so.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = read_headers(head)
    source = {name: values[0] for name in ("WARC-Type", "WARC-Record-ID", "Content-Length", *SOURCE_HEADERS)
              if (values := values_of(fields, name))}
    refers_to = source.get("WARC-Record-ID")
    if source.get("WARC-Type", "").lower() != "response" or not refers_to:
        return []
    length = source.get("Content-Length", "")
    block = rest[:int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http_head, _, payload = block.partition(b"\r\n\r\n")
    http = read_headers(http_head)
    codings = ",".join(values_of(http, "content-encoding") + values_of(http, "transfer-encoding")).lower().split(",")
    body = decode_payload(payload, [name.strip() for name in codings if name.strip()])
    content_type = next(iter(values_of(http, "content-type")), "")

    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {refers_to}')}>"
           for kind in ("metadata", "conversion")}
    text = plain_text(body or b"", content_type).encode()
    kept = {k: source[k] for k in ("WARC-Target-URI", "WARC-Date") if k in source}
    notes = [*((f"source-{k}", source[k]) for k in SOURCE_HEADERS if k in source),
             ("http-status-line", http_head.split(b"\r\n", 1)[0].decode("latin-1")), *((f"http-{k}", v) for k, v in http),
             *([("conversion-problem", "payload can't be decoded")] if body is None else []), ("conversion-digest", digest(text))]
    told = "".join(f"{k}: {v}\r\n" for k, v in notes).encode()
    made = []
    for kind, other, mime, content in (("metadata", "conversion", "application/warc-fields", told),
                                       ("conversion", "metadata", "text/plain; charset=utf-8", text)):
        headers = {"WARC-Type": kind, "WARC-Record-ID": ids[kind], "WARC-Refers-To": refers_to,
                   "WARC-Concurrent-To": ids[other], **kept, "WARC-Block-Digest": digest(content), "Content-Type": mime}
        made.append((kind, ids[kind], refers_to, write_record(headers, content)))
    return made


def build_derivatives(responses: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Two rows per response record in ``record_col`` (binary, WARC/1.0, uncompressed): its metadata
    and its plain-text conversion.

    Returns id, ``warc_type``, ``record_id``, ``refers_to`` and ``record``, the finished record;
    records written one after the other form a WARC file. Nulls and records that are no
    identified responses give no row. A repeated response gives repeated rows with equal ids.
    """
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(key, *made) for key, record in zip(batch["id"], batch["record"])
                                for made in derive(record)],
                               columns=["id", "warc_type", "record_id", "refers_to", "record"])

    rows = responses.where(F.col(record_col).isNotNull()).select(F.col(id_col).alias("id"),
                                                                 F.col(record_col).alias("record"))
    return rows.mapInPandas(build, f"id {rows.schema['id'].dataType.simpleString()}, warc_type string, "
                                   "record_id string, refers_to string, record binary").withColumnRenamed("id", id_col)
