"""Bodies of stored web responses: payloads kept once by digest, chunked transfer and compression undone."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
BLANKS = " \t"


def join_chunks(payload: bytes) -> bytes:
    """The data of an HTTP/1.1 chunked payload; extensions, trailers and anything behind them are left out."""
    parts, at = [], 0
    while True:
        head = CHUNK_SIZE.match(payload, at)
        if not head:
            raise ValueError("no chunk size")
        size, start = int(head[1], 16), head.end()
        if not size:
            return b"".join(parts)
        at = start + size + 2
        if payload[start + size:at] != b"\r\n":
            raise ValueError("chunk cut off")
        parts.append(payload[start:start + size])


def unpack(payload: bytes) -> bytes:
    """The data of a gzip payload of one or more members."""
    parts = []
    while not parts or payload[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(payload) + member.flush())
        if not member.eof:
            raise ValueError("gzip data cut off")
        payload = member.unused_data
    return b"".join(parts)


DECODERS = {"chunked": join_chunks, "gzip": unpack, "x-gzip": unpack, "identity": bytes}


def decode_payload(payload: bytes, codings: list[str]) -> bytes | None:
    """Undo codings, last one first; None if one is unknown or the data can't be decoded to its end."""
    if not payload:
        return b""
    try:
        for coding in reversed(codings):
            payload = DECODERS[coding](payload)
        return payload
    except (KeyError, ValueError, zlib.error):
        return None


def payload_digest(payload: Column) -> Column:
    """``sha1:`` and the Base32 SHA-1, as web archives write it.

    Forty bits at a time are turned into eight digits of base 32 and those into the letters of Base32.
    """
    sha = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.concat(F.lit("sha1:"), F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                                                "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))


def header_values(headers: Column, name: str) -> Column:
    """All values of a header, in order, whatever the case of its name."""
    return F.transform(F.filter(headers, lambda h: F.lower(F.btrim(h["name"], F.lit(BLANKS))) == name), lambda h: h["value"])


def codings_of(headers: Column) -> Column:
    """Codings in the order in which they were applied."""
    listed = F.concat(header_values(headers, "content-encoding"), header_values(headers, "transfer-encoding"))
    names = F.transform(F.split(F.array_join(listed, ","), ","), lambda name: F.lower(F.btrim(name, F.lit(BLANKS))))
    return F.coalesce(F.filter(names, lambda name: name != ""), F.array().cast("array<string>"))


def with_payloads(records: DataFrame) -> DataFrame:
    """Add ``found``, the payload of each record: its own or, if it has none, one stored with its digest.

    Only payloads that other records ask for are looked up, each once, however many rows share it.
    """
    digest = F.when(F.col("payload_digest").rlike("(?i)^sha1:[a-z2-7]{32}$"),
                    F.concat(F.lit("sha1:"), F.upper(F.substring("payload_digest", 6, 32))))
    rows = records.withColumn("named", digest)
    asked = rows.where("payload IS NULL AND named IS NOT NULL").select("named").distinct()
    held = (records.where("payload IS NOT NULL")
            .select(payload_digest(F.col("payload")).alias("named"), F.col("payload").alias("elsewhere"))
            .join(asked, "named", "left_semi").groupBy("named").agg(F.first("elsewhere").alias("elsewhere")))
    missing = rows.where("payload IS NULL").join(held, "named", "left").withColumnRenamed("elsewhere", "found")
    return rows.where("payload IS NOT NULL").withColumn("found", F.col("payload")).unionByName(missing)


def restore_bodies(records: DataFrame) -> DataFrame:
    """The decoded body of every stored response.

    ``records`` has record_id, url, status, headers (array of name and value), payload and payload_digest. Returns a row
    for each: record_id, url, status, ``media_type``, ``outcome`` and ``body``, which is null unless the outcome is
    ``ok``. Others are ``missing`` (no payload, not even by its digest), ``bad_digest`` (its own payload has another
    digest) and ``bad_coding``. Digests that are null or of another kind are not used.
    """
    @F.pandas_udf("binary")
    def decode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for payloads, codings in batches:
            yield pd.Series([None if payload is None else decode_payload(payload, list(names))
                             for payload, names in zip(payloads, codings)], dtype=object)

    rows = with_payloads(records)
    wrong = F.coalesce(F.col("payload").isNotNull() & (F.col("named") != payload_digest(F.col("payload"))), F.lit(False))
    kind = F.get(header_values(F.col("headers"), "content-type"), F.lit(0))
    body = decode(F.when(~F.col("wrong"), F.col("found")), codings_of(F.col("headers")))
    decoded = rows.withColumn("wrong", wrong).withColumn("body", body)
    outcome = (F.when(F.col("found").isNull(), "missing").when(F.col("wrong"), "bad_digest")
               .when(F.col("body").isNull(), "bad_coding").otherwise("ok"))
    media_type = F.lower(F.btrim(F.substring_index(kind, ";", 1), F.lit(BLANKS)))
    return decoded.select("record_id", "url", "status", media_type.alias("media_type"), outcome.alias("outcome"), "body")


def as_warc_responses(records: DataFrame) -> DataFrame:
    """Stored responses as WARC/1.0 response records (record_id, record), with their headers and payload as sent.

    A payload that is lost is empty.
    """
    crlf, blank = F.lit("\r\n"), F.lit("")
    payload = F.coalesce("found", F.lit(b""))
    sent = F.array_join(F.transform("headers", lambda h: F.concat(
        F.coalesce(h["name"], blank), F.lit(": "), F.coalesce(h["value"], blank), crlf)), "")
    status = F.coalesce(F.col("status").cast("string"), F.lit("000"))
    http = F.concat(F.lit("HTTP/1.1 "), status, crlf, F.coalesce(sent, blank), crlf)
    block = F.concat(F.encode(http, "UTF-8"), payload)
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:response:"),
                    F.col("record_id").cast("string"), F.lit(">\r\nWARC-Date: "),
                    F.date_format("stored_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), F.col("url"),
                    F.lit("\r\nWARC-Payload-Digest: "), payload_digest(payload), F.lit("\r\nContent-Length: "),
                    F.octet_length(block).cast("string"), F.lit("\r\n\r\n"))
    return with_payloads(records).select("record_id", F.concat(F.encode(head, "UTF-8"), block, F.lit(b"\r\n\r\n")).alias("record"))
