"""Writing pages as WARC 1.1 archives, with repeated payloads stored once."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    sha2,
    transform,
    translate,
    when,
)

from hitparade.llm.corpus import or_empty
from hitparade.sources.scratch import materialize

# The header in which a record carries the id of its page.
PAGE_ID_HEADER = "Page-ID"

# The name that the WARC 1.1 standard gives to revisits of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The digits that ``conv`` writes in base 32, and those of RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in upper-case base 32."""

    def in_base32(five_hex_digits: Column) -> Column:
        return lpad(conv(five_hex_digits, 16, 32), 4, "0")

    digits = transform(regexp_extract_all(sha1(payload), lit(".{5}"), 0), in_base32)
    return translate(array_join(digits, ""), _CONV_DIGITS, _BASE32_DIGITS)


def _record_id(page_id: str) -> Column:
    """A name-based UUID, so that a revisit can name its response and a retry writes the same."""
    name = md5(concat_ws(" ", page_id, "content"))
    groups = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name, groups, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """A start line, a line for each field that is not null, and an empty line."""
    lines = [concat(lit(f"{name}: "), lit(value)) for name, value in fields.items()]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record(captured_at: datetime) -> Column:
    is_revisit = expr("response_id IS NOT NULL AND NOT response_id <=> page_id")
    http_head = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": octet_length("html"),
        },
    )
    body = when(is_revisit, "").otherwise(col("html"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("html"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("response_id")),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": octet_length(http_head) + octet_length(body),
    }
    return concat(_format_header("WARC/1.1", fields), http_head, body)


def write_archives(
    pages: DataFrame,
    target: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one record for each ``(page_id, url, html)`` into the new folder ``target``.

    Each task writes one archive as a single gzip stream; ``normalise_archives`` makes it seekable.
    Of pages with the same payload of at least ``min_revisit_bytes``, that with the largest id is a
    response and the others revisit it. Payloads are matched by SHA-256, since SHA-1 can be forged.

    The payload is the whole html in UTF-8, and empty for a null. White space in a URL is escaped,
    and a missing URL becomes ``about:blank``. A null id is left out of the header. Repeated rows
    each get a record, and rows that tie for the largest id are all responses. Other columns are
    ignored, and an empty table gives an archive without records.
    """
    html = or_empty("html")
    rows = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        html.alias("html"),
        sha2(html, 256).alias("content"),
    )
    repeated = materialize(
        rows.filter(octet_length("html") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    records = rows.join(repeated, "content", "left").select(
        _record(captured_at or datetime.now(UTC)).alias("value")
    )
    records.write.option("zlib.compress.level", "BEST_SPEED").text(
        target, compression="gzip", lineSep="\r\n\r\n"
    )
