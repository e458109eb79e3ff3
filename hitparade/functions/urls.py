"""URL parsing helpers. Input is never trimmed, and only ``form_decode`` decodes it."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from hitparade.functions.lines import decode_utf8


def path_segments(url: Column | str) -> Column:
    """Return the non-empty path segments before the first ``?`` or ``#``."""
    path = substring_index(substring_index(url, "?", 1), "#", 1)
    return array_remove(split(path, "/"), "")


def query_parameters(url: Column | str) -> Column:
    """Return the non-empty ``name=value`` pairs of the query string."""
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return array_remove(split(query, "&"), "")


def form_decode(text: Column) -> Column:
    """Decode ``+`` and ``%XX`` once. Malformed escapes are kept; invalid UTF-8 becomes U+FFFD."""
    plus_decoded = replace(text, lit("+"), lit(" "))
    tokens = regexp_extract_all(plus_decoded, lit("%[0-9A-Fa-f]{2}|%|[^%]+"), 0)

    def to_hex(token: Column) -> Column:
        return when(token.like(r"\%__"), token.substr(2, 2)).otherwise(F.hex(token))

    decoded = decode_utf8(unhex(array_join(transform(tokens, to_hex), "")))
    return when(text.contains("%"), decoded).otherwise(plus_decoded)


def join_path(segments: Column) -> Column:
    """Join segments into an absolute path. An empty array yields ``/``."""
    return concat(lit("/"), array_join(segments, "/"))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only ASCII letters, so the result is locale-independent."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def route(url: Column | str) -> Column:
    """Normalize a URL to a route template: ``//Shop/item/42?ref=x`` becomes ``/shop/item/{id}``."""
    path = ascii_lower(join_path(path_segments(url)))
    return regexp_replace(path, r"/[0-9]+(?=/|\z)", "/{id}")
