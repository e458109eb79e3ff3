"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon holds corpus terms with mid-range inverse document frequency (IDF), excluding stop words
and the typos that distinguish near-duplicates. A text's signature is the hash of its sorted,
distinct lexicon terms. A single edit can change it, so a fingerprint also includes signatures for
random subsets of the lexicon, and an edit affects only the subsets containing the edited terms:

- ``all`` is the whole lexicon.
- ``wide0`` etc. overlap and each cover 75% of it. Near-duplicates tend to match on one of them.
- ``0``, ``1`` etc. are disjoint and decrease in size. Texts of any length have some with only one
  or two terms, which still match after heavy edits, so similarity degrades gradually.

For texts with low lexicon coverage, the same signatures are computed from all their terms instead.

Each term is represented by a 63-bit hash, whose bits also determine subset membership.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    broadcast,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    greatest,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    when,
    xxhash64,
)

from hitparade.llm.corpus import quoted_column, hash128, or_empty
from hitparade.sources.scratch import materialize_counted

_WIDE_SUBSETS = 3
# Number of narrow subsets over which the subset size halves.
_SUBSETS_PER_HALVING = 12
# Narrow signatures are never used as standalone keys, so they are truncated to this many bits.
_NARROW_BITS = 24
_MAX_BROADCAST_TERMS = 2_000_000
# Minimum count and fraction of a text's terms in the lexicon. Below either, all its terms are used.
_MIN_KNOWN_TERMS = 5
_MIN_KNOWN_SHARE = 0.1


@dataclass(frozen=True)
class Lexicon:
    """A DataFrame with one hashed ``term`` per row, and its row count."""

    terms: DataFrame
    size: int


def _distinct_words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens. Empty text still yields one entry."""
    return array_distinct(split(lower(text), r"[^\p{L}\p{M}\p{N}]+"))


def _hash_term(word: str) -> Column:
    return shiftrightunsigned(xxhash64(word), 1)


def build_lexicon(
    documents: DataFrame, min_idf: float = 1.0, max_idf: float = 10.0
) -> Lexicon:
    """Build a lexicon of terms with an IDF between ``min_idf`` and ``max_idf``, inclusive.

    IDF is ``log(texts / texts with the term)``. Texts are deduplicated first, so exact duplicates
    cannot inflate document frequencies; null text is treated as empty. Near-duplicates count
    separately, so ``min_idf`` defaults to below ``log(3)`` to retain the words of a cluster that
    makes up a third of the texts. A qualifying term must occur in a fixed fraction of the texts,
    so the lexicon size stays bounded as the corpus grows.
    """
    texts = documents.select(or_empty("text").alias("text"))
    words = texts.distinct().select(
        explode(_distinct_words(F.col("text"))).alias("word")
    )
    doc_frequencies = (
        words.filter("word != ''").groupBy(_hash_term("word").alias("term")).count()
    )
    idf = log(texts.select(hash128(F.col("text"))).distinct().count() / F.col("count"))
    lexicon_terms = doc_frequencies.filter(idf.between(min_idf, max_idf)).select("term")
    return Lexicon(*materialize_counted(lexicon_terms))


def _wide_signatures() -> list[Column]:
    def build_signature(i: int) -> Column:
        subset = F.filter("terms", lambda term: shiftright(term, 2 * i) % 4 != 0)
        return when(
            F.size(subset) > 0, concat(lit(f"wide{i}:"), F.hex(xxhash64(subset)))
        )

    full_hash = when(F.size("terms") > 0, xxhash64("terms")).otherwise(
        xxhash64("content")
    )
    return [
        concat(lit("all:"), F.hex(full_hash)),
        *map(build_signature, range(_WIDE_SUBSETS)),
    ]


def _with_fingerprint(df: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from the sorted ``terms``.

    Narrow subsets are hash ranges, so each is a contiguous slice of the array.
    """
    subset_sql = f"int({_SUBSETS_PER_HALVING} * (63 - log2(term + 1D)))"
    slice_sql = (
        "slice(terms, first + 1, coalesce(get(firsts, n + 1), size(terms)) - first)"
    )
    hash_sql = f"hex(shiftrightunsigned(xxhash64({slice_sql}), {64 - _NARROW_BITS}))"
    index_if_start_sql = "(subset, n) -> if(subset = get(subsets, n - 1), NULL, n)"
    start_indices_sql = f"array_compact(transform(subsets, {index_if_start_sql}))"
    narrow_signatures = expr(
        f"transform(firsts, (first, n) -> concat(subsets[first], ':', {hash_sql}))"
    )
    return (
        df.withColumn("subsets", expr(f"transform(terms, term -> {subset_sql})"))
        .withColumn("firsts", expr(start_indices_sql))
        .withColumn(
            "fingerprint", concat_ws(" ", *_wide_signatures(), narrow_signatures)
        )
    )


def fingerprint_texts(
    texts: DataFrame, lexicon: Lexicon, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and a ``fingerprint`` of the full ``text`` for every row.

    A fingerprint is a list of ``subset:signature`` entries, omitting subsets in which the text has
    no terms. If fewer than five of a text's terms, or under 10%, are in the lexicon, all its terms
    are used. Only texts with no letters or digits fall back to a hash of their bytes.

    Null text is treated as empty. Duplicate rows each produce an output row, null keys are
    preserved, and other columns are ignored. Empty input produces empty output.

    Lexicons of up to two million terms are broadcast; larger ones use a shuffle join.
    """
    key_aliases = [f"key{i}" for i in range(len(keys))]
    words = texts.select(
        *(quoted_column(key).alias(alias) for key, alias in zip(keys, key_aliases)),
        hash128(or_empty("text")).alias("content"),
        or_empty("text").alias("text"),
    ).select(
        *key_aliases,
        "content",
        posexplode(_distinct_words(F.col("text"))).alias("place", "word"),
    )
    lexicon_df = (
        broadcast(lexicon.terms)
        if lexicon.size <= _MAX_BROADCAST_TERMS
        else lexicon.terms
    )
    unknown_term = when(expr("term IS NULL AND word != ''"), _hash_term("word"))
    all_terms = concat("known", "others")
    min_known = greatest(lit(_MIN_KNOWN_TERMS), _MIN_KNOWN_SHARE * F.size(all_terms))
    signature_terms = when(F.size("known") >= min_known, F.col("known")).otherwise(
        all_terms
    )
    term_sets = (
        words.join(lexicon_df, _hash_term("word") == F.col("term"), "left")
        .groupBy("content", *key_aliases)
        .agg(
            collect_set("term").alias("known"),
            collect_set(unknown_term).alias("others"),
            expr("count_if(place = 0) AS copies"),
        )
        .withColumn("terms", sort_array(signature_terms))
    )
    copy_number = expr("explode(sequence(1, copies))")
    exploded_df = _with_fingerprint(term_sets).withColumn("copy", copy_number)
    return exploded_df.select(*key_aliases, "fingerprint").toDF(*keys, "fingerprint")


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the fraction of subsets present in either fingerprint whose signatures match.

    The result is null if either fingerprint is null.
    """
    signatures = [split(col, " ") for col in (fingerprint, other)]
    subsets = [
        regexp_extract_all(col, lit(r"(\w+):\w+")) for col in (fingerprint, other)
    ]
    return array_size(array_intersect(*signatures)) / array_size(array_union(*subsets))
