"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates. A forest trained on labelled findings then scores each one
on its length, character transitions, dictionary word coverage, document path and surrounding
context. The forest is compiled to a SQL expression, so a scan runs in the JVM.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sha2,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from hitparade.llm.corpus import bounded_sample, hash128, or_empty, row_key

# Common words in identifiers, placeholders and weak passwords.
DICTIONARY = """
    access account admin api application auth builder cache change class client config connection
    content controller create data default demo dummy enter env error example factory fake false
    field file get handler here hidden http index info insert item key list local login manager
    message module name none null object optional pass password path placeholder private provider
    public read redacted replace request required response sample secret server service session set
    settings source static string system temp test text the this todo token true type update user
    value version with word write your
""".split()

# Substrings of field names that indicate secret and non-secret values, respectively.
_SECRET_NAME_PATTERN = "pass|pwd|secret|token|key|auth|credential"
_NON_SECRET_NAME_PATTERN = (
    "sha|md5|hash|digest|checksum|commit|etag|integrity|uuid|id|public|base64|example"
)
# Credential prefixes used by well-known services.
_ISSUER_PREFIX_PATTERN = r"A[KS]IA|gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|eyJ|-----BEGIN"
# Substrings of paths that indicate sample or generated content, and production configuration.
_SAMPLE_PATH_PATTERN = r"test|spec|example|sample|fixture|mock|docs?/|readme|lock"
_CONFIG_PATH_PATTERN = r"\.env|config|setting|secret|credential|deploy|prod"

_CANDIDATE_PATTERN = rf"""(?x) (?<![\p{{L}}\p{{N}}]) (?:
      -----BEGIN\ [A-Z\ ]{{0,20}}PRIVATE\ KEY[A-Z\ ]{{0,10}}-----
      (?: (?:[^-]++|-(?!----))*+ -----END[A-Z\ ]++----- | (?:\s++[A-Za-z0-9+/=]{{20,}}+)++ )
    | (?<=[=:]\ {{0,2}}["']?) (?<=(?i:{_SECRET_NAME_PATTERN})\w{{0,20}}["']?\ {{0,2}}[=:]\ {{0,2}}["']?)
      [^\s"',;&]{{5,}}[^\s"',;&.]
    | (?<=:) (?<=://[^\s:/@]{{1,64}}:) [^\s@/]{{3,256}}+ (?=@)
    | [A-Za-z0-9_][A-Za-z0-9+/_-]{{15,}}+ (?:\.[A-Za-z0-9_-]{{16,}}+){{0,2}} ={{0,2}}
)"""

# Size of the context window on each side of a candidate, in characters.
_CONTEXT_CHARS = 40
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


@dataclass(frozen=True)
class SecretForest:
    """Decision trees as SQL over a feature struct ``f``; each returns 1 for a secret, else 0."""

    trees: tuple[str, ...]


def _extract_features(
    value: Column, before: Column, after: Column, path: Column
) -> Column:
    length = greatest(F.length(value), lit(1))

    def match_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    run_count = regexp_count(value, lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"))
    distinct_chars = array_distinct(regexp_extract_all(value, lit("(?s)."), 0))
    before = right(before, lit(_CONTEXT_CHARS))
    after = F.left(after, lit(_CONTEXT_CHARS))
    features = {
        "length": length,
        "transitions": (run_count - 1) / length,
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "variety": size(distinct_chars) / least(length, lit(16)),
        "dictionary": match_ratio(
            "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))
        ),
        "has_issuer": value.rlike(f"^(?:{_ISSUER_PREFIX_PATTERN})"),
        "is_template": value.rlike(r"^[$<{%\[]|[(\[]$|\)$"),
        "in_sample": path.rlike(f"(?i){_SAMPLE_PATH_PATTERN}"),
        "in_settings": path.rlike(f"(?i){_CONFIG_PATH_PATTERN}"),
        "is_assigned": before.rlike(r"""(?i)(?:[=:]|bearer|basic| is) *["']?$"""),
        "in_login": before.rlike(r"://[^\s/]+:$") & after.startswith("@"),
        "secret_name": before.rlike(
            rf"(?i)(?:{_SECRET_NAME_PATTERN}|bearer)\w*\W*(?:\w+\W+)?$"
        ),
        "harmless_name": before.rlike(
            rf"(?i)(?<![a-z])(?:{_NON_SECRET_NAME_PATTERN})(?![a-z])\w*\W*$"
        ),
        "harmless_remark": after.rlike(
            r"(?i)^[^\n]*\b(?:example|dummy|fake|placeholder)\b"
        ),
    }
    return struct(
        *(feature.cast("double").alias(name) for name, feature in features.items())
    )


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree of a decision tree's ``toDebugString`` to nested SQL conditions."""
    line = next(lines).strip()
    if not (split := _TREE_SPLIT_PATTERN.fullmatch(line)):
        return str(round(float(line.removeprefix("Predict: "))))
    left = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if(f.{feature_names[int(split[1])]} <= {split[2]}D, {left}, {_tree_to_sql(lines, feature_names)})"


def train_secret_forest(
    findings: DataFrame,
    num_trees: int = 21,
    max_depth: int = 10,
    max_findings: int = 100_000,
) -> SecretForest:
    """Train on up to ``max_findings`` labelled ``(path, before, value, after, is_secret)`` rows.

    ``before`` and ``after`` are the context around ``value``; null strings are treated as empty.
    Unlabelled findings are ignored. With no labels at all, every candidate is classified as a secret.
    """
    input_cols = ("value", "before", "after", "path")
    sample = bounded_sample(
        findings.filter("is_secret IS NOT NULL"), max_findings, *input_cols
    )
    features = inline(array(_extract_features(*map(or_empty, input_cols))))
    examples = sample.select(features, expr("double(is_secret) AS label"))
    feature_names = examples.columns[:-1]
    vectors = (
        VectorAssembler(inputCols=feature_names, outputCol="features")
        .transform(examples)
        .persist()
    )
    try:
        if not vectors.count():
            return SecretForest(("1",))
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.4", seed=1
        ).fit(vectors)
    finally:
        vectors.unpersist()
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(
        tuple(_tree_to_sql(lines, feature_names) for lines in tree_dumps)
    )


def _with_scores(
    df: DataFrame, candidates: Column, path: Column, forest: SecretForest
) -> DataFrame:
    """Return each input ``row`` with its ``(before, value, after)`` ``candidates`` and ``scores``.

    Features are bound inside a lambda, so each is computed once however many trees reference it.
    """

    def featurise(candidate: Column) -> Column:
        features = _extract_features(
            candidate["value"], candidate["before"], candidate["after"], col("path")
        )
        return when(candidate["value"].isNotNull(), features)

    score_sql = f"({' + '.join(forest.trees)}) / {len(forest.trees)}D"
    return (
        df.select(
            struct("*").alias("row"), candidates.alias("candidates"), path.alias("path")
        )
        .select(
            "row", "candidates", transform("candidates", featurise).alias("features")
        )
        .withColumn(
            "scores", expr(f"transform(features, f -> nvl2(f, {score_sql}, 0D))")
        )
    )


def _candidate_struct(gap: Column, value: Column) -> Column:
    """Build a struct of a value, the ``gap`` before it, and the head and tail of both combined."""
    segment = concat_ws("", gap, value)
    return struct(
        gap.alias("gap"),
        value.alias("value"),
        F.left(segment, lit(_CONTEXT_CHARS)).alias("head"),
        right(segment, lit(_CONTEXT_CHARS)).alias("tail"),
    )


def _add_context(pieces: Column) -> Column:
    """Add the context ``before`` and ``after`` each piece's value, including other candidates.

    A long key name is itself a candidate, so using only the gap would miss it. Values are never
    empty, so ``_CONTEXT_CHARS`` pieces always fill a context window. Slicing the text by offset
    instead would rescan it for every candidate.
    """
    width = lit(_CONTEXT_CHARS)

    def with_context(piece: Column, index: Column) -> Column:
        lookback = least(index, width)
        preceding = array_join(
            F.slice(pieces, index - lookback + 1, lookback)["tail"], ""
        )
        following = array_join(F.slice(pieces, index + 2, width)["head"], "")
        return struct(
            piece["gap"].alias("gap"),
            right(concat(preceding, piece["gap"]), width).alias("before"),
            piece["value"].alias("value"),
            F.left(following, width).alias("after"),
        )

    return transform(pieces, with_context)


def _scan_documents(
    documents: DataFrame, forest: SecretForest, path: str | None
) -> DataFrame:
    """Extract and score candidates. The last has a null value and the trailing text as ``gap``."""

    def zip_with_values(gaps: Column) -> Column:
        values = when(
            size(gaps) > 1, regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
        )
        return zip_with(gaps, coalesce(values, array()), _candidate_struct)

    pieces = transform(
        array(F.split(or_empty("text"), _CANDIDATE_PATTERN)), zip_with_values
    )
    candidates = transform(pieces, _add_context)[0]
    return _with_scores(
        documents, candidates, or_empty(path) if path else lit(""), forest
    )


def score_findings(findings: DataFrame, forest: SecretForest) -> DataFrame:
    """Score any scanner's findings, in the training schema, by the fraction of positive votes."""
    fields = (or_empty(name).alias(name) for name in ("before", "value", "after"))
    candidates = array(struct(*fields))
    scored = _with_scores(findings.drop("score"), candidates, or_empty("path"), forest)
    return scored.selectExpr("row.*", "scores[0] AS score")


def find_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(doc_id, start, length, score, secret_sha256)`` for each secret in the full texts.

    ``start`` is a zero-based code point offset. ``score`` is the fraction of trees that predict a
    secret, and ``threshold`` is inclusive. The plaintext secret is not returned. ``path`` names the
    column holding each document's source path; nulls in it are treated as empty paths.

    Null and empty texts have no findings, and duplicate rows each get their own. Other columns are
    ignored, and empty input produces an empty result.
    """
    source_path = or_empty(path) if path else lit("")
    key = hash128(concat(row_key(), source_path.cast("binary")))
    keyed_docs = documents.select(
        "doc_id", "text", key.alias("key"), source_path.alias("path")
    )
    spans = (
        _scan_documents(keyed_docs, forest, "path")
        .select(
            "row.key", "row.doc_id", arrays_zip("candidates", "scores").alias("scored")
        )
        .select("key", "doc_id", posexplode_outer("scored"))
        .filter("col.candidates.value IS NOT NULL")
        .groupBy(
            "key",
            "doc_id",
            "pos",
            F.length("col.candidates.gap").alias("gap"),
            F.length("col.candidates.value").cast("long").alias("length"),
            col("col.scores").alias("score"),
            sha2("col.candidates.value", 256).alias("secret_sha256"),
        )
        .agg(count("*").alias("copies"))
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key").orderBy("pos")
    )
    return (
        spans.withColumn("start", end - col("length"))
        .filter(col("score") >= threshold)
        .withColumn("copy", expr("explode(sequence(1, copies))"))
        .select("doc_id", "start", "length", "score", "secret_sha256")
    )


def redact_secrets(
    documents: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret that ``find_secrets`` detects with ``replacement``, without a shuffle.

    All rows and columns are otherwise unchanged, including null texts.
    """

    def redact_candidate(candidate: Column, score: Column) -> Column:
        is_secret = candidate["value"].isNotNull() & (score >= threshold)
        value = when(is_secret, replacement).otherwise(candidate["value"])
        return concat_ws("", candidate["gap"], value)

    redacted = array_join(zip_with("candidates", "scores", redact_candidate), "")
    row = col("row")
    columns = [
        (when(row[name].isNotNull(), redacted) if name == "text" else row[name]).alias(
            name
        )
        for name in documents.columns
    ]
    return _scan_documents(documents, forest, path).select(columns)
