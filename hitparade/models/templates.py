"""Learning route templates such as ``/catalog/item/{id}?nonce={token}`` from raw URLs.

Fixed rules cannot tell ``/archive/2023`` from ``/item/2023``, but the log can: a place in a URL is
a variable if a long tail of different values of one kind holds a real share of its traffic. Values
that stand far above that tail are pages of their own, however much junk is requested beside them.
A segment's place is its depth and the segment before it, and a parameter's place is its name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    inline_outer,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from hitparade.functions.urls import ascii_lower, path_segments, query_parameters
from hitparade.operators.counting import count_by_window
from hitparade.operators.ranking import top_n
from hitparade.sources.scratch import materialize, materialize_measured

_POSITION_KEY = ["depth", "context", "kind"]
_NAME_PLACEHOLDER = "{name}"
_EXTENSION_PATTERN = r"\.[a-z]{2,5}"

# A value stays literal if it has at least this multiple of the top tail value's hits.
_OUTLIER_FACTOR = 20


def _infer_placeholder(value: Column) -> Column:
    """Return ``{id}`` for numbers, ``{token}`` for long hex or text with a digit, else ``{name}``.

    IDs and tokens keep their file extension.
    """
    extension = regexp_extract(value, rf"{_EXTENSION_PATTERN}\z", 0)
    return (
        when(
            value.rlike(rf"\A[0-9]+({_EXTENSION_PATTERN})?\z"),
            concat(lit("{id}"), extension),
        )
        .when(value.rlike(r"[0-9]|\A[a-f]{8,}\z"), concat(lit("{token}"), extension))
        .otherwise(_NAME_PLACEHOLDER)
    )


def _explode_url_parts(urls: DataFrame) -> DataFrame:
    """Return one row per URL segment and parameter, with its position; parameters have depth 0."""

    def parse_segment(value: Column, index: Column) -> Column:
        parent = coalesce(get("masked", index - 1), lit(""))
        return struct(
            (index + 1).alias("depth"),
            when(_infer_placeholder(parent) == _NAME_PLACEHOLDER, parent)
            .otherwise(_infer_placeholder(parent))
            .alias("context"),
            _infer_placeholder(value).alias("kind"),
            value.alias("value"),
        )

    def parse_parameter(parameter: Column) -> Column:
        return struct(
            lit(0).alias("depth"),
            regexp_extract(parameter, r"\A[^=]*=", 0).alias("context"),
            lit("{token}").alias("kind"),
            regexp_replace(parameter, r"\A[^=]*=", "").alias("value"),
        )

    parts = concat(
        transform("segments", parse_segment),
        transform(query_parameters("url"), parse_parameter),
    )
    return urls.select("url", "hits", inline_outer(parts))


def _find_variable_positions(
    parts: DataFrame, min_values: int, min_names: int, tail_share: float
) -> DataFrame:
    """Return the variable positions, each with the ``literals`` to leave unmasked.

    The tail starts at rank ``min_values`` (``min_names`` for names), so only higher-ranked values
    can stay literal.
    """
    value_counts = parts.groupBy(*_POSITION_KEY, "value").agg(
        F.sum("hits").alias("hits")
    )
    position_totals = value_counts.groupBy(*_POSITION_KEY).agg(
        F.sum("hits").alias("place_hits")
    )
    tail_rank = when(col("kind") == _NAME_PLACEHOLDER, min_names).otherwise(min_values)
    outliers = expr(
        f"filter(busiest, each -> each.hits >= {_OUTLIER_FACTOR} * tail_hits)"
    )
    literal_hits = expr("aggregate(literals.hits, 0L, (total, hits) -> total + hits)")
    return (
        top_n(value_counts, max(min_values, min_names), _POSITION_KEY, key="value")
        .groupBy(*_POSITION_KEY)
        .agg(
            collect_list(struct("value", "hits")).alias("busiest"),
            F.max(when(col("rank") == tail_rank, col("hits"))).alias("tail_hits"),
        )
        .filter("tail_hits IS NOT NULL")
        .withColumn("literals", outliers)
        .join(position_totals, _POSITION_KEY)
        .filter(literal_hits <= (1 - tail_share) * col("place_hits"))
        .select(*_POSITION_KEY, col("literals.value").alias("literals"))
    )


def _mask_variables(parts: DataFrame, variables: DataFrame) -> DataFrame:
    """Return each URL's ``masked`` segments and ``parameters``, with placeholders for variables."""
    placeholder = when(~array_contains("literals", col("value")), col("kind"))
    return (
        parts.join(variables, _POSITION_KEY, "left")
        .withColumn("text", coalesce(placeholder, "value"))
        .groupBy("url", "hits")
        .agg(
            expr(
                "sort_array(collect_list(if(depth > 0, (depth, text), NULL))).text AS masked"
            ),
            expr(
                "sort_array(collect_set(if(depth = 0, context || text, NULL))) AS parameters"
            ),
        )
    )


def learn_templates(
    counts: DataFrame,
    min_values: int = 8,
    min_names: int = 200,
    tail_share: float = 0.05,
) -> DataFrame:
    """Map each URL in ``(url, hits)`` to its ``template``.

    A position is a variable if its tail accounts for at least ``tail_share`` of its hits. A tail
    requires ``min_values`` distinct numbers, tokens or parameter values, or ``min_names`` plain
    names. Case, redundant slashes and parameter order are ignored. When a name position is found to
    be a variable, its child positions are merged and re-evaluated.
    """
    segments = path_segments(ascii_lower("url"))
    urls = counts.withColumn("masked", segments)
    name_variable_count = 0
    while True:
        parts = materialize(_explode_url_parts(urls.withColumn("segments", segments)))
        variables, metrics = materialize_measured(
            _find_variable_positions(parts, min_values, min_names, tail_share),
            named=count_if(col("kind") == _NAME_PLACEHOLDER),
        )
        urls = _mask_variables(parts, variables)
        if metrics["named"] <= name_variable_count:
            break
        name_variable_count = metrics["named"]
    query = "nullif(array_join(parameters, '&'), '')"
    return urls.selectExpr(
        "url", f"concat_ws('?', '/' || array_join(masked, '/'), {query}) AS template"
    )


def top_templates(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` templates per hour, with a distinct URL count and an example URL."""
    hourly_counts = count_by_window(events)
    templates = learn_templates(
        hourly_counts.groupBy("url").agg(F.sum("hits").alias("hits"))
    )
    template_counts = (
        hourly_counts.join(templates, "url")
        .groupBy("window_end", "template")
        .agg(
            F.sum("hits").alias("hits"),
            count("*").alias("urls"),
            F.max(struct("hits", "url"))["url"].alias("example_url"),
        )
    )
    return top_n(template_counts, n, key="template")
