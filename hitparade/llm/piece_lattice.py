"""Lattice-based subword segmentation using only Spark SQL joins and higher-order functions.

Joining a word's substrings to the piece table gives the edges of its lattice. The Viterbi algorithm
runs as a fold over the edges, sorted by end position, and tracks the best path to each position.

For a unigram model, the best path has the highest total score. BPE scores only define merge order,
so maximising their sum would not reproduce the model's output. Instead, the BPE segmentation is the
unique path on which every pair of adjacent pieces is unchanged when encoded in isolation. The same
fold finds this path by allowing only transitions between edges that satisfy that condition.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hitparade.llm.piece_model import get_byte_ids, is_bpe, build_piece_table
from hitparade.sources.scratch import materialize_counted

# Each word's edges take about 5 KB.
_WORDS_PER_TASK = 15_000

# SentencePiece scores an unknown character this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0


def _no_boundary_merge_sql(left_index: str, right_index: str) -> str:
    """Build a SQL check that no merge crosses the boundary of two edges before both are complete.

    A crossing edge joins the left edge's last symbol to the right edge's first symbol. It is merged
    if both symbols exist at the same time and it outranks a merge required during that interval.
    Ties go to the leftmost merge. It ends inside the right edge, so it sorts between the two edges.
    """

    def symbol_lifetime_sql(lifetimes: str, length: str) -> list[str]:
        return [f"get({lifetimes}, 3 * ({length}) - {offset})" for offset in (3, 2, 1)]

    tail_from, tail_until, tail_max_rank = symbol_lifetime_sql(
        "former.tails", "former.stop - across.start"
    )
    head_from, head_until, head_max_rank = symbol_lifetime_sql(
        "latter.heads", "across.stop - former.stop"
    )
    edges_between = f"slice(edges, {left_index} + 2, {right_index} - {left_index} - 1)"
    return f"""{right_index} = {left_index} + 1 OR exists(array(edges[{left_index}]), former ->
        exists(array(edges[{right_index}]), latter -> exists({edges_between}, across ->
            across.stop > former.stop AND across.start < former.stop
            AND across.start >= former.start
            AND if({tail_until} <= {head_until},
                across.rank < {tail_max_rank},
                across.rank <= {head_max_rank})
            AND {tail_from} <= {head_until} AND {head_from} < {tail_until}
    ))) IS NOT TRUE"""


def _viterbi_forward_sql(model: ModelProto) -> str:
    """Build SQL for the backpointers: the best path's last edge index at each position from 1.

    Spark copies the accumulator at every step, so it holds only indices and, if needed, scores.
    Fields are read from individual edges because a column like ``edges.stop`` would be rebuilt on
    every access.
    """
    start = "edges[place].start"
    stop = "edges[place].stop"
    if is_bpe(model):
        # Exactly one edge is valid, so the last candidate, a single character, needs no check.
        no_boundary_merge = _no_boundary_merge_sql(f"best[{start} - 1]", "place")
        is_valid_edge = f"{start} = 0 OR {start} = size(best) OR {no_boundary_merge}"
        return f"""aggregate(
            sequence(0, size(edges) - 1),
            cast(array() AS ARRAY<INT>),
            (best, place) -> if(size(best) < {stop} AND ({is_valid_edge}), best || array(place), best))"""
    path_score = f"coalesce(get(best, {start} - 1).total, 0F) + edges[place].score"
    return f"""aggregate(
        sequence(0, size(edges) - 1),
        cast(array() AS ARRAY<STRUCT<total: FLOAT, place: INT>>),
        (best, place) -> if(
            size(best) < {stop} OR {path_score} > best[{stop} - 1].total,
            slice(best, 1, {stop} - 1) || array(struct({path_score} AS total, place AS place)),
            best),
        best -> best.place)"""


def _backtrack_ids_sql(backpointers: str, model: ModelProto) -> str:
    """Build SQL that backtracks to collect piece ids, with byte fallback for unknown characters."""
    edge = "edges[place]"
    byte_fallback = f"""transform(
        regexp_extract_all(hex(substr(word, {edge}.stop, 1)), '..', 0),
        digits -> array({", ".join(map(str, get_byte_ids(model)))})[int(conv(digits, 16, 10))])"""
    return f"""aggregate(
        reverse({backpointers}),
        struct(length(word) AS at, cast(array() AS ARRAY<INT>) AS ids),
        (trace, place) -> if(
            {edge}.stop = trace.at,
            struct(
                {edge}.start AS at,
                concat(nvl2({edge}.id, array({edge}.id), {byte_fallback}), trace.ids) AS ids),
            trace),
        trace -> trace.ids)"""


def segment_words(words: DataFrame, model: ModelProto) -> DataFrame:
    """Add the piece ``ids`` to distinct rows with a short, non-empty and normalised ``word``.

    The piece table's size is fixed by the model, so it is broadcast. Words are repartitioned first,
    into partitions small enough that their edges are aggregated in memory and never shuffled.
    """
    words, num_words = materialize_counted(words)
    piece_table = build_piece_table(model)
    max_piece_length = max(map(len, piece_table["piece"].to_pylist()))
    unknown_score = (
        0 if is_bpe(model) else min(piece_table["score"].to_pylist()) - _UNKNOWN_PENALTY
    )
    pieces = words.sparkSession.createDataFrame(piece_table)
    edge = f"""struct(
        stop, start, id, coalesce(score, float({unknown_score})) AS score, rank, heads, tails)"""
    return (
        words.repartition(1 + num_words // _WORDS_PER_TASK, "word")
        .withColumn("start", expr("explode(sequence(0, length(word) - 1))"))
        .withColumn(
            "stop",
            expr(
                f"explode(sequence(start + 1, least(start + {max_piece_length}, length(word))))"
            ),
        )
        .withColumn("piece", expr("substr(word, start + 1, stop - start)"))
        .join(broadcast(pieces), "piece", "left")
        .filter("id IS NOT NULL OR stop = start + 1")
        .groupBy(*words.columns)
        .agg(expr(f"sort_array(collect_list({edge})) AS edges"))
        .selectExpr(
            *words.columns,
            f"{_backtrack_ids_sql(_viterbi_forward_sql(model), model)} AS ids",
        )
    )
