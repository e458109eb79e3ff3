"""Tests each pipeline stage against injected cases. The insult and secret token are synthetic."""

from collections import defaultdict

import numpy as np

import corpus_pipeline
from hitparade.llm.corpus import SCHEMAS
from hitparade.sources.scratch import materialize
from tests.building import make_df
from tests.llm.building import EDGE_CASE_ROWS, prose, with_conflicting_columns

CLEAN_DOCS = {n: prose(n, 100) for n in range(10, 60)}
TOXIC_DOCS = {n: f"{prose(n)} You zorgling!" for n in range(60, 80)}
SECRET_LEAK_TEMPLATE = 'The token = "{}" leaked.'
INJECTED_DOCS = {
    80: CLEAN_DOCS[10],
    81: f"{CLEAN_DOCS[11]} more",
    82: SECRET_LEAK_TEMPLATE.format("9f3c07b1e45d28a6c0b7" * 2),
}


def write_corpus(spark, data_dir, rows):
    doc_rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows]
    label_rows = [
        (doc_id, None, int(doc_id in TOXIC_DOCS)) for doc_id, _ in rows if doc_id != 79
    ]
    for name, table_rows in ("documents", doc_rows), ("labels", label_rows):
        make_df(spark, SCHEMAS[name], table_rows).coalesce(2).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path, token_ids):
    rows = [*EDGE_CASE_ROWS, *(CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items()]
    docs = with_conflicting_columns(write_corpus(spark, tmp_path, rows))
    expected_dtypes = docs.dtypes
    expected_ids = {doc_id for doc_id, _ in rows}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), removed_ids in zip(
        filters, [set(TOXIC_DOCS), {2, 80}, {3, 81}, set()], strict=True
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)))
        expected_ids = expected_ids - removed_ids
        output_rows = docs.collect()
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in output_rows} == expected_ids
        )
    assert all(row.n_chars == len(row.text or "") for row in output_rows)

    packed_tokens = defaultdict(list)
    for piece in pack(spark, docs, str(tmp_path)).orderBy("start").collect():
        packed_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert packed_tokens.keys() == expected_ids
    for doc_id, text in (
        CLEAN_DOCS
        | {1: "", 4: EDGE_CASE_ROWS[4][1], 82: SECRET_LEAK_TEMPLATE.format("[SECRET]")}
    ).items():
        assert packed_tokens[doc_id] == [*token_ids(text), 1]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
