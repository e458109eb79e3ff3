"""Tests the Kafka and search index connectors without live servers. All names are fictional."""

import json
from unittest.mock import Mock
from uuid import uuid4

import pytest

from hitparade.jobs.ingest import resume_consumer_group
from hitparade.operators.reports import build_queued_documents
from hitparade.sources import scratch
from hitparade.sources.folders import Folder
from hitparade.sources.search_index import BulkWriteError, FolderIndex, HttpIndex
from hitparade.sources.tables import SCHEMAS
from hitparade.sources.topics import (
    FolderTopic,
    KafkaTopic,
    decode_lines,
    encode_records,
    from_kafka_records,
)
from tests.building import (
    BASE_TIME_MS,
    timestamp_at,
    make_df,
    lines,
    collect_sorted,
    us,
)


def queue(spark, *rows):
    return build_queued_documents(
        make_df(spark, SCHEMAS["report_documents"], rows), now=timestamp_at(7)
    )


def make_stub_index(*results):
    """Build an ``HttpIndex`` whose bulk requests always return the given item results."""
    response = json.dumps({"items": [{"index": result} for result in results]}).encode()
    return HttpIndex("http://search.example", post=lambda *request: response)


def test_kafka_options_can_be_overridden():
    topic = KafkaTopic(None, "broker.example:9092", "feed", options={"kafka.acks": "0"})
    assert topic.read_options().items() >= {
        ("subscribe", "feed"),
        ("startingOffsets", "latest"),
    }
    assert topic.write_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "feed",
        "kafka.acks": "0",
    }


def test_kafka_resumes_from_last_commit_and_defaults_to_latest_offset(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KafkaTopic, "stream", KafkaTopic.read_options)
    commit_history = [
        ("g", "feed", 0, 9, 1),
        ("g", "feed", 0, 4, 2),
        ("g", "feed", 2, 7, 1),
    ]
    commits = make_df(
        spark, SCHEMAS["offset_commits"], [*commit_history, ("other", "feed", 1, 5, 3)]
    )
    topic = KafkaTopic(spark, "broker.example:9092", "feed", partitions=4)
    starting_offsets = resume_consumer_group(
        topic, commits, "g", timestamp_at(0), str(tmp_path)
    )["startingOffsets"]
    assert json.loads(starting_offsets) == {"feed": {"0": 4, "1": -1, "2": 7, "3": -1}}
    assert topic.starting_at({}).start == "latest"


def test_folder_topic_offsets_increase_with_or_without_stored_next_offset(
    spark, tmp_path
):
    topic = FolderTopic(spark, str(tmp_path), "feed")
    for texts in ["a"], [], ["b"]:
        topic.publish(encode_records(lines(spark, *texts)))
    Folder(spark, topic.path).write_text("_next-offset-feed", "")
    topic.publish(encode_records(lines(spark, "c")))
    published = collect_sorted(topic.read().select("msg_offset", "msg_value"))
    assert published == [(0, b"a"), (1, b"b"), (2, b"c")]


def test_lines_round_trip_through_kafka_records(spark):
    records = encode_records(lines(spark, "", " /话题 ", None)).selectExpr(
        "*",
        "'feed' AS topic",
        "3 AS partition",
        "9L AS offset",
        "timestamp_millis(1) AS timestamp",
    )
    messages = from_kafka_records(records)
    assert messages.dtypes == make_df(spark, SCHEMAS["topic_messages"], []).dtypes
    decoded = decode_lines(messages).select("msg_key", "line")
    assert collect_sorted(decoded) == [(None, None), (None, ""), (None, " /话题 ")]


def test_executors_post_one_bulk_entry_per_document(spark, tmp_path):
    def fake_post(url, body, headers):
        assert url == "http://search.example/_bulk"
        assert headers["Content-Type"] == "application/x-ndjson" and body.endswith(
            b"\n"
        )
        (tmp_path / uuid4().hex).write_bytes(body)
        return json.dumps(
            {"items": [{"index": {"status": 201}}] * (body.count(b"\n") // 2)}
        )

    documents = queue(
        spark,
        (1, "site", "old", timestamp_at(0), timestamp_at(1)),
        (2, "site", '"时"\n', timestamp_at(0), timestamp_at(1)),
    )
    HttpIndex("http://search.example/", mapping_types=True, post=fake_post).upsert(
        documents
    )
    [body] = [path.read_bytes() for path in tmp_path.iterdir()]
    action, source = map(json.loads, body.splitlines())
    assert action["index"] == {
        "_index": "site",
        "_type": "url",
        "_id": str(BASE_TIME_MS),
        "version": us(1),
        "version_type": "external_gte",
    }
    assert source == {"data": '"时"\n', "create_time": "2024-01-01T00:00:00Z"}


def test_bulk_write_fails_on_rejected_or_missing_items_but_ignores_version_conflicts():
    make_stub_index({"status": 201}, {"status": 409, "error": "conflict"}).send(
        ["a", "b"]
    )
    with pytest.raises(BulkWriteError, match="queue is full"):
        make_stub_index(
            {"status": 201}, {"status": 429, "error": "queue is full"}
        ).send(["a", "b"])
    with pytest.raises(BulkWriteError, match="sent 2 documents, got 1"):
        make_stub_index({"status": 201}).send(["a", "b"])


def test_folder_index_keeps_latest_version_on_out_of_order_upserts(spark, tmp_path):
    newer = (2, "site", None, timestamp_at(0), timestamp_at(5))
    older = (1, "site", "text", timestamp_at(0), timestamp_at(5))
    undated = (3, "site", "text", None, timestamp_at(0))
    for batch in [newer, undated], [older, undated]:
        FolderIndex(spark, str(tmp_path)).upsert(queue(spark, *batch))
    assert collect_sorted(FolderIndex(spark, str(tmp_path)).read()) == [
        ("site", str(BASE_TIME_MS), "url", None, us(0)),
        ("site", "r3", "url", "text", us(7)),
    ]


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch.scratch_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_drop_materialized_deletes_table_but_ignores_derived_dataframes(spark):
    materialized_df = scratch.materialize(spark.range(3))
    data_file = Folder(spark, materialized_df.inputFiles()[0])
    scratch.drop_materialized(materialized_df.select("id"))
    assert data_file.exists()
    scratch.drop_materialized(materialized_df)
    assert not data_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(cluster_session, "test")
