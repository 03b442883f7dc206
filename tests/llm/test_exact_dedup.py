"""Test streaming deduplication against a group-by across batches, restarts and hash collisions."""

from collections import defaultdict
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stockwright.llm import exact_dedup
from stockwright.llm.exact_dedup import ExactDeduplicator, drop_exact_duplicates, sha256
from stockwright.operators.joins import broadcast_if_small
from stockwright.sources.tables import AppendTable
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_DOCS, make_documents_df, ascii_lower
from tests.support import assert_same_rows, get_executed_plan, settings, stopping_at

ROWS = [
    *EDGE_CASE_DOCS,
    (20, "ONE"),
    (21, "One "),
    (22, "ärger im Büro"),
    (23, "Ärger im Büro"),
    (24, "ÄRGER IM BüRO"),
    (25, LONG_TEXT.upper()),
    (26, LONG_TEXT[:-1] + "#"),
    (27, "This one has no id at all"),
    *((1000 + n, "A text with very many copies") for n in range(900)),
]


def colliding(text):
    """Return a deliberately weak digest to force hash collisions."""
    return (F.length(text) % 3).cast("string")


def expected_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids_by_text[ascii_lower(text)].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids, 1)
    ]


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_duplicate_groups_are_exact_across_restarts_for_any_digest(
    spark, tmp_path, digest
):
    rows = Random(6).sample(ROWS, len(ROWS))
    input_dir = tmp_path / "in box+1"
    input_dir.mkdir()

    def write_input_file(name: str, batch: list[tuple]) -> None:
        ids, texts = zip(*batch, strict=True)
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts, "digest": texts}), input_dir / name
        )

    def run_stream():
        job = ExactDeduplicator(spark, str(tmp_path / "job"), digest=digest)
        stream = job.start(str(input_dir))
        stream.awaitTermination()
        return (
            job.read().select("doc_id", "keep_id", "group_size", "kept"),
            stream.lastProgress,
        )

    write_input_file("z.parquet", rows[:400])
    groups_df, progress = run_stream()
    assert_same_rows(groups_df, expected_duplicate_groups(rows[:400]))
    assert "rocksdbPutCount" in progress["stateOperators"][0]["customMetrics"]
    assert progress["numInputRows"] == 400

    write_input_file("a.parquet", rows[400:])
    with stopping_at(AppendTable, "append", 1), pytest.raises(StreamingQueryException):
        run_stream()
    assert_same_rows(run_stream()[0], expected_duplicate_groups(rows))


@pytest.mark.parametrize("is_plain_scan", [True, False])
def test_keeps_one_complete_row_per_text(spark, tmp_path, is_plain_scan):
    rows = ROWS if is_plain_scan else [*ROWS, (99, "One")]
    make_documents_df(spark, rows).write.parquet(path := str(tmp_path / "documents"))
    docs = spark.read.parquet(path)
    deduped_df = drop_exact_duplicates(
        docs if is_plain_scan else docs.where("NOT doc_id <=> 99")
    )
    assert (set(deduped_df.inputFiles()) == set(docs.inputFiles())) == is_plain_scan
    assert deduped_df.dtypes == docs.dtypes
    assert set(map(tuple, deduped_df.select("doc_id", "text").collect())) <= set(ROWS)
    expected = [
        (doc_id, "locator")
        for doc_id, _, _, is_kept in expected_duplicate_groups(ROWS)
        if is_kept
    ]
    assert_same_rows(deduped_df.select("doc_id", "locator"), expected)


@pytest.mark.parametrize("limit", [0, 50_000], ids=["shuffled", "broadcast"])
def test_deduplicates_large_files_with_shuffle_or_broadcast(
    spark, tmp_path, monkeypatch, limit
):
    texts = [f"text {n % 50 if n % 3 == 0 else n}" for n in range(20_000)]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "block": texts, "rows": texts}
    )
    pq.write_table(table[:9000], tmp_path / "a.parquet", row_group_size=2500)
    pq.write_table(table[9000:], tmp_path / "b.parquet")
    monkeypatch.setattr(
        exact_dedup, "broadcast_if_small", partial(broadcast_if_small, limit=limit)
    )

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduped_df = drop_exact_duplicates(spark.read.parquet(str(tmp_path)))
        assert ("Exchange hashpartitioning" in get_executed_plan(deduped_df)) == (
            limit == 0
        )
        max_id_by_text = {text: doc_id for doc_id, text in enumerate(texts)}
        assert_same_rows(deduped_df.select("text", "doc_id"), max_id_by_text.items())
