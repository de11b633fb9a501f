"""Tests for the built-in corpus jobs and the pipeline on populated and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from corate.llm import queries
from corate.llm.quotations import thread_messages
from corate.sources.scratch import materialize
from tests.comparison import assert_matches_sql, get_reference_sql
from tests.llm.samples import DOC_SCHEMA, create_docs_df, make_edge_case_docs
from tests.samples import create_df, collect_sorted

TABLES = ("documents", "labels", "benchmark", "embeddings")


@pytest.mark.parametrize("query", [queries.text_duplicates, queries.benchmark_overlap])
def test_matches_sql(spark, medium_dir, query):
    assert_matches_sql(
        query(spark, medium_dir).drop("n_near_items"),
        get_reference_sql(query),
        medium_dir,
    )


def test_shards_contain_every_document(spark, small_dir):
    docs = collect_sorted(
        queries.read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 16, crc32(text.encode())) for doc_id, text in docs
    ]
    assert (
        collect_sorted(
            queries.shard_digests(spark, small_dir), "doc_id", "size", "text_crc32"
        )
        == expected
    )


def test_empty_tables_give_empty_results(spark, small_dir, tmp_path):
    for name in TABLES:
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    empty_messages = create_df(
        spark, [], "message_id bigint, sent_at timestamp, role string, text string"
    )
    jobs = [
        queries.text_duplicates,
        queries.embedding_duplicates,
        queries.document_quality,
        queries.benchmark_overlap,
        queries.token_file_digests,
        queries.shard_digests,
        queries.packed_pieces,
        queries.license_matches,
        queries.toxicity_scores,
        lambda *_: thread_messages(empty_messages),
    ]
    with ThreadPoolExecutor(5) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)


def test_every_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, tmp_path):
    pq.write_table(
        pq.read_table(f"{small_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    labels = [(None, 1, 1), (1, None, None), (2, 1, 0)]
    create_df(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = materialize(
        create_docs_df(
            spark,
            [(*row, None) for row in make_edge_case_docs()],
            f"{DOC_SCHEMA}, lang string",
        )
    )

    def collect_output_ids(stage, df) -> list[int | None]:
        result = stage(spark, df, str(tmp_path))
        if stage is corpus_pipeline.pack_sequences:
            result = result.filter("piece = 0")
        else:
            assert result.columns == docs.columns
        return [doc_id for (doc_id,) in collect_sorted(result, "doc_id")]

    stages = [stage for _, stage in corpus_pipeline.STAGES]
    with ThreadPoolExecutor(5) as pool:
        output_ids = list(
            pool.map(collect_output_ids, stages * 2, [docs] * 5 + [docs.limit(0)] * 5)
        )
    all_ids = [None, None, -7, 1, 2, 3, 5, 5, 5, 8]
    ids_with_text = [None, -7, 3, 5, 5, 5, 8]
    deduplicated_ids = [None, None, -7, 1, 2, 3, 5, 5, 8]
    assert output_ids == [
        all_ids,
        ids_with_text,
        deduplicated_ids,
        all_ids,
        all_ids,
        *[[]] * 5,
    ]


def test_pipeline_drops_injected_bad_documents_and_packs_the_rest(
    spark, medium_dir, tmp_path
):
    docs, labels, benchmark = (
        queries.read_corpus_table(spark, medium_dir, name) for name in TABLES[:3]
    )
    labelled = (
        docs.join(labels, "doc_id")
        .filter("lang = 'en' and n_chars > 1500")
        .orderBy("doc_id")
    )
    toxic = labelled.filter("quality = 1 and toxic = 1").first().text
    source_texts = [
        row.text for row in labelled.filter("quality = 1 and toxic = 0").take(40)
    ]
    # Build synthetic texts to inject from single lines of many high-quality, non-toxic documents.
    clean, base_text = (
        "\n".join(text.splitlines()[line] for text in source_texts) for line in (1, 2)
    )
    injected = [
        clean,
        clean,
        f"{clean} The end.",
        toxic,
        base_text.upper(),
        f"{base_text}\n{benchmark.first().text}",
    ]
    rows = [
        (-10 + n, text, "en", "planted", len(text)) for n, text in enumerate(injected)
    ]
    docs.union(spark.createDataFrame(rows, docs.schema)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    benchmark.limit(1).write.parquet(f"{tmp_path}/benchmark.parquet")

    chunks = collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length", "ids"
    )
    output_ids = {doc_id for doc_id, *_ in chunks}
    assert {doc_id for doc_id in output_ids if doc_id < 0} == {-10}
    assert len(output_ids) > 0.6 * docs.count() and all(
        len(ids) == 4 * length for _, length, ids in chunks
    )
