"""Predefined jobs over a directory of ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, sha2

from corate.llm.decontamination import measure_contamination
from corate.llm.licenses import scan_licenses
from corate.llm.near_duplicates import near_duplicate_groups
from corate.llm.nn_descent import NNDescent
from corate.llm.packing import chunk_documents, pack_chunks
from corate.llm.quality import classify_quality
from corate.llm.sharding import assign_shards, write_shards
from corate.llm.token_files import write_token_files
from corate.llm.tokens import read_tokenizer
from corate.llm.toxicity import ToxicityModel
from corate.sources.scratch import new_scratch_path

N_SHARDS = 40
SEQUENCE_LENGTH = 4096
# Bytes per document in a shard, excluding its text.
RECORD_OVERHEAD = 16
# Predicate for the 20% of documents held out of toxicity model training.
HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity model's training labels, excluding the held-out set."""
    return read_corpus_table(spark, data_dir, "labels").filter(f"not ({HELD_OUT})")


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Encode documents with the word tokenizer into checksummed chunks that fit the sequence length."""
    chunks = chunk_documents(
        docs, read_tokenizer("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_LENGTH
    )
    return chunks.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32", "ids"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's perplexity under a model of trusted text and apply its language's threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return classify_quality(docs, read_trusted_ids(spark, data_dir)).drop("text_hash")


def token_file_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read each back through the index to compute a checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    path = output or new_scratch_path(spark, "tokens")
    files = write_token_files(docs, path, read_tokenizer("byte_bpe_50k.json"), end_id=0)
    return files.read(files.keys(spark)).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) as ids_crc32"
    )


def shard_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Shuffle all documents into shards with balanced row counts and return a manifest of the written rows."""
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"), N_SHARDS)
    return write_shards(
        sharded, output or new_scratch_path(spark, "shards")
    ).selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {RECORD_OVERHEAD} as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into training sequences and return each chunk's location."""
    return pack_chunks(
        build_training_chunks(read_corpus_table(spark, data_dir, "documents")).drop(
            "ids"
        ),
        SEQUENCE_LENGTH,
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 over five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), 0.85
    ).drop("text_hash")


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license texts and statements in each document, with their coverage and spans."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return NNDescent(threshold=0.98).groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contaminated words and matched benchmark items, using word 10-grams."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    digest = sha2(array_join("items", ","), 256).alias("items_sha256")
    contamination = measure_contamination(docs, benchmark)
    return contamination.select(
        "doc_id", "n_words", "n_hit", "n_items", digest, "contaminated", "n_near_items"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = ToxicityModel.fit(docs, read_training_labels(spark, data_dir)).score(docs)
    return scored.selectExpr("doc_id", f"{HELD_OUT} as held_out", "score", "predicted")


_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXT_DUPLICATES_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (s) GROUP BY ALL),
links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reach AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH
docs AS (SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
items AS (SELECT item_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM benchmark),
windows AS (
    SELECT item_id, least(len(w), 10) AS size,
        unnest([array_to_string(w[i:i + 9], ' ') FOR i IN range(1, greatest(len(w) - 8, 2))]) AS passage
    FROM items WHERE len(w) > 0),
passages AS (
    SELECT doc_id, size, unnest(range(1, len(w) - size + 2)) AS place,
        unnest([array_to_string(w[i:i + size - 1], ' ') FOR i IN range(1, len(w) - size + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM docs)),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS word
    FROM passages JOIN windows USING (size, passage))
SELECT doc_id, len(w) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id, len(w)
"""
