"""Pipeline that turns raw documents into training sequences.

Toxicity and quality filters run before deduplication, so the document retained from each cluster of
near-duplicates has passed both. Benchmark decontamination runs next, followed by sequence packing.

Filter stages return a subset of their input rows with all columns unchanged, and empty input gives
empty output. Null and empty texts pass every stage except the quality filter, which drops them.
Rows with a null ID or language are evaluated on their text as usual, and the near-duplicate stage
also deduplicates identical rows. Texts are never truncated.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corate.llm import queries
from corate.llm.decontamination import measure_contamination
from corate.llm.near_duplicates import drop_near_duplicates
from corate.llm.packing import pack_chunks, build_sequences
from corate.llm.quality import classify_quality
from corate.llm.selection import exclude_docs
from corate.llm.toxicity import ToxicityModel
from corate.session import build_session
from corate.sources.files import require_paths_absent
from corate.sources.scratch import materialize_result, release
from corate.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the compression-based classifier flags as toxic."""
    return ToxicityModel.fit(
        docs, queries.read_training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only documents whose perplexity is within the threshold for their language."""
    return exclude_docs(
        docs,
        classify_quality(docs, queries.read_trusted_ids(spark, sf_dir)).filter(
            "not kept"
        ),
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item."""
    contamination = measure_contamination(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark"), slop=0
    )
    return exclude_docs(docs, contamination.filter("contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a sequence."""
    return pack_chunks(queries.build_training_chunks(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        release(docs)
        docs = result
    return docs


def main() -> None:
    """Run the pipeline via ``python corpus_pipeline.py DATA_DIR OUTPUT`` or ``spark-submit``."""
    parser = ArgumentParser(description="Turn raw documents into training sequences.")
    parser.add_argument(
        "data_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args, spark = parser.parse_args(), build_session()
    require_paths_absent(spark, args.output)
    write_table(build_sequences(run(spark, args.data_dir)), args.output)


if __name__ == "__main__":
    main()
