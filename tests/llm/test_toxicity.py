"""Tests for the compression-based toxicity classifier on held-out documents. The toxic words are synthetic."""

import random
import tracemalloc

import pytest
from pyspark.sql.functions import avg

from corate.llm import queries
from corate.llm.toxicity import ToxicityModel
from tests.conftest import data_folder
from tests.llm.samples import create_docs_df, make_edge_case_docs, prose
from tests.samples import create_df, collect_sorted

TOXIC_WORDS = ["grobnak", "vuzzgut", "blorchy"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def rude(seed: int, n_words: int) -> str:
    words = prose(seed, n_words).split()
    rng = random.Random(seed)
    for position in rng.sample(range(n_words), 3):
        words[position] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    lengths = random.Random(0).choices([20, 100, 600], k=200)
    docs = [
        (100 + n, (prose if n % 4 else rude)(n, length))
        for n, length in enumerate(lengths)
    ]
    labels = [(100 + n, int(n % 4 == 0)) for n in range(200)] + [
        (None, 1),
        (1, 0),
        (5, None),
        (100, 0),
        (999, 1),
    ]
    return create_docs_df(spark, docs + make_edge_case_docs()), create_df(
        spark, labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return ToxicityModel.fit(*examples)


def test_toxic_words_appear_only_in_toxic_dictionary(model):
    for word in TOXIC_WORDS:
        assert word.title().encode() in model.dictionaries.toxic
        assert word.title().encode() not in model.dictionaries.ordinary


def test_detects_toxic_words_case_insensitively_and_at_end_of_long_text(spark, model):
    long_text = f"{prose(3, 30_000)} {rude(903, 9)}"
    docs = [
        (1, rude(901, 80)),
        (2, rude(902, 80).upper()),
        (3, long_text),
        (4, prose(904, 80)),
    ]
    assert collect_sorted(
        model.score(create_docs_df(spark, docs)), "doc_id", "predicted"
    ) == [(1, 1), (2, 1), (3, 1), (4, 0)]
    assert collect_sorted(
        model.drop_toxic(create_docs_df(spark, docs))
    ) == collect_sorted(create_docs_df(spark, docs[3:]))


def test_edge_case_rows_get_low_scores(spark, model):
    scores = collect_sorted(
        model.score(create_docs_df(spark, make_edge_case_docs())), "doc_id", "score"
    )
    assert len(scores) == len(make_edge_case_docs()) and all(
        0 <= score < 0.5 for _, score in scores
    )
    assert {(1, 0.0), (2, 0.0)} <= set(scores)


def test_fit_with_bounded_sample_is_independent_of_partitioning(examples):
    docs, labels = examples
    first, second = (
        ToxicityModel.fit(df, labels, 30, 20_000) for df in (docs, docs.repartition(5))
    )
    assert first.dictionaries == second.dictionaries and first.weights == pytest.approx(
        second.weights
    )


def test_fit_does_not_collect_texts_to_driver(spark):
    texts = [(n, (prose if n % 4 else rude)(n, 3000)) for n in range(200)]
    labels = create_df(spark, [(n, int(n % 4 == 0)) for n, _ in texts], LABEL_SCHEMA)
    docs = create_docs_df(spark, texts)
    n_bytes = sum(len(text) for _, text in texts)
    tracemalloc.start()
    try:
        fitted = ToxicityModel.fit(docs, labels)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert all(
        word.title().encode() in fitted.dictionaries.toxic for word in TOXIC_WORDS
    )
    assert peak_bytes < n_bytes


@pytest.mark.parametrize("known", ["toxic = 0", "false"])
def test_predicts_non_toxic_without_toxic_training_examples(examples, known):
    docs, labels = examples
    assert (
        ToxicityModel.fit(docs, labels.filter(known))
        .score(docs)
        .filter("predicted = 1")
        .isEmpty()
    )


def test_accuracy_on_held_out_labels(spark):
    data_dir = data_folder("sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scored.filter("held_out").groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02
