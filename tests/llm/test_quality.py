"""Tests for the Kneser-Ney model against a reference implementation, and for perplexity thresholds."""

from collections import Counter, defaultdict
from math import exp, log

import pytest
from pyspark.sql.functions import expr

from corate.llm import kneser_ney, queries
from corate.llm.kneser_ney import BEGIN, END, REPEAT, KneserNey
from corate.llm.quality import classify_quality
from corate.llm.selection import select_with_doc_key
from tests.llm.samples import create_docs_df, sort_rows, make_edge_case_docs, prose
from tests.samples import create_df, collect_sorted

DOC_WITH_LANGUAGE_SCHEMA = "doc_id bigint, text string, lang string"


def extract_ngrams(text: str | None, order: int, training: bool = False) -> list[tuple]:
    first, *words = (text or "").split(" ")
    symbols = [BEGIN] * (order - 1) + list(first.encode())
    for previous_word, word in zip([None, *words], words):
        if word != previous_word:
            symbols += f" {word}".encode()
        elif not (training and symbols[-1] == REPEAT):
            symbols.append(REPEAT)
    symbols.append(END)
    return [
        tuple(symbols[start : start + order])
        for start in range(len(symbols) - order + 1)
    ]


def build_reference_perplexity(training: list[str], order: int):
    ngram_counts = Counter(
        gram for text in training for gram in extract_ngrams(text, order, training=True)
    )
    counts_by_context, discounts = {}, {}
    for length in range(1, order + 1):
        raw_counts, predecessors = Counter(), defaultdict(set)
        for gram, n in ngram_counts.items():
            raw_counts[gram[-length:]] += n
            predecessors[gram[-length:]].add(gram[-length - 1 : -length])
        counts = {
            gram: n if length == order or gram[0] == BEGIN else len(predecessors[gram])
            for gram, n in raw_counts.items()
        }
        count_of_counts = Counter(counts.values())
        discounts[length] = (0, *kneser_ney.FALLBACK_DISCOUNTS)
        if all(count_of_counts[k] for k in range(1, 5)):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimates = [
                k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            discounts[length] = (
                (0, *estimates) if min(estimates) > 0 else discounts[length]
            )
        for gram, n in counts.items():
            counts_by_context.setdefault(gram[:-1], {})[gram[-1]] = n

    def probability(gram: tuple) -> float:
        lower_order_prob = probability(gram[1:]) if len(gram) > 1 else 1 / 255
        successors = counts_by_context.get(gram[:-1])
        discount = discounts[len(gram)]
        if not successors:
            return lower_order_prob
        n, backoff_mass = successors.get(gram[-1], 0), sum(
            discount[min(n, 3)] for n in successors.values()
        )
        return (n - discount[min(n, 3)] + backoff_mass * lower_order_prob) / sum(
            successors.values()
        )

    def perplexity(text: str | None) -> float:
        grams = Counter(extract_ngrams(text, order))
        return exp(
            -sum(n * log(probability(gram)) for gram, n in grams.items())
            / grams.total()
        )

    return perplexity


@pytest.mark.parametrize("order", [1, 3, 5])
def test_perplexities_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(kneser_ney, "BLOCKS_PER_QUESTION", 2)
    training = [prose(seed, 40) for seed in range(100, 130)] + [
        "so very very very very good",
        "",
    ]
    docs = [*make_edge_case_docs(), (9, training[0]), (10, "no no no no no")]
    model = KneserNey.fit(create_docs_df(spark, list(enumerate(training))), order)
    actual = collect_sorted(
        model.perplexities(select_with_doc_key(create_docs_df(spark, docs))),
        "doc_id",
        "perplexity",
    )
    perplexity = build_reference_perplexity(training, order)
    assert actual == [
        (i, pytest.approx(p, rel=1e-5))
        for i, p in sort_rows((i, perplexity(t)) for i, t in docs)
    ]


def test_conditional_probabilities_sum_to_one(spark):
    model = KneserNey.fit(
        create_docs_df(spark, [(seed, prose(seed, 50)) for seed in range(20)]), 3
    )
    contexts = [
        int.from_bytes(context)
        for context in (b"ta", b"a ", b"qa", b"qq", bytes([BEGIN, BEGIN]))
    ]
    grams = [
        (256 * context + symbol,)
        for context in contexts
        for symbol in range(256)
        if symbol != BEGIN
    ]
    sums = (
        model.probabilities(create_df(spark, grams, "gram bigint"))
        .groupBy(expr("gram div 256"))
        .sum("p")
    )
    assert [total for _, total in collect_sorted(sums)] == pytest.approx(
        [1] * len(contexts)
    )


def test_uses_per_language_thresholds_and_classifies_edge_case_rows(spark):
    prose_docs = [(seed, prose(seed, 80), "plain") for seed in range(100, 300)]
    numeric_docs = [(seed, str(7**seed), "figures") for seed in range(300, 500)]
    outliers = [(900, str(7**250), "plain"), (901, prose(1, 80).upper(), "plain")]
    docs = (
        prose_docs
        + numeric_docs
        + outliers
        + [(*row, None) for row in make_edge_case_docs()]
    )
    trusted = create_df(
        spark,
        [(None,), (100,), (2,), *((i,) for i in range(100, 500) if i % 10)],
        "doc_id bigint",
    )
    result = classify_quality(
        create_docs_df(spark, docs, DOC_WITH_LANGUAGE_SCHEMA), trusted
    )
    assert result.count() == len(docs)
    assert collect_sorted(result.filter("not kept"), "doc_id") == [
        (None,),
        (-7,),
        (1,),
        (2,),
        (3,),
        (900,),
        (901,),
    ]


def test_only_empty_documents_are_rejected_without_trusted_text(spark):
    docs = create_docs_df(
        spark, [(1, "anything", "xx"), (2, "", "xx")], DOC_WITH_LANGUAGE_SCHEMA
    )
    assert collect_sorted(
        classify_quality(docs, docs.limit(0), order=2), "doc_id", "kept"
    ) == [(1, True), (2, False)]


def test_classifier_generalizes_to_held_out_documents(spark, medium_dir):
    docs, labels = (
        queries.read_corpus_table(spark, medium_dir, name)
        for name in ("documents", "labels")
    )
    classified = classify_quality(
        docs, labels.filter("quality = 1 and doc_id % 3 != 0")
    )
    held_out = classified.join(labels.filter("doc_id % 3 = 0 or quality = 0"), "doc_id")
    keep_rates = dict(held_out.groupBy("quality").agg(expr("avg(int(kept))")).collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15
