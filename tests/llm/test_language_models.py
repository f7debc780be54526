import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tablewright.llm import bit_mixer, context_mixing, queries, unigram
from tests.llm.corpus import (
    ascii_lower,
    create_texts_df,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, rows_of, write_tables


def unigram_scores(train_texts, texts):
    def tokenize(text):
        return [*words(ascii_lower(text)), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in tokenize(text)]
        yield len(freqs), sum(map(bool, freqs)), math.fsum(
            math.log10((freq + 0.5) / smoothed_total) for freq in freqs
        )


def grams_of(text):
    padded = b"\xfe" * 5 + ascii_lower(text).encode() + b"\xff"
    return np.array(
        [int.from_bytes(padded[i : i + 6], "little") for i in range(len(padded) - 5)],
        np.uint64,
    )


@pytest.fixture(scope="module")
def training_texts(sample_docs):
    return [doc.text for doc in sample_docs[:120]] + [None, ""]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return context_mixing.train(create_texts_df(spark, training_texts))


@pytest.fixture(scope="module")
def counters(model):
    ngrams, counts = (column.to_numpy() for column in model.counts.toArrow().columns)
    return [
        bit_mixer.BitCounters(order, ngrams.view(np.uint64), counts)
        for order in range(6)
    ]


@pytest.mark.parametrize("broadcast_words", [0, 50])
def test_unigram_scores_are_independent_of_broadcast_limit(
    odd_docs, odd_rows, broadcast_words
):
    counts = unigram.train(odd_docs.where("doc_id % 2 = 0"))
    docs = with_conflicting_columns(odd_docs, "word", "rare", "n_known")
    scored = unigram.score(
        docs,
        counts,
        keep=["doc_id", "rare", "n_known"],
        broadcast_words=broadcast_words,
    )
    train_texts = [
        text for doc_id, text, *_ in odd_rows if doc_id is not None and doc_id % 2 == 0
    ]
    expected = unigram_scores(train_texts, (row[1] for row in odd_rows))
    assert_rows_equal(
        scored,
        [(row[0], "extra", *metrics) for row, metrics in zip(odd_rows, expected)],
    )


@pytest.mark.parametrize("order", range(6))
def test_bit_counters_match_reference_counts(
    counters, training_texts, sample_docs, order
):
    def bit_decisions(ngram):
        context = ngram % (1 << 40) >> 8 * (5 - order)
        byte = 256 + (ngram >> 40)
        return [
            (context, byte >> 8 - position, byte >> 7 - position & 1)
            for position in range(8)
        ]

    ngram_counts = Counter(np.concatenate([*map(grams_of, training_texts)]).tolist())
    counts = Counter()
    for ngram, occurrences in ngram_counts.items():
        for decision in bit_decisions(ngram):
            counts[decision] += occurrences
    ngrams = [
        *ngram_counts,
        *np.concatenate([grams_of(doc.text) for doc in sample_docs[150:155]]).tolist(),
    ]
    expected = [
        counts[context, prefix, bit]
        for ngram in ngrams
        for context, prefix, _ in bit_decisions(ngram)
        for bit in (0, 1)
    ]
    assert np.array_equal(
        counters[order].find(np.array(ngrams, np.uint64)).ravel(), expected
    )


def test_unseen_contexts_do_not_collide_with_trained_contexts(spark):
    # All texts are synthetic. The scored texts differ only in contexts absent from the training data.
    rng = random.Random(5)
    large_model = context_mixing.train(
        create_texts_df(
            spark, ["".join(rng.choices("abcdefghijklmnopqrst", k=300_000))]
        )
    )
    texts = [f"{unseen}abcd" for unseen in "0123456789"]
    assert (
        len(
            set(
                rows_of(
                    context_mixing.score(
                        create_texts_df(spark, texts), large_model, keep=[]
                    )
                )
            )
        )
        == 1
    )


def test_scores_are_independent_of_broadcast_limit_and_partition_size(
    odd_docs, model, monkeypatch, as_if_large
):
    expected = Counter(rows_of(context_mixing.score(odd_docs, model, keep=["doc_id"])))
    monkeypatch.setattr(context_mixing, "_GRAMS_PER_SHARE", 5000)
    for limit in (0, 2000):
        scored = context_mixing.score(
            odd_docs, model, keep=["doc_id"], broadcast_grams=limit
        )
        assert Counter(rows_of(scored)) == expected


def test_next_byte_probabilities_sum_to_one(model, counters):
    for context in (b" the ", b"\xfe" * 5, b"qqqqq"):
        ngrams = np.array(
            [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
            np.uint64,
        )
        lengths = bit_mixer.code_lengths(ngrams, counters, model.parameters)
        assert (2.0**-lengths).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_and_refiner_each_reduce_held_out_code_length(
    model, counters, sample_docs
):
    ngrams = np.concatenate([grams_of(doc.text) for doc in sample_docs[150:200]])
    initial_params = bit_mixer.initial_parameters()
    stages = (
        initial_params,
        initial_params | {"weights": model.parameters["weights"]},
        model.parameters,
    )
    baseline, mixed, refined = (
        bit_mixer.code_lengths(ngrams, counters, stage).mean() for stage in stages
    )
    assert refined < mixed < 0.95 * baseline and refined < 2.7


def test_edge_case_scores_match_per_byte_code_lengths(
    odd_docs, odd_rows, model, counters, monkeypatch
):
    monkeypatch.setattr(context_mixing, "_POSITIONS_AT_ONCE", 5000)
    scored = context_mixing.score(
        with_conflicting_columns(odd_docs, "score"), model
    ).select("text", "score", "bits_per_byte")
    rows = rows_of(scored)
    assert Counter(text for text, *_ in rows) == Counter(row[1] for row in odd_rows)
    for text, score, bits_per_byte in rows:
        ngrams, counts = np.unique(grams_of(text), return_counts=True)
        bits = bit_mixer.code_lengths(ngrams, counters, model.parameters) @ counts
        assert (score, bits_per_byte) == pytest.approx(
            (-bits * math.log10(2), bits / counts.sum()), rel=1e-5
        )


def test_shuffled_text_scores_worse(spark, model, sample_docs):
    text = max((doc.text or "" for doc in sample_docs[150:160]), key=len)
    # The second text is synthetic: a character-level shuffle of the first.
    texts = [text, "".join(random.Random(3).sample(text, len(text)))]
    scores = dict(
        rows_of(
            context_mixing.score(create_texts_df(spark, texts), model).select(
                "doc_id", "score"
            )
        )
    )
    assert scores[1] < 2 * scores[0] < 0


def test_training_is_independent_of_partitioning(
    spark, model, training_texts, as_if_large
):
    retrained = context_mixing.train(
        create_texts_df(spark, training_texts[::-1]).repartition(5)
    )
    assert all(
        np.array_equal(values, retrained.parameters[name])
        for name, values in model.parameters.items()
    )


def test_handles_empty_input(spark, no_docs):
    counts = unigram.train(no_docs)
    untrained = context_mixing.train(no_docs)
    single_doc = create_texts_df(spark, ["a"])
    assert (
        rows_of(unigram.score(no_docs, counts))
        == rows_of(context_mixing.score(no_docs, untrained))
        == []
    )
    assert_rows_equal(unigram.score(single_doc, counts), [(0, 2, 0, 0.0)])
    assert context_mixing.score(
        single_doc, untrained
    ).first().bits_per_byte == pytest.approx(8)


def test_query_returns_one_row_per_edge_case_row(spark, sample_dir, odd_rows, tmp_path):
    scored = queries.language_model_scores(
        spark, write_tables(tmp_path, sample_dir, {"documents": odd_rows})
    )
    assert_rows_equal(
        scored.select("doc_id", "n_tokens"),
        [(row[0], len(words(row[1])) + 1) for row in odd_rows],
    )


def test_language_model_scores_on_sample_data(spark, sample_dir, sample_docs):
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 1 for doc in sample_docs]
    train_texts = [
        doc.text for doc, is_held_out in zip(sample_docs, held_out) if not is_held_out
    ]
    n_train_tokens = sum(len(words(text)) + 1 for text in train_texts)
    metrics = unigram_scores(train_texts, (doc.text for doc in sample_docs))
    rows = rows_of(queries.language_model_scores(spark, sample_dir))
    expected = [
        (doc.doc_id, is_held_out, n_tokens, n_known, n_train_tokens, base_score)
        for doc, is_held_out, (n_tokens, n_known, base_score) in zip(
            sample_docs, held_out, metrics
        )
    ]
    assert_rows_equal((row[:6] for row in rows), expected)
    assert (
        all(row[6] < 0 for row in rows)
        and np.median([row[7] for row in rows if row[1]]) < 2.4
    )
