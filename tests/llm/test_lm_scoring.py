"""Test the backoff automaton against a recursive reference implementation of the n-gram model."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from care_trends.llm import queries
from care_trends.llm.lm_scoring import score_documents
from tests.llm.corpus import about, documents, tokenize_lowercase
from tests.support import collect_sorted_rows

END = None


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        unigram_counts = [n for ngram, n in self.counts.items() if len(ngram) == 1]
        self.n_tokens = sum(unigram_counts)
        self.n_distinct = len(unigram_counts)

    def grams(self, text):
        tokens = (END, *tokenize_lowercase(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 0.5) / (
                self.n_tokens + 0.5 * (self.n_distinct + 1)
            )
        context_count = self.counts[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        prior = 4 * context_count**0.75
        return (
            (self.counts[ngram] + prior * backoff_prob) / (context_count + prior)
            if context_count
            else backoff_prob
        )

    def describe(self, text):
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
            self.n_tokens,
        )


@pytest.mark.parametrize(
    "order, block_bytes, fan_out",
    [(1, 10**7, 99), (2, 4000, 2), (3, 4000, 99), (4, 20_000, 99)],
)
def test_scores_match_reference_regardless_of_partitioning(
    docs, rows, order, block_bytes, fan_out
):
    def is_training_doc(doc_id):
        return doc_id is not None and doc_id % 4 != 0

    model = ReferenceModel(
        [text for doc_id, text, _ in rows if is_training_doc(doc_id)], order
    )
    expected = [
        (doc_id, is_training_doc(doc_id), *model.describe(text))
        for doc_id, text, _ in rows
    ]
    partition_options = {
        "block_bytes": block_bytes,
        "tokens_per_shard": 7000,
        "max_fan_out": fan_out,
    }
    scored_df = score_documents(
        docs, col("doc_id") % 4 != 0, order, **partition_options
    )
    assert collect_sorted_rows(scored_df) == about(expected, 1e-10)


def test_next_token_probabilities_sum_to_one():
    model = ReferenceModel(["a b c", "a b a", ""], 3)
    for context in [(END,), (END, "a"), ("a", "b"), ("c", "a"), ("b", "unseen")]:
        probabilities = [
            model.probability((*context, word))
            for word in ("a", "b", "c", END, "unseen")
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_handles_empty_input_and_empty_training_set(spark, no_docs):
    assert collect_sorted_rows(score_documents(no_docs, lit(True))) == []
    untrained_scores = score_documents(documents(spark, [(1, None, None)]), lit(False))
    assert collect_sorted_rows(untrained_scores) == [(1, False, 1, 0, 0.0, 0.0, 0)]


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = queries.lm_scores(spark, sample_dir).where("held_out").toPandas()
    assert held_out.score.sum() > 0.95 * held_out.base_score.sum()
    assert (held_out.score > held_out.base_score).mean() > 0.7
