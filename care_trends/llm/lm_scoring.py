"""Score texts with a word n-gram model represented as a weighted backoff automaton.

Each context seen in training is a state. It has an arc for every word seen after it, and a
failure arc to the context that is one word shorter (Allauzen, Mohri and Roark, 2003). The model
is never pruned. Each block of documents receives only the part reachable from its texts.

The root holds unigrams with add-0.5 smoothing. A longer context ``h`` has a Dirichlet prior
centred on the shorter one ``h'`` (MacKay and Peto, 1995):

    P(w | h) = (c(h w) + a P(w | h')) / (c(h) + a),    a = concentration * c(h) ** 0.75

The prior's strength grows like the number of distinct words after a context, following Heaps' law.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from care_trends.llm.arrays import lengths_to_offsets
from care_trends.llm.key_totals import MAX_FAN_OUT, Routing, totals_of
from care_trends.llm.ngram_counts import (
    BLOCK_BYTES,
    END,
    Block,
    count_corpus_ngrams,
    build_token_blocks,
)

HEAPS_EXPONENT = 0.75
TOKENS_PER_SHARD = 1_000_000

_ROOT = 0
_LANE_TOKENS = 128
_SCORE_SCHEMA = """doc_id long, trains boolean, n_tokens long, n_known long, unigram_score double,
    score double"""


@dataclass(frozen=True)
class Smoothing:
    """Converts counts to probabilities, given the total and distinct training token counts."""

    n_tokens: int
    n_distinct: int
    concentration: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass a context reserves for the shorter context: a / (c + a)."""
        return self.concentration / (
            context_counts ** (1 - HEAPS_EXPONENT) + self.concentration
        )


@dataclass(frozen=True)
class BackoffAutomaton:
    """Arcs are keyed by ``state << 32 | word`` and failure arcs by state. Weights are log10."""

    order: int
    arcs: pd.Index
    targets: np.ndarray
    weights: np.ndarray
    failure_targets: np.ndarray
    failure_weights: np.ndarray

    @classmethod
    def build(
        cls, block: Block, counts: list[np.ndarray], smoothing: Smoothing
    ) -> "BackoffAutomaton":
        """Build the automaton from the block's n-grams; ``counts`` has one array per order.

        The root has an arc for every word. Arcs for unknown words loop back to the root.
        """
        arcs = []
        failures = [(np.array([_ROOT]), np.zeros(1))]
        # These describe the previous order's n-grams, initially just the empty n-gram.
        prev_ids = np.zeros(len(block.tokens), np.int32)
        prev_targets = np.array([_ROOT])
        prev_counts = None
        probability = None
        for order, count in enumerate(counts, start=1):
            ngrams = block.grams(order)
            end = np.empty(len(count), np.int64)
            end[ngrams.ids] = ngrams.ends
            word = block.tokens[end]
            context = prev_ids[end - 1]
            suffix = prev_ids[end]
            if order == 1:
                probability = smoothing.unigram(count)
            else:
                backoff = smoothing.backoff(prev_counts)[context]
                frequency = count / np.maximum(prev_counts[context], 1)
                probability = (1 - backoff) * frequency + backoff * probability[suffix]

            source = prev_targets[context]
            target = prev_targets[suffix]
            is_state = (
                (count > 0) & (order < len(counts)) & ((word != END) | (order == 1))
            )
            n_states = sum(len(targets) for targets, _ in failures)
            failures.append(
                (target[is_state], np.log10(smoothing.backoff(count[is_state])))
            )
            target[is_state] = n_states + np.arange(is_state.sum())
            is_arc = ((count > 0) & (source != _ROOT)) | (order == 1)
            key = source << 32 | word
            arcs.append((key[is_arc], target[is_arc], np.log10(probability[is_arc])))
            prev_ids[ngrams.ends] = ngrams.ids
            prev_targets, prev_counts = target, count
        keys, targets, weights = map(np.concatenate, zip(*arcs))
        failure_arcs = map(np.concatenate, zip(*failures))
        return cls(len(counts), pd.Index(keys), targets, weights, *failure_arcs)

    def step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, following failure arcs until an arc matches."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self.arcs.get_indexer(states[pending] << 32 | words[pending])
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self.weights[matched_arcs]
            states[matched] = self.targets[matched_arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log probability of each token given the tokens before it.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so that many warm-up tokens give each lane its correct initial state.
        """
        n_warmup = self.order - 1
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        padded = np.pad(tokens, (n_warmup, _LANE_TOKENS), constant_values=END)
        states = np.full(len(starts), _ROOT)
        weights = np.empty((n_warmup + _LANE_TOKENS, len(starts)))
        for position in range(len(weights)):
            states, weights[position] = self.step(states, padded[starts + position])
        return weights[n_warmup:].T.ravel()[: len(tokens)]


def score_documents(
    docs: DataFrame,
    trains: Column,
    order: int = 3,
    concentration: float = 4.0,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train on the documents where ``trains`` is true (null means false) and score all documents.

    Tokens are the ASCII-lowercased words plus an end token; a null or empty text has only the end
    token. Each output row has ``doc_id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens`` and two log10 probabilities of the text: ``unigram_score`` from the
    root alone and ``score`` from the full automaton. Both are 0 if there is no training data.
    """
    if order < 1 or concentration <= 0:
        raise ValueError("order and concentration must be positive")
    blocks = build_token_blocks(docs, trains, block_bytes)
    n_tokens, n_train_tokens = _sum_columns(blocks, "n_tokens", "n_training")
    routing = Routing.over(n_tokens // tokens_per_shard + 1, max_fan_out)
    counts = [count_corpus_ngrams(blocks, n, routing) for n in range(1, order + 1)]
    smoothing = Smoothing(
        n_train_tokens, *_sum_columns(counts[0], "n_distinct"), concentration
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        by_order = (
            responses.filter(pc.equal(responses["order"], n))
            for n in range(1, order + 1)
        )
        return _score_block(
            block.to_pylist()[0], list(map(totals_of, by_order)), smoothing
        )

    return (
        blocks.groupBy("block")
        .cogroup(reduce(DataFrame.union, counts).groupBy("sender"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
        .withColumn("train_tokens", lit(n_train_tokens).cast("long"))
    )


def _sum_columns(df: DataFrame, *columns: str) -> tuple[int, ...]:
    return tuple(total or 0 for total in df.agg(*map(F.sum, columns)).first())


def _score_block(row: dict, counts: list[np.ndarray], smoothing: Smoothing) -> pa.Table:
    block = Block.of(row)
    log_probs = BackoffAutomaton.build(block, counts, smoothing).traverse(block.tokens)
    starts = lengths_to_offsets(block.lengths)[:-1] + 1
    unigram_log_probs = np.log10(smoothing.unigram(counts[0]))
    return pa.table(
        {
            "doc_id": pa.array(row["doc_ids"], pa.int64()),
            "trains": block.trains,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(
                (counts[0] > 0)[block.tokens], starts, dtype=np.int64
            ),
            "unigram_score": np.add.reduceat(unigram_log_probs[block.tokens], starts),
            "score": np.add.reduceat(log_probs, starts),
        }
    )
