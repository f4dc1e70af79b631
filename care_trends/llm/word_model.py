"""Per-language interpolated modified Kneser-Ney model over the full vocabulary.

No words are grouped into classes and no n-grams are pruned, so the model grows with the corpus and
does not fit on one machine. It is stored as sorted arrays of 64-bit hashes, sharded by hash. For
each order, highest first, every block of texts sends its counts to the shards and gets back the
corpus totals for its own n-grams. An n-gram costs one entry per block, however frequent it is.

A run is the data that one block sends to one shard. Runs get shorter as the corpus grows, so tasks
process them as whole columns rather than individually. The hashes are larger than the texts, so
they are shuffled in waves (one hash range at a time), and each wave frees its disk space before
the next starts.

A full-vocabulary model would memorise every text, including gibberish. Scoring is therefore
leave-one-out: a text's own n-grams are subtracted from the counts first, and duplicates of a text
share a single count with it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from care_trends.llm.arrays import (
    HASH_MULTIPLIER,
    HashLookup,
    combine,
    lookup_hashes,
    build_hash_lookup,
    hash_words,
    lengths_to_offsets,
    iter_segment_chunks,
    unique_hashes,
    utf8_bytes,
)
from care_trends.llm.crowds import compute_cluster_weights
from care_trends.llm.frames import LARGE_ROW_WRITE_OPTIONS, PartitionedTable, stored
from care_trends.llm.kneser_ney import FALLBACK_DISCOUNTS, validate_order
from care_trends.llm.text_blocks import (
    GAP,
    Block,
    TextBlocks,
    iter_blocks,
    get_block_array,
    pack_byte_planes,
    get_vocabulary_bytes,
    unpack_byte_planes,
)
from care_trends.session import settings

TOKENS_PER_SHARD = 1_000_000

# Waves per n-gram size. Bigrams are almost as numerous as trigrams and carry five counts each.
WAVES = {3: 4, 2: 8, 1: 2}

# A wave does little work per input byte, so start-up overhead would dominate smaller tasks.
_TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
}

# Counts are encoded as one byte. This sentinel means the value is next in the run's ``others``.
_OTHER = 255
_ADDRESS = ("shard", "block", "portion")
_TOTALS = "shard long, block long, portion long, counts binary, others array<double>"
_RUNS = f"{_TOTALS}, hashes binary"
_TOTALS_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": LARGE_ROW_WRITE_OPTIONS["parquet.block.size"],
}

# A census is the total n-gram count followed by the counts-of-counts for 1, 2, 3, 4 and 5+.
_CENSUS_SIZE = 6


@dataclass(frozen=True)
class WordModel:
    """Count statistics (``censuses``) by language and n-gram size. The blocks store the counts."""

    order: int
    censuses: dict[tuple[int, int], list[int]]

    def perplexities(self, block: Block) -> np.ndarray:
        """Return the per-token perplexity of each text in a block, including the end token.

        The block must have been part of the fit. Discounts and vocabulary size are computed over
        the whole language.
        """
        ring = _Ring.of(block)
        sizes = range(self.order, 0, -1)
        count_stats = [self.censuses[block["language"].as_py(), size] for size in sizes]
        ids = [ring.grams(size)[-1] for size in sizes]
        levels = [
            _Level.of(block, size, stats) for size, stats in zip(sizes, count_stats)
        ]
        # The final backoff is uniform over the language's vocabulary plus one unknown word.
        uniform_prob = 1 / (sum(count_stats[-1][1:]) + 1)
        lengths = get_block_array(block, "lengths")
        return np.concatenate(
            [
                _compute_perplexities(
                    levels,
                    uniform_prob,
                    lengths[texts],
                    [level_ids[positions] for level_ids in ids],
                )
                for texts, positions in iter_segment_chunks(
                    lengths_to_offsets(lengths + GAP)
                )
            ]
        )


def fit_word_model(blocks: TextBlocks, crowds: HashLookup, order: int = 3) -> WordModel:
    """Count all n-grams and update each block with the corpus totals for its own n-grams."""
    validate_order(order)
    blocks.update(
        _count_duplicate_signatures(blocks),
        {"weights": "array<double>"},
        partial(_compute_text_weights, crowds),
    )
    count_stats = {}
    for size in range(order, 0, -1):
        column_types = dict.fromkeys(
            (f"counts_{size}", f"contexts_{size}", "led"), "array<binary>"
        )
        totals = _aggregate_corpus_counts(
            blocks, size, "weights" if size == order else "led"
        )
        blocks.update(
            totals,
            column_types | {"census": "array<long>"},
            partial(_collect_block_totals, size),
        )
        sums = (F.sum(col("census")[i]) for i in range(_CENSUS_SIZE))
        for language, *stats in blocks.frame.groupBy("language").agg(*sums).collect():
            count_stats[language, size] = stats
    return WordModel(order, count_stats)


@dataclass(frozen=True)
class _Ring:
    """A block's texts as a circular array of indices into ``hashes``. Token 0 is a boundary."""

    tokens: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "_Ring":
        hashes = np.append(
            np.uint64(0), np.maximum(hash_words(*get_vocabulary_bytes(block)), 1)
        )
        language = np.array([block["language"].as_py()])
        return cls(unpack_byte_planes(block["tokens"]), combine(language, hashes))

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one end position per distinct n-gram, in hash order, and each position's ID."""
        if size > 1:
            return unique_hashes(
                _rolling_hashes(self.hashes.take(self.tokens), size).byteswap(True)
            )[1:]
        distinct, _, ranks = unique_hashes(self.hashes.byteswap())
        ids = ranks.take(self.tokens)
        positions = np.empty(len(distinct), np.int64)
        positions[ids] = np.arange(len(ids))
        return positions, ids

    def wave(self, size: int, wave: int, n_waves: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and hashes of the n-grams in one wave's hash range.

        A hash's leading byte depends on only one byte per word, so the range filter is cheap.
        """
        leading_bytes = _rolling_hashes(
            self.hashes.astype(np.uint8).take(self.tokens), size
        )
        low, high = (256 * bound // n_waves for bound in (wave, wave + 1))
        positions = np.flatnonzero((leading_bytes >= low) & (leading_bytes <= high - 1))
        hashes = self.hashes.take(self.tokens.take(positions))
        for lag in range(1, size):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes.take(self.tokens.take(positions - lag))
        return positions, hashes.byteswap(True)


@dataclass(frozen=True)
class _Level:
    """A block's n-gram ``counts`` for one size, with each context's total and discounted mass."""

    discounts: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    freed: np.ndarray

    @classmethod
    def of(cls, block: Block, size: int, census: list[int]) -> "_Level":
        if size > 1:
            sort_order = _argsort_by_count(
                unpack_byte_planes(block[f"counts_{size - 1}"])
            )
            n1, n2, n3_plus, excess = unpack_byte_planes(
                block[f"contexts_{size - 1}"]
            ).reshape(4, -1)
            total = n1 + 2 * n2 + 3 * n3_plus + excess
        else:
            sort_order, (total, n1, n2), n3_plus = [0], census[:3], sum(census[3:])
        discounts, (totals, backoff_mass) = _estimate_discounts(census), np.empty(
            (2, len(sort_order))
        )
        totals[sort_order] = total
        backoff_mass[sort_order] = (
            discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus
        )
        return cls(
            discounts, unpack_byte_planes(block[f"counts_{size}"]), totals, backoff_mass
        )


def _rolling_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the polynomial hash of the n-gram ending at each position, in the input's dtype."""
    hashes = word_hashes.copy()
    multiplier = np.uint64(HASH_MULTIPLIER).astype(word_hashes.dtype)
    for lag in range(1, size):
        hashes *= multiplier
        hashes[lag:] += word_hashes[:-lag]
        hashes[:lag] += word_hashes[-lag:]
    return hashes


def _count_duplicate_signatures(blocks: TextBlocks) -> PartitionedTable:
    """Return each block's signatures that occur more than once in the corpus, with their counts."""
    block_counts = stored(
        blocks.frame.select(
            "block", "portion", explode("signatures").alias("signature")
        )
        .groupBy("block", "portion", "signature")
        .count()
    )
    corpus_counts = (
        block_counts.groupBy("signature")
        .agg(F.sum("count").alias("n_copies"))
        .filter("n_copies > 1")
    )
    duplicates = PartitionedTable(block_counts.sparkSession)
    duplicates.append(
        block_counts.drop("count")
        .join(corpus_counts, "signature")
        .hint("rebalance", "portion")
    )
    return duplicates


def _compute_text_weights(crowds: HashLookup, block: Block, copies: pa.Table) -> dict:
    duplicate_counts = build_hash_lookup(
        copies["signature"].to_numpy(), copies["n_copies"].to_numpy()
    )
    n_copies = lookup_hashes(duplicate_counts, get_block_array(block, "signatures"), 1)
    return {
        "weights": np.minimum(compute_cluster_weights(crowds, block)[0], 1 / n_copies)
    }


def _aggregate_corpus_counts(
    blocks: TextBlocks, size: int, source_col: str
) -> PartitionedTable:
    """Sum the n-gram counts derived from ``source_col`` across all blocks, one wave at a time."""
    n_shards = (
        blocks.n_tokens if size > 1 else blocks.n_distinct
    ) // TOKENS_PER_SHARD + 1
    texts = blocks.frame.select(
        "block", "portion", "language", "lengths", "tokens", "vocabulary", source_col
    )
    totals = PartitionedTable(texts.sparkSession)
    n_waves = blocks.n_steps(WAVES[size])
    for wave in range(n_waves):
        runs = texts.mapInArrow(
            partial(_split_into_shard_runs, size, n_shards, wave, n_waves), _RUNS
        )
        run_totals = runs.groupBy("shard").applyInArrow(_aggregate_runs, _TOTALS)
        with settings(texts.sparkSession, _TASK_SIZES):
            totals.append(run_totals.hint("rebalance", "portion"), **_TOTALS_OPTIONS)
    return totals


def _split_into_shard_runs(
    size: int, n_shards: int, wave: int, n_waves: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition each block's sorted hashes and counts for one wave by shard."""
    for block in iter_blocks(batches):
        positions, ngram_hashes = _Ring.of(block).wave(size, wave, n_waves)
        if not len(positions):
            continue
        hashes, _, ids = unique_hashes(ngram_hashes)
        count_fn = _weighted_counts if "weights" in block else _continuation_counts
        # A hash range that spans two waves is split into two shards.
        shards = ((hashes >> 32) * n_shards >> 32).view(np.int64) + wave
        starts = np.flatnonzero(np.diff(shards, prepend=-1))
        offsets = np.append(starts, len(hashes))
        yield pa.record_batch(
            {
                "shard": shards[starts],
                **{name: pa.repeat(block[name], len(starts)) for name in _ADDRESS[1:]},
                **_encode_count_columns(
                    count_fn(block, positions, ids, len(hashes)), offsets
                ),
                "hashes": _split_to_binary_array(hashes, offsets),
            }
        )


def _weighted_counts(
    block: Block, places: np.ndarray, ids: np.ndarray, n: int
) -> np.ndarray:
    """Count highest-order n-grams, weighting each word and end token by its text's weight."""
    ends = np.cumsum(get_block_array(block, "lengths") + GAP)
    n_positions = np.diff(np.searchsorted(places, ends), prepend=0)
    weights = np.repeat(get_block_array(block, "weights"), n_positions)
    return np.bincount(
        ids, weights * (places <= np.repeat(ends - GAP, n_positions)), n
    )[:, None]


def _continuation_counts(
    block: Block, places: np.ndarray, ids: np.ndarray, n: int
) -> np.ndarray:
    """Count lower-order n-grams by their number of distinct preceding tokens.

    Each n-gram also gets four context statistics: the number of its extensions with a count of
    1, 2 and 3+, and the sum of their counts in excess of 3. Each longer n-gram is reported only by
    the block that owns it.
    """
    owned_counts = unpack_byte_planes(block["led"])
    next_counts = owned_counts.take(places + 1, mode="wrap")
    counts = np.bincount(
        ids * np.int64(5) + np.minimum(next_counts, 3), minlength=5 * n
    ).reshape(n, 5)
    counts[:, 0] = np.bincount(ids, owned_counts.take(places) > 0, n)
    counts[:, 4] = np.bincount(ids, np.maximum(next_counts - 3, 0), n)
    return counts


def _aggregate_runs(runs: pa.Table) -> pa.Table:
    """Return each run's n-gram totals, rounded up, with an ownership flag as the last value.

    An n-gram is owned by the first block that contains it.
    """
    runs = runs.sort_by("block")
    data, offsets = utf8_bytes(runs["hashes"].combine_chunks())
    _, first_indices, ids = unique_hashes(data.view(np.uint64))
    counts = _decode_counts(runs, len(ids), np.float64)
    sums = [np.bincount(ids, column) for column in counts.T]
    # Only the first count column can be weighted, so only it needs rounding.
    sums[0] = np.maximum(np.ceil(sums[0] - 1e-4), sums[0] > 0)
    min_dtype = np.min_scalar_type(int(max(column.max() for column in sums)))
    totals = np.stack(
        [*sums, np.zeros(len(first_indices))], 1, dtype=min_dtype, casting="unsafe"
    )
    totals = totals.take(ids, axis=0)
    totals[first_indices, -1] = 1
    return pa.table(
        {name: runs[name] for name in _ADDRESS}
        | _encode_count_columns(totals, offsets // 8)
    )


def _collect_block_totals(size: int, block: Block, answers: pa.Table) -> dict:
    """Assemble the corpus totals for a block's n-grams.

    ``led`` stores the count of each n-gram that the block owns, at one of its positions.
    """
    positions, ids = _Ring.of(block).grams(size)
    totals = _decode_counts(answers.sort_by("shard"), len(positions), np.int64)
    counts = totals[:, 0].copy()
    owned_counts = totals[:, 0] * totals[:, -1]
    owned_by_position = np.zeros(len(ids), np.min_scalar_type(owned_counts.max()))
    owned_by_position[positions] = owned_counts
    contexts = totals[:, 1:-1].astype(np.min_scalar_type(totals.max()))
    counts_of_counts = np.bincount(
        np.minimum(owned_counts, _CENSUS_SIZE - 1), minlength=_CENSUS_SIZE
    )
    return {
        f"counts_{size}": pack_byte_planes(counts),
        f"contexts_{size}": pack_byte_planes(
            contexts.take(_argsort_by_count(counts), axis=0).T.ravel()
        ),
        "led": pack_byte_planes(owned_by_position),
        "census": np.append(owned_counts.sum(), counts_of_counts[1:]),
    }


def _argsort_by_count(counts: np.ndarray) -> np.ndarray:
    """Return the storage order for contexts. Grouping similar counts improves compression."""
    return np.argsort(np.minimum(counts, 2**16 - 1).astype(np.uint16), kind="stable")


def _encode_count_columns(
    counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Encode ``counts``, which has one row per n-gram, and split it into runs at ``offsets``."""
    counts, offsets = counts.ravel(), offsets * counts.shape[1]
    byte_counts = np.minimum(
        counts, _OTHER, out=np.empty(len(counts), np.uint8), casting="unsafe"
    )
    byte_counts[byte_counts != counts] = _OTHER
    escaped_indices = np.flatnonzero(byte_counts == _OTHER)
    return {
        "counts": _split_to_binary_array(byte_counts, offsets),
        "others": pa.ListArray.from_arrays(
            escaped_indices.searchsorted(offsets), counts[escaped_indices] * 1.0
        ),
    }


def _decode_counts(runs: pa.Table, n_grams: int, dtype: type) -> np.ndarray:
    byte_counts, _ = utf8_bytes(runs["counts"].combine_chunks())
    counts = byte_counts.astype(dtype)
    counts[byte_counts == _OTHER] = runs["others"].combine_chunks().flatten().to_numpy()
    return counts.reshape(n_grams, -1)


def _split_to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _estimate_discounts(census: list[int]) -> np.ndarray:
    """Estimate the Kneser-Ney discounts for counts of 0, 1, 2 and 3+."""
    discounts, (_, n1, n2, *_) = np.array([0, *FALLBACK_DISCOUNTS]), census
    for count in (1, 2, 3):
        if n1 and census[count]:
            estimate = (
                count
                - (count + 1) * n1 / (n1 + 2 * n2) * census[count + 1] / census[count]
            )
            if 0 < estimate < count:
                discounts[count] = estimate
    return discounts


def _unique_ngrams_per_text(
    text_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one position per distinct (text, n-gram) pair, and the inverse index."""
    keys = (text_ids << int(ids.max()).bit_length() | ids).view(np.uint64)
    return unique_hashes(keys << 63 - int(keys.max()).bit_length())[1:]


def _compute_perplexities(
    levels: list[_Level],
    uniform_prob: float,
    lengths: np.ndarray,
    ids: list[np.ndarray],
) -> np.ndarray:
    """Compute leave-one-out perplexities from each level's n-gram IDs, indexed by end position."""
    text_ids = np.repeat(np.arange(len(lengths)), lengths + GAP)
    is_predicted = np.arange(len(text_ids)) <= (np.cumsum(lengths + GAP) - GAP).take(
        text_ids
    )
    probs = np.zeros(len(text_ids))
    backoff_weights = np.ones(len(text_ids))
    # Each position's contribution to its n-gram's count, which is subtracted before scoring.
    contributions = is_predicted
    first_indices, ngram_inverse = _unique_ngrams_per_text(text_ids, ids[0])
    for level, ngram_ids, lower_order_ids in zip(
        levels, ids, [*ids[1:], np.zeros_like(text_ids)]
    ):
        corpus_counts = level.counts.take(ngram_ids.take(first_indices))
        loo_counts = np.maximum(
            corpus_counts - np.bincount(ngram_inverse, contributions).astype(np.int64),
            0,
        )
        discounts = level.discounts.take(loo_counts, mode="clip")

        prefix_ids = np.roll(lower_order_ids, 1).take(first_indices)
        context_indices, context_inverse = _unique_ngrams_per_text(
            text_ids.take(first_indices), prefix_ids
        )
        context_ids = prefix_ids.take(context_indices)
        context_totals = level.totals.take(context_ids) - np.bincount(
            context_inverse, corpus_counts - loo_counts
        )
        backoff_mass = level.freed.take(context_ids)
        backoff_mass -= np.bincount(
            context_inverse,
            level.discounts.take(corpus_counts, mode="clip") - discounts,
        )
        divisor = np.maximum(context_totals, 1)
        probs += backoff_weights * (
            (loo_counts - discounts) / divisor.take(context_inverse)
        ).take(ngram_inverse)
        backoff_weights *= (
            np.where(context_totals > 0, backoff_mass / divisor, 1)
            .take(context_inverse)
            .take(ngram_inverse)
        )

        contributions = np.zeros(len(text_ids))
        contributions[first_indices] = (loo_counts == 0) & (corpus_counts > 0)
        if level is not levels[-1]:
            first_indices, ngram_inverse = _unique_ngrams_per_text(
                text_ids, lower_order_ids
            )
    neg_log_probs = -np.log(probs + backoff_weights * uniform_prob) * is_predicted
    return np.exp(np.bincount(text_ids, neg_log_probs) / (lengths + 1))
