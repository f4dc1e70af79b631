"""Block storage for a corpus that is tokenized into words once and read repeatedly by models.

A block is one row holding a few megabytes of text in a single language, as compressed word ids. Its
metadata arrays have one element per text.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id, xxhash64

from care_trends.llm.arrays import Words, lengths_to_offsets, slice_batches, utf8_bytes
from care_trends.llm.frames import (
    LARGE_ROW_WRITE_OPTIONS,
    ROW_KEY,
    PartitionedTable,
    validate_language_count,
    row_key,
    sanitise_text,
)

BLOCK_BYTES = 8 * 1024 * 1024
N_PORTIONS = 6

# Work is split into steps to limit disk usage. Below this many tokens, another job isn't worth it.
MIN_TOKENS_PER_STEP = 16_000_000

# Number of zeros after each text's tokens: an end marker, then padding before the next text.
GAP = 2

_WAITING_BLOCKS = 3

_BLOCKS = """language long, doc_id array<long>, text_hash array<long>, lengths array<long>,
    n_tokens long, n_distinct long, tokens array<binary>, vocabulary binary"""

# Maps a language key, texts in that language and their words to named integer feature arrays.
FeatureExtractor = Callable[[int, pa.Array, Words], dict[str, np.ndarray]]
Block = dict[str, pa.Scalar]


def language_key() -> Column:
    """Hash ``lang`` to a numeric key. Documents with a null language share a separate model."""
    return xxhash64("lang").alias("language")


class TextBlocks:
    """Stores documents as blocks until closed, with the feature arrays computed by ``describe``."""

    def __init__(
        self, docs: DataFrame, feature_names: Sequence[str], describe: FeatureExtractor
    ):
        validate_language_count(docs)
        schema = ", ".join(
            [_BLOCKS, *(f"{name} array<long>" for name in feature_names)]
        )
        blocks = (
            docs.select(*row_key(), language_key(), sanitise_text().alias("text"))
            .mapInArrow(partial(_encode_blocks, BLOCK_BYTES, describe), schema)
            .withColumn("block", monotonically_increasing_id())
            .withColumn(
                "portion", expr(f"pmod(block - spark_partition_id(), {N_PORTIONS})")
            )
        )
        self._table = PartitionedTable(docs.sparkSession)
        self._table.append(blocks, **LARGE_ROW_WRITE_OPTIONS)
        totals = self.frame.agg(F.sum("n_tokens"), F.sum("n_distinct")).first()
        self.n_tokens, self.n_distinct = (total or 0 for total in totals)

    @property
    def frame(self) -> DataFrame:
        """The current blocks as a DataFrame, valid until the next :meth:`update`."""
        return self._table.read()

    def n_steps(self, max_steps: int) -> int:
        """Return the number of steps to split a shuffle into, based on the corpus size."""
        return min(max_steps, self.n_tokens // MIN_TOKENS_PER_STEP + 1)

    def update(
        self,
        rows: PartitionedTable,
        column_types: dict[str, str],
        update_fn: Callable[[Block, pa.Table], dict],
    ) -> None:
        """Set the columns in ``column_types`` by applying ``update_fn`` to each block and its rows.

        This consumes and closes ``rows``. Partitions of both tables are dropped as they are
        processed, to avoid keeping two copies of the corpus on disk.
        """
        blocks, old_table = self.frame, self._table
        new_columns = {
            name: lit(None).cast(dtype) for name, dtype in column_types.items()
        }
        schema = blocks.withColumns(new_columns).schema

        def update_block(block: pa.Table, block_rows: pa.Table) -> pa.Table:
            updates = update_fn(next(iter_blocks([block])), block_rows)
            existing_columns = dict(zip(block.column_names, block.columns))
            return pa.table(
                existing_columns | {name: [value] for name, value in updates.items()}
            )

        self._table = PartitionedTable(blocks.sparkSession)
        for partitions in np.array_split(range(N_PORTIONS), self.n_steps(N_PORTIONS)):
            in_step = col("portion").isin(partitions.tolist())
            step_blocks, step_rows = (
                table.read().filter(in_step).groupBy("block")
                for table in (old_table, rows)
            )
            self._table.append(
                step_blocks.cogroup(step_rows).applyInArrow(update_block, schema),
                **LARGE_ROW_WRITE_OPTIONS,
            )
            for table in (old_table, rows):
                table.drop(partitions)
        for table in (old_table, rows):
            table.close()

    def close(self) -> None:
        self._table.close()


def iter_blocks(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch[name][row] for name in batch.column_names}


def get_block_array(block: Block, name: str) -> np.ndarray:
    return block[name].values.to_numpy()


def get_vocabulary_bytes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's vocabulary as space-terminated words in a byte array, and their offsets.

    A token id is a 1-based index into this vocabulary.
    """
    data = np.frombuffer(zstandard.decompress(block["vocabulary"].as_py()), np.uint8)
    return data, np.append(0, np.flatnonzero(data == ord(" ")) + 1)


def get_block_words(block: Block) -> Words:
    data, offsets = get_vocabulary_bytes(block)
    buffers = map(
        pa.py_buffer, (offsets - np.arange(len(offsets)), data[data != ord(" ")])
    )
    vocabulary = pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers).cast(
        pa.string()
    )
    tokens = unpack_byte_planes(block["tokens"])
    return Words(
        tokens[tokens > 0] - 1,
        lengths_to_offsets(get_block_array(block, "lengths")),
        vocabulary,
    )


def pack_byte_planes(values: np.ndarray) -> list[bytes]:
    """Split non-negative integers into compressed byte planes, most significant first."""
    shifts = range(0, max(int(values.max(initial=0)).bit_length(), 1), 8)
    return [
        zstandard.compress((values >> n).astype(np.uint8).tobytes(), 1)
        for n in shifts[::-1]
    ]


def unpack_byte_planes(packed: pa.ListScalar) -> np.ndarray:
    high_plane, *low_planes = (
        np.frombuffer(zstandard.decompress(x), np.uint8) for x in packed.as_py()
    )
    values = high_plane.astype(np.int32 if len(low_planes) < 3 else np.int64)
    for plane in low_planes:
        values <<= 8
        values |= plane
    return values


def _batch_by_language(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into single-language batches of about ``size`` bytes.

    The largest buffer is flushed early when the total buffered across languages reaches the limit.
    """
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for batch in slice_batches(batches, size // 8):
        for language in batch["language"].unique().to_pylist():
            buffers[language].append(
                batch.filter(pc.equal(batch["language"], language))
            )
            buffered_bytes[language] += buffers[language][-1].nbytes
            while (
                buffered_bytes[language] >= size
                or buffered_bytes.total() >= _WAITING_BLOCKS * size
            ):
                largest_language = max(buffered_bytes, key=buffered_bytes.get)
                del buffered_bytes[largest_language]
                yield pa.concat_batches(buffers.pop(largest_language))
    while buffers:
        yield pa.concat_batches(buffers.popitem()[1])


def _encode_blocks(
    size: int, describe: FeatureExtractor, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _batch_by_language(size, batches):
        language = batch["language"][0].as_py()
        words = Words.of(batch["text"])
        # Assign ids by descending frequency, then alphabetically; both improve compression.
        word_counts = pa.table({"n": np.bincount(words.ids), "word": words.distinct})
        order = pc.sort_indices(
            word_counts, [("n", "descending"), ("word", "ascending")]
        )
        word_to_token = np.empty(len(order), np.int32)
        word_to_token[order.to_numpy()] = np.arange(1, len(order) + 1)
        tokens = np.insert(
            word_to_token[words.ids], np.repeat(words.offsets[1:], GAP), 0
        )
        data, offsets = utf8_bytes(words.distinct.take(order))
        features = describe(language, batch["text"], words)
        yield pa.record_batch(
            {
                "language": [language],
                **{
                    name: pa.ListArray.from_arrays([0, len(batch)], batch[name])
                    for name in ROW_KEY
                },
                "lengths": [words.lengths],
                "n_tokens": [len(tokens)],
                "n_distinct": [len(order) + 1],
                "tokens": [pack_byte_planes(tokens)],
                "vocabulary": [
                    zstandard.compress(np.insert(data, offsets[1:], ord(" ")).data, 3)
                ],
                **{name: [values] for name, values in features.items()},
            }
        )
