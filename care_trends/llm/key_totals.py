"""Aggregate counts by 64-bit key and return to each sender the totals for its keys.

Keys are shuffled as compressed sorted runs rather than as rows. A sender partitions its keys by
hash range and sends each run to the shard that owns the range, which responds in request order. One
shuffle therefore does both the aggregation and the lookup, and a key costs one entry per sender
regardless of how often it occurs there.

With very many shards, runs would shrink to single keys. Requests are then routed through layers of
relays, each of which merges the runs of several senders and forwards the combined request, as in a
butterfly allreduce (Zhao and Canny, 2014). This keeps runs long and each group about the size of
one sender's data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from care_trends.llm.frames import LARGE_ROW_WRITE_OPTIONS, stored

MAX_FAN_OUT = 1024

REQUEST_SCHEMA = "shard long, sender long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, sender long, counts binary, n_distinct long"


@dataclass(frozen=True)
class Routing:
    """Each of ``n_layers`` layers splits the previous one's hash ranges into ``fan_out`` parts."""

    fan_out: int
    n_layers: int

    @classmethod
    def over(cls, n_shards: int, max_fan_out: int = MAX_FAN_OUT) -> "Routing":
        n_layers = max(math.ceil(math.log(n_shards, max_fan_out)), 1)
        return cls(math.ceil(n_shards ** (1 / n_layers)), n_layers)

    def requests(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, layer: int = 1
    ) -> pa.Table:
        """Partition a sender's sorted, distinct keys into one run per shard of ``layer``."""
        shards, starts = np.unique(
            (keys >> 32) * self.fan_out**layer >> 32, return_index=True
        )
        return pa.table(
            {
                "shard": shards.astype(np.int64),
                "sender": np.full(len(shards), sender),
                "keys": pa.array(
                    map(pack_sorted, np.split(keys, starts)[1:]), pa.binary()
                ),
                "counts": pa.array(
                    map(pack, np.split(counts, starts)[1:]), pa.binary()
                ),
            }
        )


def aggregate_key_counts(
    requests: DataFrame, routing: Routing, layer: int = 1
) -> DataFrame:
    """Return one response per request. ``n_distinct`` sums to the number of keys with total > 0."""
    if layer == routing.n_layers:
        return requests.groupBy("shard").applyInArrow(
            _respond_from_local_totals, _RESPONSE_SCHEMA
        )

    def forward_requests(runs: pa.Table) -> pa.Table:
        keys, totals, _ = _merge_runs(runs)
        return routing.requests(runs["relay"][0].as_py(), keys, totals, layer + 1)

    n_relays = routing.fan_out ** (routing.n_layers - layer)
    with_relay = requests.withColumn("relay", pmod(xxhash64("sender"), lit(n_relays)))
    relays = stored(with_relay, **LARGE_ROW_WRITE_OPTIONS).groupBy("shard", "relay")
    responses = aggregate_key_counts(
        relays.applyInArrow(forward_requests, REQUEST_SCHEMA), routing, layer + 1
    )
    with_parent = responses.withColumn("parent", expr(f"shard DIV {routing.fan_out}"))
    responses_by_relay = stored(with_parent, **LARGE_ROW_WRITE_OPTIONS).groupBy(
        "parent", "sender"
    )
    return relays.cogroup(responses_by_relay).applyInArrow(
        _respond_from_next_layer, _RESPONSE_SCHEMA
    )


def totals_of(answers: pa.Table) -> np.ndarray:
    """Concatenate the totals from one sender's responses, in key order."""
    shard_totals = map(unpack, answers.sort_by("shard")["counts"].to_pylist())
    return np.concatenate([np.empty(0, np.uint64), *shard_totals])


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, so that unused high bytes take almost no space."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<u8").ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed))


def _merge_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct keys, their summed counts, and each run's indices into those keys."""
    run_keys = list(map(unpack_sorted, runs["keys"].to_pylist()))
    counts = np.concatenate(list(map(unpack, runs["counts"].to_pylist())))
    keys, inverse = np.unique(np.concatenate(run_keys), return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.uint64)
    return keys, totals, np.split(inverse, np.cumsum(list(map(len, run_keys)))[:-1])


def _respond_from_local_totals(runs: pa.Table) -> pa.Table:
    _, totals, run_indices = _merge_runs(runs)
    return _build_responses(runs, totals, run_indices, np.count_nonzero(totals))


def _respond_from_next_layer(runs: pa.Table, onward: pa.Table) -> pa.Table:
    return _build_responses(
        runs,
        totals_of(onward),
        _merge_runs(runs)[2],
        onward["n_distinct"].to_numpy().sum(),
    )


def _build_responses(
    runs: pa.Table, totals: np.ndarray, run_indices: list[np.ndarray], n_distinct: int
) -> pa.Table:
    return pa.table(
        {
            "shard": runs["shard"],
            "sender": runs["sender"],
            "counts": [pack(totals[indices]) for indices in run_indices],
            "n_distinct": n_distinct * (np.arange(len(runs)) == 0),
        }
    )
