"""Aggregate counts of 64-bit keys across all blocks of a corpus and return the global totals to each block.

Each block partitions its sorted keys by hash range and sends them to a bounded number of nodes, which sum
the counts by key. For a large corpus, each node forwards its merged keys in the same way to nodes that
cover narrower hash ranges and more of the corpus, until every key reaches its single owner node.
Totals are returned along the same paths in request order, so responses do not need to include keys.

Each sender contacts at most ``FAN_OUT`` nodes. The message count therefore scales with corpus size times
the small number of levels, and each node's fan-in is bounded even for hot keys.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelworks.llm.frames import store
from reelworks.llm.words import (
    to_bytes_and_offsets,
    to_binary_array,
    lengths_to_offsets,
)
from reelworks.sources.scratch import new_scratch_path, scratch_scope

FAN_OUT = 512

# Nearly all counts are below this value and are encoded in a single byte.
_OVERFLOW_MARKER = 255
_COUNTS_SCHEMA = "small binary, large binary"
_REQUEST_SCHEMA = f"sender int, node int, keys binary, {_COUNTS_SCHEMA}"
_RELAY_SCHEMA = f"sender int, keys binary, {_COUNTS_SCHEMA}, askers binary, offsets binary, places binary"
_RESPONSE_SCHEMA = f"sender int, node int, {_COUNTS_SCHEMA}, counted_keys long"

KeyCountExtractor = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class Route(NamedTuple):
    """A routing topology with ``levels`` levels of ``fan_out ** levels`` nodes each."""

    levels: int
    fan_out: int

    @classmethod
    def to(cls, min_nodes: int) -> "Route":
        """Return the route with the fewest levels that has at least ``min_nodes`` nodes per level."""
        levels = next(levels for levels in range(1, 64) if FAN_OUT**levels >= min_nodes)
        return cls(
            levels,
            next(
                fan_out
                for fan_out in range(1, FAN_OUT + 1)
                if fan_out**levels >= min_nodes
            ),
        )

    @property
    def nodes(self) -> int:
        return self.fan_out**self.levels


class GlobalCounts(NamedTuple):
    """The materialized responses (``answers``) for each ``sender``, and the number of keys with a positive total."""

    answers: DataFrame
    counted_keys: int


def aggregate_counts(
    blocks: DataFrame, extract_counts: KeyCountExtractor, route: Route
) -> GlobalCounts:
    """Compute global totals for ``blocks``, one row per ``sender``. ``extract_counts`` returns a row's sorted keys and counts."""
    return _aggregate_level(
        blocks.withColumn("origin", F.pmod(F.xxhash64("sender"), F.lit(route.nodes))),
        extract_counts,
        route,
        1,
    )


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals from all responses to one sender, in that sender's key order."""
    return _unpack_counts(answers.sort_by("node"))[0]


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode each segment as one byte per count, storing counts that overflow separately at full width."""
    is_large = counts >= _OVERFLOW_MARKER
    return {
        "small": to_binary_array(
            np.minimum(counts, _OVERFLOW_MARKER).astype(np.uint8), offsets
        ),
        "large": to_binary_array(
            counts[is_large], lengths_to_offsets(is_large)[offsets]
        ),
    }


def _unpack_counts(
    messages: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    small, offsets = _column_bytes(messages["small"])
    counts = small.astype(np.int64)
    counts[small == _OVERFLOW_MARKER] = _column_bytes(messages["large"])[0].view(
        np.int64
    )
    return counts, offsets


def _aggregate_level(
    senders: DataFrame, extract_counts: KeyCountExtractor, route: Route, level: int
) -> GlobalCounts:
    """Aggregate recursively from ``level``. A node id is ``corpus shard * number of ranges + hash range``."""
    num_ranges = route.fan_out**level

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)
        ):
            first_node = row["origin"][0].as_py() // route.fan_out * num_ranges
            yield _build_requests(
                row["sender"][0], first_node, num_ranges, *extract_counts(row)
            )

    # Use one task per node; by default, Spark would size the tasks by the number of cores.
    requests = (
        senders.mapInArrow(emit_requests, _REQUEST_SCHEMA)
        .repartitionById(route.nodes, "node")
        .groupBy("node")
    )
    if level == route.levels:
        responses = store(requests.applyInArrow(_respond_to_requests, _RESPONSE_SCHEMA))
        return GlobalCounts(
            responses, responses.agg(F.sum("counted_keys")).first()[0] or 0
        )
    path = new_scratch_path(senders.sparkSession, "answers")
    with scratch_scope(senders.sparkSession):
        relays = store(requests.applyInArrow(_build_relay, _RELAY_SCHEMA))
        next_senders = relays.select(
            "sender",
            "keys",
            "small",
            "large",
            F.floor(F.col("sender") / num_ranges).alias("origin"),
        )
        downstream = _aggregate_level(
            next_senders, _decode_relay_counts, route, level + 1
        )
        routing_state = relays.select("sender", "askers", "offsets", "places").groupBy(
            "sender"
        )
        responses = routing_state.cogroup(
            downstream.answers.groupBy("sender")
        ).applyInArrow(_relay_responses, _RESPONSE_SCHEMA)
        return GlobalCounts(store(responses, path), downstream.counted_keys)


def _build_requests(
    sender: pa.Scalar,
    first_node: int,
    num_ranges: int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    range_ids = (
        (keys >> np.uint64(32)) * np.uint64(num_ranges) >> np.uint64(32)
    ).astype(np.int32)
    offsets = np.flatnonzero(np.diff(range_ids, prepend=-1, append=num_ranges))
    header = {
        "sender": pa.repeat(sender, len(offsets) - 1),
        "node": first_node + range_ids[offsets[:-1]],
    }
    return pa.record_batch(
        {
            **header,
            "keys": to_binary_array(keys, offsets),
            **_pack_counts(counts, offsets),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their summed counts, each entry's index into those keys, and the request offsets."""
    counts, offsets = _unpack_counts(requests)
    keys, key_indices = np.unique(
        _column_bytes(requests["keys"])[0].view(np.uint64), return_inverse=True
    )
    return (
        keys,
        np.bincount(key_indices, counts).astype(np.int64),
        key_indices.astype(np.int32),
        offsets,
    )


def _respond_to_requests(requests: pa.Table) -> pa.Table:
    _, totals, key_indices, offsets = _merge_requests(requests)
    requesters = requests["sender"].to_numpy()
    node = requests["node"][0].as_py()
    return _answers(
        node, requesters, totals[key_indices], offsets, np.count_nonzero(totals)
    )


def _build_relay(requests: pa.Table) -> pa.Table:
    """Build one row with the merged counts a node forwards and the routing state it needs to respond later."""
    keys, sums, key_indices, offsets = _merge_requests(requests)
    routing_state = {
        "askers": requests["sender"].to_numpy(),
        "offsets": offsets,
        "places": key_indices,
    }
    payload = {"keys": [keys.tobytes()], **_pack_counts(sums, np.array([0, len(sums)]))}
    return pa.table(
        {
            "sender": requests["node"][:1],
            **payload,
            **{name: [arr.tobytes()] for name, arr in routing_state.items()},
        }
    )


def _decode_relay_counts(relay: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return _column_bytes(relay["keys"])[0].view(np.uint64), _unpack_counts(relay)[0]


def _relay_responses(relay: pa.Table, answers: pa.Table) -> pa.Table:
    requesters, key_indices = (
        _column_bytes(relay[name])[0].view(np.int32) for name in ("askers", "places")
    )
    offsets = _column_bytes(relay["offsets"])[0].view(np.int64)
    return _answers(
        relay["sender"][0].as_py(),
        requesters,
        decode_totals(answers)[key_indices],
        offsets,
    )


def _answers(
    node: int,
    askers: np.ndarray,
    totals: np.ndarray,
    offsets: np.ndarray,
    counted_keys: int = 0,
) -> pa.Table:
    """Build one response per requester. Only the first carries the node's ``counted_keys``."""
    header = {"sender": askers, "node": np.full(len(askers), node, np.int32)}
    padded_key_count = np.pad([counted_keys], (0, len(askers) - 1))
    return pa.table(
        {**header, **_pack_counts(totals, offsets), "counted_keys": padded_key_count}
    )


def _column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return to_bytes_and_offsets(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
