"""Packing of documents into training sequences that each match the target source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In each cycle, a
queue is credited its share of a window, sends as many packets as its credit covers, and carries over the
remainder. Packets have a fixed size, so a queue's deficit after any number of cycles has a closed form. Each
task can therefore compute its exact starting deficits without waiting for earlier windows.

With one queue per source, there may be millions of queues. In that case, credit is distributed through a binary
tree in which each node tracks the deficit between its two children. A document only needs the totals of its
queue's ancestors, so no process has to hold all sources, and scheduling works the same for any number of them.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    crc32,
    desc,
    expr,
    lit,
    shiftright,
    when,
    xxhash64,
)

from tasteweave.functions import aliased_columns
from tasteweave.llm.tokens import Vocabulary
from tasteweave.llm.workers import SMALL_BATCH_CONF, slice_by_size, expand_counts
from tasteweave.operators.skew import lookup_join
from tasteweave.session import with_defaults
from tasteweave.settings import get_shuffle_partitions
from tasteweave.sources.scratch import materialize

PIECE_SCHEMA = "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, position bigint, ids binary"
# Cost of one packet in credits. Credits are integers, so deficits are exact.
PACKET_COST = 1 << 16
_TOKENS_PER_BATCH = 1 << 20
_UNBOUNDED = 1 << 52


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Scheduler for a fixed list of queues, with token counts `totals` and per-cycle credits `quanta`."""

    totals: np.ndarray
    quanta: np.ndarray
    packet_tokens: int

    @classmethod
    def of(
        cls,
        totals: Sequence[int],
        weights: Sequence[float],
        window: int,
        packet_tokens: int,
    ):
        """Split one window's credit by `weights`. Every quantum is at least 1, so all queues eventually drain."""
        bounds = np.rint(
            np.cumsum([0, *weights])
            / (sum(weights) or 1)
            * window
            * PACKET_COST
            / packet_tokens
        )
        return cls(
            np.array(totals, np.int64),
            np.maximum(np.diff(bounds).astype(np.int64), 1),
            packet_tokens,
        )

    def sent(self, queue, cycles):
        """Return the number of tokens sent by `queue` after the given number of cycles."""
        total = self.totals[queue]
        quantum = self.quanta[queue]
        active_cycles = np.minimum(
            cycles, self._cycle_of(queue, total // self.packet_tokens) + 1
        )
        return np.minimum(
            active_cycles * quantum // PACKET_COST * self.packet_tokens, total
        )

    def _cycle_of(self, queue, packet_idx):
        return ((packet_idx + 1) * PACKET_COST - 1) // self.quanta[queue]

    def serve(
        self, queue: np.ndarray, head: np.ndarray, n_tokens: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents into contiguous runs wherever tokens from other queues are interleaved.

        `head` is each document's token offset in its queue. Returns the runs in order, as (document index,
        offset in the document, length, position in the packed stream).
        """
        first_packet = head // self.packet_tokens
        last_packet = (head + n_tokens - 1) // self.packet_tokens
        first_cycle = self._cycle_of(queue, first_packet)
        doc_idx, step = expand_counts(
            np.minimum(
                self._cycle_of(queue, last_packet) - first_cycle,
                last_packet - first_packet,
            )
            + 1
        )
        queue, head, tail = queue[doc_idx], head[doc_idx], (head + n_tokens)[doc_idx]
        cycle = np.maximum(
            first_cycle[doc_idx] + step,
            self._cycle_of(queue, first_packet[doc_idx] + step),
        )

        begin = np.maximum(self.sent(queue, cycle), head)
        length = np.minimum(self.sent(queue, cycle + 1), tail) - begin
        position = begin.copy()
        for other_queue in range(len(self.totals)):
            position += np.where(
                other_queue == queue,
                0,
                self.sent(other_queue, cycle + (other_queue < queue)),
            )

        run_starts = np.flatnonzero(
            (step == 0) | (position != np.roll(position + length, 1))
        )
        return (
            doc_idx[run_starts],
            (begin - head)[run_starts],
            np.add.reduceat(length, run_starts),
            position[run_starts],
        )


class SchedulerNode(NamedTuple):
    """A scheduler tree node whose children hold `first` and `second` tokens, with `side` selecting one child.

    Each field has one entry per document. For every packet the node sends, both children are credited their
    shares, and the one with the larger deficit supplies it. Partial packets are sent last.
    """

    side: np.ndarray
    first: np.ndarray
    second: np.ndarray

    def sent(self, n_tokens: np.ndarray, packet_tokens: int) -> np.ndarray:
        """Return how many of the first `n_tokens` tokens sent by this node come from the selected child."""
        child_tokens, n_packets, credit, remainder_start = self._shares(packet_tokens)
        slot, offset = np.divmod(
            np.minimum(n_tokens, n_packets * packet_tokens), packet_tokens
        )
        before, after = (
            _exact_mul_add_div(
                slot + step, child_tokens // packet_tokens, credit, n_packets
            )
            for step in (0, 1)
        )
        return (
            before * packet_tokens
            + (after - before) * offset
            + np.clip(n_tokens - remainder_start, 0, child_tokens % packet_tokens)
        )

    def turn(self, token_idx: np.ndarray, packet_tokens: int) -> np.ndarray:
        """Map a token index in the selected child to its position in this node's output."""
        child_tokens, n_packets, credit, remainder_start = self._shares(packet_tokens)
        slot = _exact_mul_add_div(
            token_idx // packet_tokens + 1,
            n_packets,
            -credit - 1,
            child_tokens // packet_tokens,
        )
        return (
            np.where(
                token_idx // packet_tokens < child_tokens // packet_tokens,
                slot * packet_tokens,
                remainder_start,
            )
            + token_idx % packet_tokens
        )

    def _shares(self, packet_tokens: int) -> tuple[np.ndarray, ...]:
        n_packets = self.first // packet_tokens + self.second // packet_tokens
        credit = np.maximum(n_packets - self.side, 0) // 2
        remainder_start = n_packets * packet_tokens + self.side * (
            self.first % packet_tokens
        )
        return (
            np.where(self.side, self.second, self.first),
            n_packets,
            credit,
            remainder_start,
        )


def _exact_mul_add_div(
    values: np.ndarray, factor: np.ndarray, offset: np.ndarray, divisor: np.ndarray
) -> np.ndarray:
    """Compute (values * factor + offset) // divisor exactly, even if the product overflows.

    A floating-point estimate is corrected using its integer remainder.
    """
    divisor = np.maximum(divisor, 1)
    estimate = (values / divisor * factor).astype(np.int64)
    return estimate + (values * factor + offset - estimate * divisor) // divisor


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    window: int = 2048,
    weights: Mapping[str | None, float] | None = None,
    packet_tokens: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Pack documents, returning (doc_id, source, doc_tokens, start, length, sequence_id, offset, ids) per piece.

    Every token belongs to exactly one piece, and every sequence except the last is full. `ids` holds unsigned
    little-endian 32-bit integers. A source's share of a sequence is within a few packets of its target.

    `weights` maps sources to target shares, with the None key covering all unlisted sources combined. When a
    source is exhausted, its share is redistributed. By default, every source has its own queue and the targets
    are the corpus proportions, the only mixture that can be sustained to the end. Each cycle then produces
    exactly one sequence.

    Queues are ordered by a hash of `seed`, id, text and source, regardless of how `docs` is partitioned. Null
    text is treated as empty and a null source as unlisted. Every row is packed in full, including very long
    rows, duplicates and rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    if weights and min(weights.values()) < 0:
        raise ValueError("weights cannot be negative")
    id_type = vocabulary.id_type
    rank = xxhash64(lit(seed), "doc_id", "text", "source").alias("rank")
    encoded = docs.select(
        "doc_id",
        "source",
        rank,
        vocabulary.encode(docs.sparkSession, col("text")).alias("ids"),
    )
    with with_defaults(docs.sparkSession, SMALL_BATCH_CONF):
        encoded = materialize(
            encoded.withColumn(
                "doc_tokens", expr(f"length(ids) div {id_type.itemsize}")
            )
        )

    source_sizes = materialize(
        encoded.groupBy("source").agg(*aliased_columns(n_tokens="sum(doc_tokens)"))
    )
    if weights:
        totals = _queue_totals(source_sizes, weights)
        queue_weights = [weights.get(source, 0) for source in totals]
        schedule = DeficitRoundRobin.of(
            list(totals.values()), queue_weights, window, packet_tokens
        )
        source_pos = array_position(
            lit(list(totals)).cast("array<string>"), col("source")
        )
        queued = _assign_queues(
            encoded, when(source_pos > 0, source_pos).otherwise(len(totals)) - 1
        )
        serve = partial(_schedule_flat, schedule=schedule)
    else:
        queue = xxhash64("source")
        queued = _assign_queues(encoded, queue, _routes(source_sizes, queue))
        serve = partial(
            _schedule_hierarchical, window=window, packet_tokens=packet_tokens
        )
    pieces = queued.mapInArrow(
        partial(_split_into_pieces, serve=serve, window=window, id_type=id_type),
        PIECE_SCHEMA,
    )
    position_columns = aliased_columns(
        sequence_id=f"position div {window}", offset=f"position % {window}"
    )
    return pieces.select(
        "doc_id", "source", "doc_tokens", "start", "length", *position_columns, "ids"
    )


def _queue_totals(source_sizes: DataFrame, weights: Mapping) -> dict[str | None, int]:
    """Return token counts per weighted source, largest first, with all other sources summed under None."""
    totals = dict(
        source_sizes.filter(col("source").isin(*weights))
        .orderBy(desc("n_tokens"), "source")
        .collect()
    )
    return totals | {
        None: source_sizes.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
        - sum(totals.values())
    }


def _routes(source_sizes: DataFrame, queue: Column) -> DataFrame:
    """Return each queue's `route`: its ancestors from leaf to root, with its side and both children's token counts.

    The tree is a binary trie over the 64-bit queue keys.
    """
    queues = source_sizes.groupBy(queue.alias("queue")).agg(
        *aliased_columns(n_tokens="sum(n_tokens)")
    )
    bits = queues.selectExpr("*", "explode(sequence(0, 63)) AS bit")
    ancestors = bits.select(
        "*",
        *aliased_columns(
            side="getbit(queue, bit)", fork="shiftleft(shiftright(queue, bit) | 1, bit)"
        ),
    )
    nodes = ancestors.groupBy("fork").agg(
        *aliased_columns(
            first="sum(n_tokens * (1 - side))", second="sum(n_tokens * side)"
        )
    )
    route_nodes = lookup_join(
        ancestors,
        materialize(nodes.filter("first > 0 AND second > 0")),
        "fork",
        "queue",
    )
    route = aliased_columns(
        route="sort_array(collect_list(struct(bit, side, first, second)))"
    )
    return materialize(route_nodes.groupBy("queue").agg(*route))


def _assign_queues(
    encoded: DataFrame, queue: Column, routes: DataFrame | None = None
) -> DataFrame:
    """Add each document's `queue`, `head` (its token offset in the queue) and, if `routes` is given, `route`.

    Prefix sums run in parallel over rank ranges, so large queues stay distributed. Only range totals are combined.
    """
    range_bits = (8 * get_shuffle_partitions(encoded.sparkSession)).bit_length()
    ranged = encoded.withColumns(
        {"queue": queue, "range": shiftright("rank", 64 - range_bits)}
    )
    range_sizes = ranged.groupBy("queue", "range").agg(
        *aliased_columns(n_tokens="sum(doc_tokens)")
    )
    range_offset = (
        "sum(n_tokens) OVER (PARTITION BY queue ORDER BY range) - n_tokens AS earlier"
    )
    running_total = "sum(doc_tokens) OVER (PARTITION BY queue, range ORDER BY rank, doc_id ROWS UNBOUNDED PRECEDING)"
    head = f"earlier + {running_total} - doc_tokens AS head"
    ranges = range_sizes.selectExpr("queue", "range", range_offset)
    extra_columns = ["ids"]
    if routes is not None:
        ranges = ranges.join(routes, "queue", "left")
        extra_columns = ["ids", "route"]
    joined = ranged.join(ranges, ["queue", "range"])
    return joined.selectExpr(
        "bigint(doc_id) AS doc_id",
        "source",
        "doc_tokens",
        "queue",
        head,
        *extra_columns,
    )


def _schedule_flat(
    docs: pa.RecordBatch, schedule: DeficitRoundRobin
) -> tuple[np.ndarray, ...]:
    return schedule.serve(
        *(docs[name].to_numpy() for name in ("queue", "head", "doc_tokens"))
    )


def _schedule_hierarchical(
    docs: pa.RecordBatch, window: int, packet_tokens: int
) -> tuple[np.ndarray, ...]:
    """Schedule documents using their routes, returning runs in the same format as `DeficitRoundRobin.serve`.

    A bottom-up pass finds the cycle in which each packet is sent. A top-down pass finds how many tokens its queue
    and the preceding queues send in that cycle. Short routes are padded with nodes whose other child is empty.
    """
    head = docs["head"].to_numpy()
    tail = docs["head"].to_numpy() + docs["doc_tokens"].to_numpy()
    depths = docs["route"].value_lengths().fill_null(0).to_numpy()
    nodes = docs["route"].flatten()
    routes, (route_idx, level) = np.zeros(
        (depths.max(), len(SchedulerNode._fields), len(docs)), np.int64
    ), expand_counts(depths)
    routes[:, SchedulerNode._fields.index("first")] = _UNBOUNDED
    routes[level, :, route_idx] = np.column_stack(
        [nodes.field(name).to_numpy() for name in SchedulerNode._fields]
    )

    doc_idx, packet_idx = expand_counts(
        (tail - 1) // packet_tokens - head // packet_tokens + 1
    )
    end = (head[doc_idx] // packet_tokens + packet_idx + 1) * packet_tokens
    begin, end, runs = (
        np.maximum(end - packet_tokens, head[doc_idx]),
        np.minimum(end, tail[doc_idx]),
        [],
    )
    while len(doc_idx):
        output_pos = begin
        for node in routes:
            output_pos = SchedulerNode(*node[:, doc_idx]).turn(
                output_pos, packet_tokens
            )
        run_starts = np.flatnonzero(
            np.diff(doc_idx, prepend=-1) | np.diff(output_pos // window, prepend=-1)
        )
        doc_idx, begin, end, cycle = (
            doc_idx[run_starts],
            begin[run_starts],
            np.maximum.reduceat(end, run_starts),
            output_pos[run_starts] // window,
        )

        position = cycle * window
        sent = np.array([cycle, cycle + 1]) * window
        for node in (SchedulerNode(*node[:, doc_idx]) for node in routes[::-1]):
            total_sent = np.minimum(sent, node.first + node.second)
            sent = node.sent(sent, packet_tokens)
            position += node.side * np.diff(total_sent - sent, axis=0)[0]
        run_end = np.minimum(end, sent[1])
        runs.append(
            [
                doc_idx,
                begin - head[doc_idx],
                run_end - begin,
                position + begin - sent[0],
            ]
        )
        doc_idx, begin, end = (
            values[run_end < end] for values in (doc_idx, run_end, end)
        )
    runs = np.concatenate(runs, axis=1)
    return tuple(runs[:, np.lexsort(runs[1::-1])])


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], serve: Callable, window: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Schedule the queued documents and split the resulting runs at window boundaries."""
    for batch in batches:
        for row_slice in slice_by_size(
            batch["doc_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            docs = batch[row_slice]
            doc_idx, start, length, position = serve(docs)
            run_idx, piece_idx = expand_counts(
                (position + length - 1) // window - position // window + 1
            )
            window_start = (position[run_idx] // window + piece_idx) * window
            begin = np.maximum(position[run_idx], window_start)
            length = (
                np.minimum((position + length)[run_idx], window_start + window) - begin
            )

            ids = np.frombuffer(b"".join(docs["ids"].to_pylist()), id_type).astype(
                "<u4"
            )
            offsets = np.concatenate([[0], np.cumsum(length) * ids.itemsize]).astype(
                np.int32
            )
            piece_token_ids = pa.Array.from_buffers(
                pa.binary(),
                len(run_idx),
                [None, pa.py_buffer(offsets), pa.py_buffer(ids)],
            )
            doc_columns = {
                name: docs[name].take(doc_idx[run_idx])
                for name in ("doc_id", "source", "doc_tokens")
            }
            position_columns = {
                "start": (start - position)[run_idx] + begin,
                "length": length,
                "position": begin,
            }
            yield pa.record_batch(
                {**doc_columns, **position_columns, "ids": piece_token_ids}
            )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into (sequence_id, n_tokens, boundaries, ids), where `boundaries` holds the piece offsets.

    A short sequence is padded to `window`, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)",
            parts="sort_array(collect_list(struct(offset, ids)))",
        )
    )
    n_pad_tokens = f"if(bit_count(n_tokens) = 1, 0, int({window} - n_tokens))"
    padding = f"unhex(repeat('{pad_id.to_bytes(4, 'little').hex()}', {n_pad_tokens}))"
    ids = f"concat(aggregate(parts.ids, X'', (so_far, part) -> concat(so_far, part)), {padding})"
    return grouped.select(
        "sequence_id", "n_tokens", *aliased_columns(boundaries="parts.offset", ids=ids)
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each piece's token ids so that readers can verify them."""
    metadata_columns = "doc_tokens", "sequence_id", "offset"
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *metadata_columns,
        "source",
        "ids",
    )
