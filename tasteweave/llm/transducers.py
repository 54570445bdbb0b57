"""Weighted acyclic automata that map fixed-length word sequences to counts.

An automaton has any number of start states, each keyed by (range, lang). It is built from its paths in sorted
order: each path reuses the arcs it shares with the previous path and adds only its suffix, so common prefixes
are stored once. The outgoing arcs at one depth form a *layer*, and arc j of a layer leads to state j of the next.
Counts are stored on the final states, and weights use the standard sum-product semiring.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# One row per start state. Each path is front-coded as its shared prefix length, suffix words and count.
AUTOMATA_SCHEMA = (
    "range bigint, lang string, shared binary, labels binary, counts array<bigint>"
)
_SYMBOL_BITS = 32


class Layer(NamedTuple):
    """Arcs in ascending order of source state and symbol."""

    sources: np.ndarray
    symbols: np.ndarray

    def follow(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each (state, symbol) pair, or -1 if no arc matches or either input is -1."""
        arc_keys = np.append(self.sources << _SYMBOL_BITS | self.symbols, -1)
        lookup_keys = states << _SYMBOL_BITS | symbols
        indices = np.searchsorted(arc_keys[:-1], lookup_keys)
        return np.where(
            (arc_keys[indices] == lookup_keys) & (lookup_keys >= 0), indices, -1
        )


class Paths(NamedTuple):
    """Dictionary-encoded sequences: `columns` holds the range, the index into `langs` and each word's index into `words`."""

    langs: pa.Array
    words: pa.Array
    columns: Sequence[np.ndarray]
    counts: np.ndarray

    def take(self, indexer: np.ndarray) -> "Paths":
        return self._replace(
            columns=[column[indexer] for column in self.columns],
            counts=self.counts[indexer],
        )

    def phrases(self) -> pa.Array:
        return pc.binary_join_element_wise(
            *[self.words.take(column) for column in self.columns[2:]], b" "
        )


@dataclass(frozen=True)
class CountTransducer:
    """Maps word sequences to counts. The first layer selects the start state by range (source) and language (symbol)."""

    langs: pa.Array
    words: pa.Array
    layers: Sequence[Layer]
    counts: np.ndarray

    @classmethod
    def of(cls, paths: Paths) -> "CountTransducer":
        """Build an automaton from paths in any order, summing the counts of duplicate paths."""
        paths = paths.take(_argsort_rows(paths.columns))
        states = paths.columns[0].astype(np.int64)
        layers = []
        is_new = np.diff(states, prepend=-1) != 0
        for symbols in paths.columns[1:]:
            is_new[1:] |= symbols[1:] != symbols[:-1]
            group_starts = np.flatnonzero(is_new)
            layers.append(
                Layer(states[group_starts], symbols[group_starts].astype(np.int64))
            )
            states = np.cumsum(is_new) - 1
        return cls(
            paths.langs,
            paths.words,
            layers,
            np.add.reduceat(paths.counts, group_starts),
        )

    @classmethod
    def union(cls, rows: pa.Table) -> "CountTransducer":
        """Merge serialized automata of the same sequence length, summing their counts. `rows` must not be empty."""
        rows = rows.combine_chunks().to_batches()[0]
        langs = rows["lang"].dictionary_encode()
        labels = pc.split_pattern(rows["labels"], b" ").flatten().dictionary_encode()
        prefix_lengths = np.frombuffer(
            b"".join(rows["shared"].to_pylist()), np.uint8
        ).astype(np.int64)
        path_length = (len(labels) + prefix_lengths.sum()) // len(prefix_lengths)
        n_paths = rows["counts"].value_lengths().to_numpy()
        symbols = labels.indices.to_numpy()
        columns = [
            np.repeat(key_column.to_numpy(), n_paths)
            for key_column in (rows["range"], langs.indices)
        ]
        offsets = np.cumsum(path_length - prefix_lengths) - path_length
        for depth in range(path_length):
            columns.append(
                symbols[
                    np.maximum.accumulate(
                        np.where(prefix_lengths <= depth, offsets + depth, 0)
                    )
                ]
            )
        return cls.of(
            Paths(
                langs.dictionary,
                labels.dictionary,
                columns,
                rows["counts"].flatten().to_numpy(),
            )
        )

    def paths(self) -> Paths:
        """Return all accepted sequences in sorted order."""
        states, columns = np.arange(len(self.counts)), []
        for layer in reversed(self.layers):
            columns.append(layer.symbols[states])
            states = layer.sources[states]
        return Paths(self.langs, self.words, [states, *reversed(columns)], self.counts)

    def compose(self, other: "CountTransducer") -> Paths:
        """Return the sequences accepted by both automata, with their counts from `other`.

        The automata are traversed in lockstep, so each shared prefix is visited only once.
        """
        lang_map, word_map = (
            pc.index_in(left, right).fill_null(-1).to_numpy()
            for left, right in ((self.langs, other.langs), (self.words, other.words))
        )
        states = other.layers[0].follow(
            self.layers[0].sources, lang_map[self.layers[0].symbols]
        )
        for left, right in zip(self.layers[1:], other.layers[1:], strict=True):
            states = right.follow(states[left.sources], word_map[left.symbols])
        return (
            self.paths()
            .take(states >= 0)
            ._replace(counts=other.counts[states[states >= 0]])
        )

    def rows(self) -> pa.RecordBatch:
        """Serialize the automaton to `AUTOMATA_SCHEMA` rows. Words must not contain spaces."""
        paths = self.paths()
        is_new = np.logical_or.accumulate(
            [np.diff(column, prepend=-1) != 0 for column in paths.columns]
        )
        suffix_lengths = is_new[2:].sum(axis=0)
        row_starts = np.flatnonzero(is_new[1])
        offsets = np.append(row_starts, len(suffix_lengths)).astype(np.int32)
        labels = self.words.take(np.column_stack(paths.columns[2:])[is_new[2:].T])
        label_offsets = np.append(0, np.cumsum(suffix_lengths))[offsets].astype(
            np.int32
        )
        prefix_lengths = (len(self.layers) - 1 - suffix_lengths).astype(np.uint8)
        columns = {
            "range": paths.columns[0][row_starts],
            "lang": self.langs.take(paths.columns[1][row_starts]),
            "shared": pa.Array.from_buffers(
                pa.binary(),
                len(row_starts),
                [None, *map(pa.py_buffer, (offsets, prefix_lengths))],
            ),
            "labels": pc.binary_join(
                pa.ListArray.from_arrays(label_offsets, labels), b" "
            ),
            "counts": pa.ListArray.from_arrays(offsets, self.counts),
        }
        return pa.record_batch(columns)


def _argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort rows of non-negative integers lexicographically, packing adjacent columns into one sort key where they fit."""
    keys = [np.zeros(len(columns[0]), np.int64)]
    n_bits = 0
    for column in columns:
        width = int(column.max(initial=0)).bit_length()
        if n_bits + width > 63:
            keys, n_bits = [*keys, np.zeros_like(keys[0])], 0
        keys[-1], n_bits = keys[-1] << width | column, n_bits + width
    return np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
