"""Executor-side code for `jaccard_join`: filters and verifies candidate pairs between two blocks of sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from reelyard.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    bytes_of,
    changes,
    hash_columns,
)
from reelyard.llm.shingle_profiles import prefix_lengths

# One row per linked node in a tile: the node, the first node of its component, and the number of rows it links to.
LINKS_SCHEMA = "node bigint, root bigint, links bigint"

_MAX_CELLS_PER_CHUNK = 2**22
_LINKS_PER_BATCH = 10_000


class TileMember(NamedTuple):
    hub: int
    left: int
    right: int
    block: int
    node: int
    component: int
    copies: int
    here: np.ndarray
    earlier: np.ndarray
    shingles: np.ndarray


def link_tiles(
    threshold: Fraction, orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the links found in each tile as `LINKS_SCHEMA` batches. The input must be sorted by tile."""
    links = []
    for _, tile in groupby(
        _members(batches), key=lambda member: (member.hub, member.left, member.right)
    ):
        links += _link_tile(list(tile), threshold, orders)
        if len(links) >= _LINKS_PER_BATCH:
            yield _as_batch(links)
            links = []
    yield _as_batch(links)


def _as_batch(links: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(links, np.int64).reshape(-1, 3).T),
        names=["node", "root", "links"],
    )


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[TileMember]:
    def to_row_values(column: pa.Array) -> Sequence:
        if pa.types.is_integer(column.type):
            return column.to_numpy().tolist()
        if pa.types.is_list(column.type):
            tokens = RaggedArray(
                column.flatten().to_numpy(),
                lengths_to_bounds(column.value_lengths().to_numpy()),
            )
        else:
            data = bytes_of(column)
            tokens = RaggedArray(data.values.view(np.int64), data.bounds // 8)
        return np.split(tokens.values, tokens.bounds[1:-1])

    for batch in batches:
        yield from map(
            TileMember, *[to_row_values(batch[name]) for name in TileMember._fields]
        )


def _link_tile(
    members: list[TileMember], threshold: Fraction, orders: int
) -> list[tuple[int, int, int]]:
    src, dst = candidate_pairs(members, threshold, orders)
    sizes = np.array([len(member.shingles) for member in members])
    overlaps = _intersection_sizes([member.shingles for member in members], src, dst)
    is_match = (
        overlaps * threshold.denominator
        >= (sizes[src] + sizes[dst] - overlaps) * threshold.numerator
    )
    src, dst = src[is_match], dst[is_match]

    copies = np.array([member.copies for member in members])
    link_counts = np.zeros(len(members), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = _find_roots(src, dst, len(members))
    return [
        (members[row].node, members[roots[row]].node, link_counts[row])
        for row in np.flatnonzero(link_counts)
    ]


def candidate_pairs(
    members: list[TileMember], threshold: Fraction, orders: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs across the tile's blocks that are not yet connected and pass both the length filter and
    every ordering's prefix filter. The first ordering is by frequency; each of the others uses a different hash.
    """
    blocks, components, sizes = np.array(
        [(m.block, m.component, len(m.shingles)) for m in members]
    ).T
    is_candidate = sizes[:, None] * threshold.numerator <= sizes * threshold.denominator
    is_candidate &= components[:, None] != components
    if members[0].left != members[0].right:
        is_candidate &= blocks[:, None] != blocks
    src, dst = np.nonzero(np.triu(is_candidate & is_candidate.T))

    def filter_pairs(
        tokens: list[np.ndarray], overlapping: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        mask = (_intersection_sizes(tokens, src, dst) > 0) == overlapping
        return src[mask], dst[mask]

    src, dst = filter_pairs([member.here for member in members], overlapping=True)
    src, dst = filter_pairs([member.earlier for member in members], overlapping=False)
    lengths = prefix_lengths(sizes, threshold)
    for seed in range(1, orders if len(src) else 0):
        hashed_sets = (hash_columns(member.shingles + seed) for member in members)
        prefixes = [
            np.partition(hashes, length - 1)[:length]
            for hashes, length in zip(hashed_sets, lengths)
        ]
        src, dst = filter_pairs(prefixes, overlapping=True)
    return src, dst


def _intersection_sizes(
    sets: list[np.ndarray], src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size by multiplying incidence matrices over the shared tokens."""
    set_ids = np.flatnonzero(
        np.bincount(np.concatenate([src, dst]), minlength=len(sets))
    )
    lengths = [len(sets[set_id]) for set_id in set_ids]
    if not any(lengths):
        return np.zeros(len(src), np.int64)
    tokens = np.concatenate([sets[set_id] for set_id in set_ids])
    sort_idx = np.argsort(tokens)
    is_new = changes(tokens[sort_idx])
    is_shared = ~(is_new & np.append(is_new[1:], True))
    rows = np.repeat(np.arange(len(set_ids)), lengths)[sort_idx][is_shared]
    columns = np.cumsum(is_new[is_shared]) - 1

    overlaps = np.zeros((len(set_ids), len(set_ids)), np.int64)
    chunk_width = _MAX_CELLS_PER_CHUNK // len(set_ids)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(set_ids), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps[np.searchsorted(set_ids, src), np.searchsorted(set_ids, dst)]


def _find_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest index in each node's connected component, using vectorized union-find."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
