"""Size-bounded groups of similar shingle sets, stored as a token union and a member-by-token bit matrix."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from hireloom.llm.arrays import distinct


class GroupMember(NamedTuple):
    """A document's shingle set `size` and the `tokens` it shares with other documents, rarest first."""

    doc_id: int
    size: int
    signature: int
    tokens: np.ndarray

    def rarest(self, share: Fraction) -> np.ndarray:
        """Return the shortest token prefix that any overlap of at least `share` of the set must intersect."""
        return self.tokens[
            : max(len(self.tokens) - math.ceil(share * self.size) + 1, 0)
        ]


def partition(
    members: Iterable[GroupMember], max_cells: int
) -> Iterator[list[GroupMember]]:
    """Group consecutive members by signature, splitting to keep members times tokens within `max_cells`."""
    group: list[GroupMember] = []
    n_tokens = 0
    for member in members:
        n_tokens += len(member.tokens)
        if group and (
            member.signature != group[0].signature
            or (len(group) + 1) * n_tokens > max_cells
        ):
            yield group
            group, n_tokens = [], len(member.tokens)
        group.append(member)
    if group:
        yield group


@dataclass(frozen=True)
class TokenGroup:
    """A membership matrix: `holds[m, t]` is true if member m, a set of `sizes[m]` tokens, contains `union[t]`."""

    sizes: np.ndarray
    union: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(cls, members: list[GroupMember]) -> "TokenGroup":
        """Build a group from `members`."""
        union = distinct(np.concatenate([member.tokens for member in members]))
        membership = np.zeros((len(members), len(union)), bool)
        for row, member in zip(membership, members):
            row[np.searchsorted(union, member.tokens)] = True
        return cls(
            np.array([member.size for member in members], np.int64), union, membership
        )

    def packed(self) -> dict[str, bytes]:
        """Serialize the group to three binary values."""
        packed_bits = np.packbits(self.holds)
        return {
            "sizes": self.sizes.tobytes(),
            "union": self.union.tobytes(),
            "holds": packed_bits.tobytes(),
        }

    @classmethod
    def unpacked(cls, values: dict) -> "TokenGroup":
        """Deserialize a group from the output of `packed`."""
        sizes = np.frombuffer(values["sizes"], np.int64)
        union = np.frombuffer(values["union"], np.uint64)
        bits = np.unpackbits(
            np.frombuffer(values["holds"], np.uint8), count=len(sizes) * len(union)
        )
        return cls(sizes, union, bits.view(bool).reshape(len(sizes), len(union)))

    def links_from(
        self, queries: "TokenGroup", threshold: Fraction
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, member indices and overlaps of pairs with Jaccard similarity >= `threshold`.

        A query's overlap with the union is an upper bound on its overlap with any member. Exact
        overlaps are computed only for queries whose upper bound meets the threshold.
        """
        _, query_cols, member_cols = np.intersect1d(
            queries.union, self.union, assume_unique=True, return_indices=True
        )
        in_union = queries.holds[:, query_cols]
        max_overlaps = in_union.sum(axis=1)
        min_sizes = np.maximum(self.sizes.min(), max_overlaps)
        candidates = np.flatnonzero(
            _meets_threshold(max_overlaps, queries.sizes + min_sizes, threshold)
        )
        if not len(candidates):
            return candidates, candidates, candidates
        overlaps = (
            in_union[candidates].astype(float)
            @ self.holds[:, member_cols].astype(float).T
        ).astype(np.int64)
        query_idx, member_idx = np.nonzero(
            _meets_threshold(
                overlaps, queries.sizes[candidates, None] + self.sizes, threshold
            )
        )
        return candidates[query_idx], member_idx, overlaps[query_idx, member_idx]


def _meets_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def find_component_min_ids(
    ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's connected component, given edges between `ids[src]` and `ids[dst]`."""
    nodes, node_idx = np.unique(ids, return_inverse=True)
    parent = np.arange(len(nodes))
    src = node_idx[src]
    dst = node_idx[dst]
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        src, dst = parent[src], parent[dst]
    return nodes[parent[node_idx]]
