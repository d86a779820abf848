"""Index-level and answer-level skipping for the similarity join, after Wang, Qin, Lin, Zhang and Chang (2017).

Within a posting list, positional filtering skips whole runs of entries. Within a block of similar sets, only
one representative (the leader) is compared in full; the other overlaps are derived from deltas against it.
"""

from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import counts_to_offsets, sum_by_group, owners, concat_ranges
from tillstream.tasks import register_pickle_by_value

_MAX_SET_SIZE = 2**32 - 1

# Delta matrices are multiplied in chunks of this many tokens.
PANEL_TOKENS = 2048


def find_candidate_pairs(
    offsets: np.ndarray, sizes: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of entries in the same posting list that satisfy each other's size limit.

    An entry's limit is the size of the largest set it can match if this token is among the first they share.
    The limit decreases with the token's position. Each list is grouped into runs by set size and each run is
    sorted by position, so a probe reads a prefix of every eligible run and skips the rest.
    """
    list_keys = owners(offsets) << 32
    limits = np.minimum(limits, _MAX_SET_SIZE)
    order = np.lexsort((-limits, list_keys | sizes))
    sizes, limits = sizes[order], limits[order]
    run_keys, run_starts, run_ids = np.unique(
        list_keys | sizes, return_index=True, return_inverse=True
    )
    n_eligible_runs = np.maximum(
        np.searchsorted(run_keys, list_keys | limits, side="right") - run_ids, 0
    )

    probe = np.repeat(np.arange(len(sizes)), n_eligible_runs)
    run = concat_ranges(run_ids, n_eligible_runs)
    position_keys = run_ids << 32 | _MAX_SET_SIZE - limits
    match_ends = np.searchsorted(
        position_keys, run << 32 | _MAX_SET_SIZE - sizes[probe], side="right"
    )
    match_starts = np.maximum(run_starts[run], probe + 1)
    match_counts = np.maximum(match_ends - match_starts, 0)
    return (
        order[np.repeat(probe, match_counts)],
        order[concat_ranges(match_starts, match_counts)],
    )


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )


class Block(NamedTuple):
    """A group of non-empty token sets, delta-encoded against the most representative one (`leader`)."""

    doc_ids: np.ndarray
    fingerprints: np.ndarray
    copies: np.ndarray
    sizes: np.ndarray
    leader: np.ndarray
    changes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        doc_ids: np.ndarray,
        fingerprints: np.ndarray,
        copies: np.ndarray,
        sets: list[np.ndarray],
    ) -> "Block":
        sizes = np.array([len(tokens) for tokens in sets])
        leader = sets[0]
        if len(sets) > 2:
            _, inverse, frequencies = np.unique(
                np.concatenate(sets), return_inverse=True, return_counts=True
            )
            leader = sets[
                sum_by_group(
                    2 * frequencies[inverse] - len(sets), counts_to_offsets(sizes)
                ).argmax()
            ]
        deltas = [np.setxor1d(tokens, leader, assume_unique=True) for tokens in sets]
        offsets = counts_to_offsets([len(tokens) for tokens in deltas])
        return cls(
            doc_ids,
            fingerprints,
            copies,
            sizes,
            np.sort(leader),
            np.concatenate(deltas),
            offsets,
        )

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [counts_to_offsets([len(field) for field in self])[1:-1], *self],
            dtype="<i8",
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Block":
        offsets, payload = np.split(np.frombuffer(data, "<i8"), [len(cls._fields) - 1])
        return cls(*np.split(payload, offsets))

    def consensus(self) -> np.ndarray:
        """Return the tokens present in a majority of the sets. On a tie, keep the token if the leader has it."""
        tokens, delta_counts = np.unique(self.changes, return_counts=True)
        return np.setxor1d(
            self.leader, tokens[2 * delta_counts > len(self.sizes)], assume_unique=True
        )

    def signs(self) -> np.ndarray:
        """Return 1 for each delta that adds a token to the leader and -1 for each that removes one."""
        return np.where(_isin_sorted(self.changes, self.leader), -1, 1)

    def gains(self, sorted_tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with `sorted_tokens` minus the leader's overlap."""
        return sum_by_group(
            self.signs() * _isin_sorted(self.changes, sorted_tokens), self.bounds
        )

    def panel(self, tokens: np.ndarray) -> np.ndarray:
        """Build the matrix of delta signs, with a row per set and a column per token. `tokens` must be sorted."""
        mask = _isin_sorted(self.changes, tokens)
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        matrix[
            owners(self.bounds)[mask], np.searchsorted(tokens, self.changes[mask])
        ] = self.signs()[mask]
        return matrix


def compute_intersection_sizes(left: Block, right: Block) -> np.ndarray:
    """Compute exact pairwise intersection sizes between two blocks from their leaders' overlap and their deltas."""
    leader_overlap = np.count_nonzero(_isin_sorted(left.leader, right.leader))
    overlaps = (
        leader_overlap + left.gains(right.leader)[:, None] + right.gains(left.leader)
    )
    common_deltas = np.intersect1d(left.changes, right.changes)
    for start in range(0, len(common_deltas), PANEL_TOKENS):
        tokens = common_deltas[start : start + PANEL_TOKENS]
        overlaps += (left.panel(tokens) @ right.panel(tokens).T).astype(np.int64)
    return overlaps


def _propagate_min_ids(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each node of a bipartite graph with the minimum id in its connected component."""
    while True:
        new_left = np.minimum(
            left, np.where(adjacency, right, left[:, None]).min(axis=1)
        )
        right = np.minimum(
            right, np.where(adjacency, new_left[:, None], right).min(axis=0)
        )
        if not (adjacency & (new_left[:, None] != right)).any():
            return new_left, right
        left = new_left


def summarize_links(
    left: Block, right: Block | None, threshold_percent: int
) -> np.ndarray:
    """Summarize the Jaccard matches between two blocks, or within one, without emitting a row per pair.

    For each set with a match, return its id, its fingerprint, the number of matching documents, and the
    minimum id reachable through these matches.
    """
    other = right or left
    overlaps = compute_intersection_sizes(left, other)
    adjacency = 100 * overlaps >= threshold_percent * (
        left.sizes[:, None] + other.sizes - overlaps
    )
    left_min_ids, right_min_ids = _propagate_min_ids(
        adjacency, left.doc_ids, other.doc_ids
    )
    if right is None:
        summary = np.stack(
            [
                left.doc_ids,
                left.fingerprints,
                adjacency @ left.copies - left.copies,
                left_min_ids,
            ]
        )
    else:
        summary = np.hstack(
            [
                [
                    left.doc_ids,
                    left.fingerprints,
                    adjacency @ right.copies,
                    left_min_ids,
                ],
                [
                    right.doc_ids,
                    right.fingerprints,
                    left.copies @ adjacency,
                    right_min_ids,
                ],
            ]
        )
    return summary[:, summary[2] > 0]


register_pickle_by_value(__name__)
