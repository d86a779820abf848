"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) with entities of bounded length.

A labelling splits a token sequence into segments. Each candidate segment is scored per entity type by
summing its feature weights, and each pair of adjacent labels adds a transition weight. Non-entity tokens
are segments of length one labelled `OUTSIDE_LABEL`.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillstream.tasks import register_pickle_by_value

OUTSIDE_LABEL = 0
EPOCHS = 3
LEARNING_RATE = 0.5

# Training runs in probability space rather than log space, so scores are clipped to avoid overflow.
_MAX_SCORE = 25.0


class Segment(NamedTuple):
    """The token span [`start`, `end`). All segments must have the same number of features."""

    start: int
    end: int
    features: Sequence[Hashable]


class TrainingExample(NamedTuple):
    """The candidate segments of a short token sequence, and its gold entity types keyed by (start, end)."""

    segments: Sequence[Segment]
    entities: dict[tuple[int, int], int]


def compute_marginals(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, transitions: np.ndarray
):
    """Run forward-backward to get the marginals per segment and entity type, and the expected transition counts."""
    n_tokens, n_labels = ends.max(), len(transitions)
    exp_transitions = np.exp(transitions)
    potentials = np.zeros((n_tokens + 1, n_tokens + 1, n_labels))
    potentials[starts, ends, 1:] = np.exp(scores.clip(max=_MAX_SCORE))
    potentials[np.arange(n_tokens), np.arange(1, n_tokens + 1), OUTSIDE_LABEL] = 1

    alpha_end, alpha_start, beta_start, beta_end = np.zeros((4, n_tokens + 1, n_labels))
    alpha_end[0, OUTSIDE_LABEL] = beta_start[n_tokens, OUTSIDE_LABEL] = 1
    alpha_start[0], beta_end[n_tokens] = (
        exp_transitions[OUTSIDE_LABEL],
        exp_transitions[:, OUTSIDE_LABEL],
    )
    for forward, backward in zip(range(1, n_tokens + 1), range(n_tokens - 1, -1, -1)):
        alpha_end[forward] = (alpha_start * potentials[:, forward]).sum(axis=0)
        alpha_start[forward] = alpha_end[forward] @ exp_transitions
        beta_start[backward] = (beta_end * potentials[backward]).sum(axis=0)
        beta_end[backward] = exp_transitions @ beta_start[backward]
    normalizer = alpha_start[n_tokens, OUTSIDE_LABEL]
    marginals = (
        alpha_start[starts] * potentials[starts, ends] * beta_end[ends] / normalizer
    )
    return marginals[:, 1:], alpha_end.T @ beta_start * exp_transitions / normalizer


class SemiMarkovField:
    """A semi-Markov CRF over entity types 1 to `types`. Features not seen in training have zero weight."""

    def __init__(self, features: Iterable[Hashable], types: int):
        self.rows = {
            feature: row for row, feature in enumerate(dict.fromkeys(features), 1)
        }
        self.weights = np.zeros((len(self.rows) + 1, types))
        self.transitions = np.zeros((types + 1, types + 1))

    def _rows_of(self, segments: Iterable[Segment]) -> np.ndarray:
        return np.array(
            [
                [self.rows.get(feature, 0) for feature in segment.features]
                for segment in segments
            ]
        )

    def _observed(self, example: TrainingExample) -> tuple[np.ndarray, np.ndarray]:
        """Return the gold one-hot labels and transition counts, in the same format as `compute_marginals`."""
        labels = [
            example.entities.get(segment[:2], OUTSIDE_LABEL)
            for segment in example.segments
        ]
        transition_counts = np.zeros_like(self.transitions)
        prev_label = OUTSIDE_LABEL
        prev_end = 0
        for (start, end), label in sorted(example.entities.items()):
            if start > prev_end:
                transition_counts[prev_label, OUTSIDE_LABEL] += 1
                prev_label = OUTSIDE_LABEL
            transition_counts[prev_label, label] += 1
            prev_label, prev_end = label, end
        transition_counts[prev_label, OUTSIDE_LABEL] += 1
        return np.eye(len(transition_counts))[labels, 1:], transition_counts

    @classmethod
    def fit(cls, examples: Sequence[TrainingExample], types: int) -> "SemiMarkovField":
        """Train with AdaGrad to maximise the conditional likelihood of the gold labellings."""
        examples = [example for example in examples if example.segments]
        model = cls(
            (
                name
                for example in examples
                for segment in example.segments
                for name in segment.features
            ),
            types,
        )
        prepared = []
        for example in examples:
            feature_ids, inverse = np.unique(
                model._rows_of(example.segments), return_inverse=True
            )
            design = np.zeros((len(example.segments), len(feature_ids)), bool)
            np.put_along_axis(design, inverse, True, axis=1)
            spans = np.array([segment[:2] for segment in example.segments]).T
            prepared.append((spans, feature_ids, design, *model._observed(example)))

        weight_sq_sum = np.full_like(model.weights, 0.01)
        transition_sq_sum = np.ones_like(model.transitions)
        for spans, feature_ids, design, gold_labels, gold_counts in prepared * EPOCHS:
            marginals, counts = compute_marginals(
                *spans, design @ model.weights[feature_ids], model.transitions
            )
            weight_grad = design.T @ (gold_labels - marginals)
            transition_grad = gold_counts - counts
            # Keep the outside-to-outside weight at zero so that decoding can skip non-entity tokens.
            transition_grad[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
            weight_sq_sum[feature_ids] += weight_grad**2
            transition_sq_sum += transition_grad**2
            model.weights[feature_ids] += (
                LEARNING_RATE * weight_grad / np.sqrt(weight_sq_sum[feature_ids])
            )
            model.transitions += (
                LEARNING_RATE * transition_grad / np.sqrt(transition_sq_sum)
            )
        return model

    def decode(
        self, segments: Iterable[Segment], longest: int
    ) -> list[tuple[int, int, int]]:
        """Return (start, end, type) for each entity on the Viterbi path. Segments must be sorted by `end`.

        Only the last `longest` positions stay in memory, each with the best path per label as a linked list.
        """
        labels = np.arange(len(self.transitions))
        # For each position and label: the best score and path leading into a segment that starts there.
        lattice = defaultdict(
            lambda: (self.transitions[OUTSIDE_LABEL], [None] * len(labels))
        )
        prev_end = 0
        for end, group in groupby(segments, key=lambda segment: segment.end):
            scores, paths = lattice[prev_end]
            gap_state = scores[OUTSIDE_LABEL] + self.transitions[OUTSIDE_LABEL], [
                paths[OUTSIDE_LABEL]
            ] * len(labels)
            lattice = {
                pos: lattice[pos] if pos <= prev_end else gap_state
                for pos in range(end - longest, end)
            }

            candidates = list(group)
            totals = self.weights[self._rows_of(candidates)].sum(axis=1)
            totals += [lattice[segment.start][0][1:] for segment in candidates]
            starts = [candidates[i].start for i in totals.argmax(axis=0).tolist()]
            new_paths = [paths[OUTSIDE_LABEL]]
            new_paths += [
                (lattice[start][1][label], (start, end, label))
                for label, start in enumerate(starts, 1)
            ]
            edges = (
                np.append(scores[OUTSIDE_LABEL], totals.max(axis=0))[:, None]
                + self.transitions
            )
            lattice[end], prev_end = (
                edges.max(axis=0),
                [new_paths[i] for i in edges.argmax(axis=0).tolist()],
            ), end

        entities = []
        path = lattice[prev_end][1][OUTSIDE_LABEL]
        while path:
            path, entity = path
            entities.append(entity)
        return entities[::-1]


register_pickle_by_value(__name__)
