"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK random walk of Chakraborty, Goldenberg and Koucký (2016) embeds edit distance into Hamming distance.
Sampling a few steps of the walk then gives hash keys on which similar sequences are likely to collide.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tillstream.llm.arrays import splitmix64
from tillstream.tasks import register_pickle_by_value

KEYS_PER_WALK = 4
STEPS_PER_KEY = 3
WALK_COUNTS = (4, 8, 16, 32, 64, 128, 256)
RECALL_TRIALS = 400


class Hasher(NamedTuple):
    """CGK random walks over windows of word hashes, with the steps sampled for each LSH key."""

    coins: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def drawn(cls, width: int, num_walks: int, rng: np.random.Generator) -> "Hasher":
        # A walk averages two steps per word, and only emits padding once it has consumed the window.
        stratum_size = max(2 * width // STEPS_PER_KEY, 1)
        coins = (
            rng.integers(
                2**64,
                size=(stratum_size * STEPS_PER_KEY, num_walks, 1),
                dtype=np.uint64,
            )
            | 1
        )
        offsets = rng.integers(
            stratum_size, size=(STEPS_PER_KEY, num_walks, KEYS_PER_WALK)
        )
        return cls(
            coins, offsets + stratum_size * np.arange(STEPS_PER_KEY)[:, None, None]
        )

    def first(self, num_walks: int) -> "Hasher":
        return Hasher(self.coins[:, :num_walks], self.sampled_steps[:, :num_walks])

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embedding: the word at the pointer, indexed by step, walk and window.

        At each step, a random bit derived from the step and the current word decides whether the pointer advances.
        Two walks misaligned by an edit therefore drift until they realign on equal words, and then stay
        in sync. Each window ends with a padding value of 0, which never advances the pointer.
        """
        words = np.pad(windows, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(
            np.arange(len(windows)) * (windows.shape[1] + 1), (self.coins.shape[1], 1)
        )
        embedding = np.empty((len(self.coins), *pointers.shape), np.uint64)
        for step_words, step_coins in zip(embedding, self.coins):
            words.take(pointers, out=step_words, mode="clip")
            pointers += (step_words * step_coins).view(np.int64) < 0
        return embedding

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH keys, indexed by walk, key and window."""
        embedding = self.embed(windows)
        walk_ids = np.arange(self.coins.shape[1])[:, None]
        keys = splitmix64(walk_ids * KEYS_PER_WALK + np.arange(KEYS_PER_WALK))[
            :, :, None
        ]
        for steps in self.sampled_steps:
            keys = (keys + embedding[steps, walk_ids]) * self.coins[steps, walk_ids]
        return keys


def apply_random_edits(
    words: Sequence[int], num_edits: int, rng: np.random.Generator
) -> list[int]:
    """Return a copy of `words` with `num_edits` random substitutions, insertions or deletions."""
    edited = list(words)
    for op, relative_pos, new_word in zip(
        rng.integers(3, size=num_edits),
        rng.random(num_edits),
        rng.integers(1, 2**63, num_edits),
    ):
        pos = int(relative_pos * len(edited))
        edited[pos : pos + (op != 0)] = [] if op == 1 else [int(new_word)]
    return edited


def calibrate_hasher(
    width: int, length: int, num_edits: int, target_recall: float, seed: int
) -> Hasher:
    """Return a hasher with the fewest walks needed to reach `target_recall`.

    Recall is estimated by simulating `num_edits` random edits on passages of `length` words.
    Only the first `width` words of each passage are hashed.
    """
    rng = np.random.default_rng([seed, width])
    passages = rng.integers(1, 2**64, (RECALL_TRIALS, length), dtype=np.uint64)
    edited = [
        (apply_random_edits(words, num_edits, rng) + [0] * num_edits)[:width]
        for words in passages.tolist()
    ]
    for num_walks in WALK_COUNTS:
        hasher = Hasher.drawn(width, num_walks, rng)
        has_collision = (
            hasher.keys(passages[:, :width]) == hasher.keys(np.array(edited, np.uint64))
        ).any(axis=1)
        meets_recall = (
            np.logical_or.accumulate(has_collision).mean(axis=1) >= target_recall
        )
        if meets_recall.any():
            return hasher.first(meets_recall.argmax() + 1)
    raise ValueError(
        f"{WALK_COUNTS[-1]} walks don't reach a recall of {target_recall} at {num_edits} edits in {length} words"
    )


def find_best_match(passage: Sequence[int], words: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from `passage` to any span of `words`, and the first such span's end offset.

    Uses the bit-parallel algorithm of Myers (1999), which stores a distance matrix column as two delta bit vectors.
    """
    match_masks = dict.fromkeys(passage, 0)
    for pos, word in enumerate(passage):
        match_masks[word] |= 1 << pos
    full_mask = (1 << len(passage)) - 1
    high_bit = len(passage) - 1
    v_plus = full_mask
    v_minus = 0
    distance = len(passage)
    best = distance, 0
    for end, word in enumerate(words, 1):
        match_mask = match_masks.get(word, 0)
        diag_zero = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask | v_minus
        h_plus = v_minus | ~(diag_zero | v_plus) & full_mask
        h_minus = v_plus & diag_zero
        distance += (h_plus >> high_bit) - (h_minus >> high_bit)
        v_plus = (h_minus << 1 | ~(diag_zero | h_plus << 1)) & full_mask
        v_minus = diag_zero & h_plus << 1 & full_mask
        if distance < best[0]:
            best = distance, end
    return best


register_pickle_by_value(__name__)
