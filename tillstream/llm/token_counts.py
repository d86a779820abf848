"""Token counting for a unigram tokenizer, with Viterbi results memoized in a trie.

The best segmentation of a prefix doesn't depend on what follows, so each worker caches the distinct
pre-tokens it has seen in a trie whose nodes store their prefix's forward score and token count. A new
pre-token only requires scoring the nodes it adds, and a cached one only requires a lookup.
"""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tillstream.llm.arrays import sum_by_group, owners, to_struct_array, slice_texts
from tillstream.llm.corpus import (
    load,
    pack_columns,
    get_tokenizer_path,
    unpacked,
    sanitize_utf8,
)
from tillstream.llm.words import TextBytes
from tillstream.llm.workers import broadcast_per_worker, set_default_batch_size
from tillstream.tasks import register_pickle_by_value

WORD_START = "▁"

# An out-of-vocabulary character scores this much below the worst piece and falls back to one token per UTF-8 byte.
UNKNOWN_PENALTY = 10.0

# A worker resets its trie once it exceeds MOST_NODES. This is only checked between text slices of SLICE_BYTES.
MOST_NODES = 1_000_000
SLICE_BYTES = 2 * 1024 * 1024


def load_piece_scores(model_path: str) -> dict[str, float]:
    """Load the log probability of each non-special piece of a SentencePiece model.

    BPE models only store ranks, which are converted to probabilities using Zipf's law. Token counts then
    reflect the best unigram segmentation and may differ slightly from those of the BPE merges.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = model.is_control, model.is_unknown, model.is_byte, model.is_unused
    normal_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in normal_ids
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


class ScoreTrie:
    """A trie of pre-tokens that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, vocab: Mapping[str, float]):
        # Index every suffix of every piece too, so that the backward search can stop early.
        self._endings = {
            piece[start:]: -math.inf for piece in vocab for start in range(len(piece))
        } | dict(vocab)
        self._unknown_score = min(vocab.values(), default=0.0) - UNKNOWN_PENALTY
        self.clear()

    def clear(self) -> None:
        self._children: dict[int, int] = {}
        self.scores, self.counts = array("d", [0.0]), array("q", [0])

    def _add_node(self, text: str, path: list[int]) -> int:
        """Add a node for the prefix that extends `path` by one character, scored using its best final piece."""
        end, scores = len(path), self.scores
        score = self._endings.get(text[end - 1], -math.inf)
        count = 1
        if score == -math.inf:
            score = self._unknown_score
            count = len(text[end - 1].encode())
        best_score = scores[path[-1]] + score
        prev_node = path[-1]
        for start in range(end - 2, -1, -1):
            if (score := self._endings.get(text[start:end])) is None:
                break
            if (total := scores[path[start]] + score) >= best_score:
                best_score = total
                prev_node = path[start]
                count = 1
        scores.append(best_score)
        self.counts.append(self.counts[prev_node] + count)
        return len(scores) - 1

    def insert(self, text: str) -> int:
        """Insert a pre-token if it is missing, and return its terminal node."""
        node, path, children = 0, [], self._children
        for character in text:
            path.append(node)
            edge = node << 21 | ord(character)
            if (node := children.get(edge)) is None:
                node = children[edge] = self._add_node(text, path)
        return node

    def measure(self, texts: pa.Array) -> pa.StructArray:
        if len(self.scores) > MOST_NODES:
            self.clear()
        text = TextBytes(texts)
        spans = text.words()
        distinct_words, inverse = text.distinct(spans.starts, spans.ends)
        terminals = np.array(
            [self.insert(WORD_START + word) for word in distinct_words], np.int64
        )
        scores = np.frombuffer(self.scores)[terminals][inverse]
        return to_struct_array(
            n_pretokens=np.diff(spans.bounds),
            n_tokens=sum_by_group(
                np.frombuffer(self.counts, np.int64)[terminals][inverse], spans.bounds
            ),
            log_probability=np.bincount(
                owners(spans.bounds), scores, len(texts)
            ).astype(float),
        )


def count_tokens(documents: DataFrame, vocab: Mapping[str, float]) -> DataFrame:
    """Add `n_pretokens`, and the `n_tokens` and `log_probability` of the best segmentation of each full `text`.

    `vocab` maps pieces to scores, as returned by `load_piece_scores`. Pre-tokens are split on ASCII whitespace
    and prefixed with `WORD_START`. Ties go to the segmentation with the longer final piece. Null or blank
    text gives zeros, duplicate rows get identical results, and empty input gives empty output. Existing
    columns with the output names are overwritten. No shuffle is required.
    """
    set_default_batch_size(documents.sparkSession)
    get_trie = broadcast_per_worker(documents.sparkSession, ScoreTrie(vocab))

    @arrow_udf("n_pretokens bigint, n_tokens bigint, log_probability double")
    def token_counts_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [get_trie().measure(chunk) for chunk in slice_texts(texts, SLICE_BYTES)]
        )

    counts_df = pack_columns(
        documents, counts=token_counts_udf(sanitize_utf8("text"))
    ).select("row", "counts.*")
    return unpacked(counts_df, "n_pretokens", "n_tokens", "log_probability")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens with a 32,000-piece unigram model, for token budgets by source and language."""
    counts_df = count_tokens(
        load(spark, data_dir),
        load_piece_scores(get_tokenizer_path("piece_bpe_32k.model")),
    )
    return counts_df.select(
        "doc_id", "source", "lang", "n_pretokens", "n_tokens", "log_probability"
    )


register_pickle_by_value(__name__)
