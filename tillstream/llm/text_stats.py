"""Document-level text statistics for the quality rules and the quality classifier."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tillstream.llm.arrays import (
    sum_by_group,
    owners,
    splitmix64,
    to_struct_array,
    slice_texts,
)
from tillstream.llm.words import (
    Spans,
    TextBytes,
    compute_window_hashes,
    get_window_starts,
)
from tillstream.tasks import register_pickle_by_value

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

STAT_DESCRIPTIONS = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_stutters": "words that equal the word before",
    "n_short_words": "words of up to three bytes",
    "n_capitals": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_stops": "full stops and commas",
    "n_shouts": "exclamation and question marks",
}


def _find_duplicate_pairs(
    hashes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of duplicate hashes within each text. A hash occurring k times gives k - 1 chained pairs."""
    keys = hashes + splitmix64(text_ids)
    order = np.argsort(keys)
    duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[duplicates], order[duplicates + 1]


def _count_duplicates(
    hashes: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> np.ndarray:
    return np.bincount(
        text_ids[_find_duplicate_pairs(hashes, text_ids)[1]], minlength=n_texts
    )


def _count_repeated_words(
    hashes: np.ndarray, words: Spans, text_ids: np.ndarray
) -> np.ndarray:
    starts, _ = get_window_starts(words.bounds, REPEAT_WINDOW)
    repeated = starts[
        np.concatenate(
            _find_duplicate_pairs(
                compute_window_hashes(hashes, REPEAT_WINDOW)[starts], text_ids[starts]
            )
        )
    ]
    covered = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeated + offset] = True
    return sum_by_group(covered, words.bounds)


def _compute_batch_stats(texts: pa.Array) -> pa.StructArray:
    text = TextBytes(texts)
    words = text.words()
    lengths = words.ends - words.starts
    text_ids = owners(words.bounds)
    n_words = np.diff(words.bounds)
    hashes = text.hashes(words.starts, words.ends)

    line_offsets = np.concatenate([[0], np.flatnonzero(text.among("\n")) + 1])
    lines = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_offsets)))
    line_text_ids = np.searchsorted(text.offsets, line_offsets[lines], side="right") - 1
    return to_struct_array(
        n_words=n_words,
        word_chars=sum_by_group(lengths, words.bounds)
        - text.count(text.data & 0xC0 == 0x80),
        n_symbols=text.count(text.among(SYMBOLS)),
        n_dup_lines=_count_duplicates(
            text.hashes(line_offsets[lines], line_offsets[lines + 1]),
            line_text_ids,
            len(texts),
        ),
        n_repeat_words=_count_repeated_words(hashes, words, text_ids),
        n_lines=np.bincount(line_text_ids, minlength=len(texts)),
        n_distinct_words=n_words - _count_duplicates(hashes, text_ids, len(texts)),
        n_stutters=np.bincount(
            text_ids[1:][(np.diff(hashes) == 0) & (np.diff(text_ids) == 0)],
            minlength=len(texts),
        ),
        n_short_words=sum_by_group(lengths <= 3, words.bounds),
        n_capitals=text.count(text.between("A", "Z")),
        n_digits=text.count(text.between("0", "9")),
        n_stops=text.count(text.among(".,")),
        n_shouts=text.count(text.among("!?")),
    )


def compute_text_stats(text: str | Column = "text") -> Column:
    """Return a struct of the counts in `STAT_DESCRIPTIONS`, all 0 for a null text.

    Words and lines are compared by their 64-bit hashes.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in STAT_DESCRIPTIONS))
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_compute_batch_stats(chunk) for chunk in slice_texts(texts)]
        )

    return text_stats_udf(text)


register_pickle_by_value(__name__)
