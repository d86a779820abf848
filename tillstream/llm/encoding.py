"""Encode batches of texts as token ids using a `tokenizers` definition file."""

import json
import os
import re
from array import array
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillstream.llm.arrays import sum_by_group, concat_ranges, splitmix64
from tillstream.llm.words import Spans, TextBytes
from tillstream.tasks import register_pickle_by_value

# Number of slots in each worker's word cache, and the number of cached token ids above which it is reset.
CACHE_SLOTS = 2**22
MOST_CACHED_IDS = 12_000_000
WORDS_PER_CALL = 500

# A cache key is three 64-bit integers holding the word's bytes, with the last byte reserved for its length.
_KEY_BYTES = 24

# This pre-tokenizer drops whitespace, and no match spans whitespace or runs from a letter into SPLIT_PUNCTUATION.
WORD_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
SPLIT_PUNCTUATION = '.,:;!?")#$%&*'
# These normalizers give the same result for a word regardless of its context.
WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A plain word has only Latin-1 letters. The pre-tokenizer never splits it, and the normalizers only change its case.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _get_pipeline_steps(definition: dict, component: str) -> list[dict]:
    return (
        definition[component].get(
            f"{component.replace('_', '')}s", [definition[component]]
        )
        if definition[component]
        else []
    )


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""
    added_tokens = [token["content"] for token in definition["added_tokens"]]
    return (
        _get_pipeline_steps(definition, "pre_tokenizer")[:1]
        == [WORD_SPLIT_PRE_TOKENIZER]
        and all(
            step["type"] == "ByteLevel"
            for step in _get_pipeline_steps(definition, "pre_tokenizer")[1:]
        )
        and all(
            step in WORD_NORMALIZERS
            for step in _get_pipeline_steps(definition, "normalizer")
        )
        and not any(
            token.isalpha() or re.search(rf"[\s{SPLIT_PUNCTUATION}]", token)
            for token in added_tokens
        )
    )


def _load_tokenizer(definition: dict) -> Tokenizer:
    # Disable tokenizer parallelism by default, since Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(
        json.dumps(definition | {"truncation": None, "padding": None})
    )


def _find_punctuation_after_letters(text: TextBytes) -> np.ndarray:
    candidates = np.flatnonzero(text.between("!", "?"))
    positions = candidates[
        np.isin(text.data[candidates], list(SPLIT_PUNCTUATION.encode()))
    ]
    prev_byte = text.data[positions - 1] | 0x20
    lead_byte = text.data[positions - 2]
    # Non-ASCII Latin-1 letters have the UTF-8 lead byte C3, shared only with the multiplication and division signs.
    return positions[
        (prev_byte >= ord("a")) & (prev_byte <= ord("z"))
        | (lead_byte == 0xC3) & (prev_byte != 0xB7)
    ]


class TextEncoder:
    """Encodes whole texts without adding special tokens.

    If the tokenizer encodes words independently, each distinct word is tokenized once and cached.
    """

    def __init__(self, tokenizer_path: str):
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")
        parsed = json.loads(self.definition)
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        self.by_words = _encodes_words_independently(parsed)
        self.vocabulary_size = max(vocabulary.values()) + 1
        self._lowers = {"type": "Lowercase"} in _get_pipeline_steps(
            parsed, "normalizer"
        )
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        if suffix := parsed["model"].get("end_of_word_suffix"):
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
        self._ids, self._slots = array("I"), None

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_tokenizer(json.loads(self.definition))

    @cached_property
    def _plain_tokenizer(self) -> Tokenizer:
        """A tokenizer that skips the steps plain words don't need, which account for half of the encoding time."""
        definition = json.loads(self.definition)
        after_split = {
            "type": "Sequence",
            "pretokenizers": _get_pipeline_steps(definition, "pre_tokenizer")[1:],
        }
        return _load_tokenizer(
            definition
            | {"normalizer": None, "pre_tokenizer": after_split, "added_tokens": []}
        )

    def _encode_any(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode arbitrary words and return the token ids and each word's end offset within them."""
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.cumsum(
            np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        )

    def _encode_plain(self, words: list[str]) -> tuple[list[int], np.ndarray]:
        """Encode plain words on the fast path. Fall back to `_encode_any` unless end-of-word suffixes delimit them."""
        normalized = " ".join(words).lower().split() if self._lowers else words
        ids = self._plain_tokenizer.encode_batch_fast(
            [normalized], is_pretokenized=True, add_special_tokens=False
        )[0].ids
        last_token_indices = np.flatnonzero(self._ends_word[ids])
        return (
            (ids, last_token_indices + 1)
            if len(last_token_indices) == len(words)
            else self._encode_any(words)
        )

    def _learn(self, words: list[str]) -> np.ndarray:
        """Encode words into the token id buffer and return each word's span, packed as `start << 32 | length`."""
        packed_spans = np.zeros(len(words), np.uint64)
        is_plain = np.array(
            [match is not None for match in map(_PLAIN_WORD.fullmatch, words)], bool
        )
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_any),
        ):
            for batch in map(
                list, batched(np.flatnonzero(mask).tolist(), WORDS_PER_CALL)
            ):
                ids, ends = encode([words[idx] for idx in batch])
                lengths = np.diff(ends, prepend=0)
                packed_spans[batch] = (len(self._ids) + ends - lengths) << 32 | lengths
                self._ids.fromlist(ids)
        return packed_spans

    def _places(self, text: TextBytes, words: Spans) -> np.ndarray:
        """Look up each word's packed span, encoding cache misses. A slot stores the word's bytes, length and span."""
        if self._slots is None or len(self._ids) > MOST_CACHED_IDS:
            self._ids, self._slots = array("I"), np.zeros((CACHE_SLOTS, 4), np.uint64)
        lengths, (key0, key1, key2) = words.ends - words.starts, text.heads(words, 3)
        key2 |= lengths.astype(np.uint64) << 56
        slots = splitmix64(key0 + splitmix64(key1 + 3 * key2)).view(np.int64) & (
            CACHE_SLOTS - 1
        )
        entries = self._slots.take(slots, axis=0)
        key_mismatch = (
            (entries[:, 0] != key0) | (entries[:, 1] != key1) | (entries[:, 2] != key2)
        )
        misses = np.flatnonzero(key_mismatch | (lengths >= _KEY_BYTES))
        new_words, inverse = text.distinct(words.starts[misses], words.ends[misses])
        entries[misses] = np.column_stack(
            [key0[misses], key1[misses], key2[misses], self._learn(new_words)[inverse]]
        )
        cacheable = misses[lengths[misses] < _KEY_BYTES]
        self._slots[slots[cacheable]] = entries[cacheable]
        return entries[:, 3].astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self.by_words:
            encoded = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
                map(len, encoded), np.int64
            )
        text = TextBytes(texts)
        words = text.words(breaks=_find_punctuation_after_letters(text))
        packed_spans = self._places(text, words)
        starts = packed_spans >> 32
        lengths = packed_spans & (2**32 - 1)
        return np.frombuffer(self._ids, np.uint32)[
            concat_ranges(starts, lengths)
        ], sum_by_group(lengths, words.bounds)


register_pickle_by_value(__name__)
