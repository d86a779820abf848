"""Test token counts against a reference unigram tokenizer, and lossless round trips of packed token IDs."""

import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models

from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_document,
    generate_text,
    read_stored_rows,
    table,
    words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillstream.llm import encoding, token_counts, token_files
from tillstream.llm.encoding import TextEncoder
from tillstream.llm.packed_ids import (
    PackedReader,
    PackedWriter,
    get_bit_width,
    pack_ids,
    unpack_ids,
)
from tillstream.llm.token_counts import (
    ScoreTrie,
    count_tokens,
    load_piece_scores,
    unigram_token_counts,
)
from tillstream.llm.token_files import TokenFiles, packed_token_ids

UNIGRAM_SCORES = {
    "▁": -3.1,
    "a": -2.03,
    "b": -2.507,
    "▁a": -3.3,
    "ab": -3.71,
    "bab": -4.13,
    "abca": -5.9,
}


def enumerate_segmentations(text):
    """Return (score, token count) for every segmentation into `UNIGRAM_SCORES` pieces and unknown characters."""
    if not text:
        return [(0.0, 0)]
    prefixes = {
        piece: (score, 1)
        for piece, score in UNIGRAM_SCORES.items()
        if text.startswith(piece)
    }
    prefixes.setdefault(
        text[0], (min(UNIGRAM_SCORES.values()) - 10, len(text[0].encode()))
    )
    return [
        (score + suffix_score, count + suffix_count)
        for piece, (score, count) in prefixes.items()
        for suffix_score, suffix_count in enumerate_segmentations(text[len(piece) :])
    ]


@settings(deadline=None)
@given(st.lists(st.text("aabbcé", min_size=1, max_size=8), max_size=12))
def test_trie_stores_best_segmentation_once_per_prefix(texts):
    trie = ScoreTrie(UNIGRAM_SCORES)
    for text in texts:
        node = trie.insert(text)
        assert (trie.scores[node], trie.counts[node]) == pytest.approx(
            max(enumerate_segmentations(text))
        )
    assert len(trie.scores) == 1 + len(
        {text[:end] for text in texts for end in range(1, len(text) + 1)}
    )


def test_trie_resets_at_capacity_without_changing_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "MOST_NODES", 3)
    trie = ScoreTrie(UNIGRAM_SCORES)
    texts = pa.array(["ab abca", ""])
    initial_result = trie.measure(texts)
    trie.measure(pa.array(["bbbbbbbb"]))
    assert trie.measure(texts) == initial_result
    assert len(trie.scores) == 6


def test_token_counts_match_reference_unigram_tokenizer(
    spark, any_corpus, tokenizer_dir
):
    piece_scores = load_piece_scores(f"{tokenizer_dir}/piece_bpe_32k.model")
    fallback_vocab = [
        (token, min(piece_scores.values()))
        for token in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    model = models.Unigram(
        [*fallback_vocab, *piece_scores.items()], unk_id=0, byte_fallback=True
    )
    expected = [
        (
            doc_id,
            len(words(text)),
            sum(len(model.tokenize(f"▁{word}")) for word in words(text)),
        )
        for doc_id, text, *_ in read_stored_rows(any_corpus, "documents")
    ]
    assert_same_rows(
        unigram_token_counts(spark, any_corpus).select(
            "doc_id", "n_pretokens", "n_tokens"
        ),
        expected,
    )


def test_count_tokens_overwrites_output_columns_and_preserves_others(spark):
    rows = [make_document(1, "ab  a"), make_document(None, None)]
    counts_df = count_tokens(
        table(spark, "documents", rows, clashing=True).withColumn(
            "n_tokens", lit("old")
        ),
        UNIGRAM_SCORES,
    )
    assert_same_rows(
        counts_df,
        [
            (*rows[0], *CONFLICTING_COLUMNS, 2, 3, -3.3 - 2.507 - 3.3),
            (*rows[1], *CONFLICTING_COLUMNS, 0, 0, 0.0),
        ],
    )


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_big_integer_reference(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=131)
    packed_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
    assert pack_ids(ids, bits) == packed_int.to_bytes((131 * bits + 7) // 8, "little")
    assert unpack_ids(pack_ids(ids, bits), bits, 7, 131).tolist() == ids[7:].tolist()
    assert (get_bit_width(2**bits), get_bit_width(2**bits + 1)) == (bits, bits + 1)
    with pytest.raises(ValueError, match="more than"):
        pack_ids(np.array([2**bits]), bits)


def test_range_reads_use_only_overlapping_blocks_and_detect_corruption():
    stream = io.BytesIO()
    ids = np.arange(40, dtype=np.uint32) * 50
    writer = PackedWriter(stream, bits=11, block_ids=9)
    writer.append(pa.array([5, 6]), ids[:25], np.array([1, 24]))
    writer.append(pa.array([None], pa.int64()), ids[25:], np.array([15]))
    writer.finish()
    reader = PackedReader(pa.BufferReader(stream.getvalue()))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [5, 6, None],
        [0, 1, 25, 40],
    )
    assert all(
        reader.read(start, end).tolist() == ids[start:end].tolist()
        for end in range(41)
        for start in range(end)
    )

    # Test a file with a corrupted first block, then a truncated file.
    corrupt_reader = PackedReader(pa.BufferReader(b"\xff" + stream.getvalue()[1:]))
    assert corrupt_reader.read(9, 40).tolist() == ids[9:].tolist()
    with pytest.raises(ValueError, match="damaged"):
        corrupt_reader.read(8, 10)
    with pytest.raises(ValueError, match="finished"):
        PackedReader(pa.BufferReader(stream.getvalue()[:-1]))


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_on_edge_case_text(
    tokenizer_dir, monkeypatch, name, by_words
):
    monkeypatch.setattr(encoding, "MOST_CACHED_IDS", 12_000)
    monkeypatch.setattr(encoding, "CACHE_SLOTS", 256)
    monkeypatch.setattr(encoding, "WORDS_PER_CALL", 7)
    encoder = TextEncoder(f"{tokenizer_dir}/{name}")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{name}")
    rng = np.random.default_rng(4)
    fragments = [
        *"ab  \n\x0b.,!'J7<|\xa0\x1c\x85́̌İΣ中\U0001f600",
        *"éÉß×÷#[\0",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    assert encoder.by_words == by_words
    for _ in range(6):
        texts = [
            "".join(rng.choice(fragments, size)) for size in rng.integers(0, 25, 400)
        ]
        ids, lengths = encoder.encode(pa.array(texts))
        actual = [
            text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


def test_token_files_contain_all_documents_in_doc_id_order(
    spark, any_corpus, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
    expected = []
    for doc_id, text, *_ in read_stored_rows(any_corpus, "documents"):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))))
    actual = sorted(
        collect_rows(packed_token_ids(spark, any_corpus)), key=lambda row: row[1]
    )
    assert_same_rows([(doc_id, *rest) for doc_id, _, *rest in actual], expected)
    assert [row[0] for row in actual] == sorted(
        (row[0] for row in actual), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row[1] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]


def test_window_reads_span_files_after_task_retries(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    original_write_file = token_files._write_file

    def write_and_fail_once(uri, *args):
        result = original_write_file(uri, *args)
        if uri.endswith("1.ids") and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return result

    monkeypatch.setattr(token_files, "_write_file", write_and_fail_once)
    monkeypatch.setattr(token_files, "ENCODE_BYTES", 500)
    tokenizer_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = [*EDGE_CASE_TEXTS[:6], *(generate_text(seed, 50) for seed in range(30))]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    files = TokenFiles(spark, tmp_path / "ids [1]")
    documents_df = table(
        spark,
        "documents",
        [make_document(*row) for row in enumerate(texts)][::-1],
        clashing=True,
    )
    files.write(documents_df, tokenizer_path, end_id=70_000, file_ids=400)
    expected_ids = [
        token_id
        for text in texts
        for token_id in (*tokenizer.encode(text or "").ids, 70_000)
    ]
    assert (
        files.manifest().count() == len(list((tmp_path / "ids [1]").glob("*.ids"))) > 3
    )
    assert files.window(333, 10**6).tolist() == expected_ids[333:]
    with pytest.raises(FileExistsError):
        files.write(documents_df, tokenizer_path, end_id=0)
