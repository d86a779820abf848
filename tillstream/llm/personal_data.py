"""PII detection in text using regex patterns and a semi-Markov conditional random field (CRF).

Patterns detect e-mail and IPv4 addresses, card numbers and international phone numbers. The CRF scores whole
candidate spans on shape, checksum and context features, and predicts boundaries and types jointly. It
therefore also detects other formats of those four, as well as secrets, identity and account numbers, names,
addresses and dates of birth.
"""

import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, regexp_extract_all

from tillstream.llm.corpus import load, sample_by_hash, sanitize_utf8
from tillstream.llm.pii_examples import PII_TYPES, generate_synthetic_passage
from tillstream.llm.pii_patterns import PATTERN_PII_TYPES, find_pattern_spans
from tillstream.llm.pii_segments import ANCHOR_PATTERN, MAX_ENTITY_TOKENS, TokenizedText
from tillstream.llm.semi_markov import TrainingExample, SemiMarkovField
from tillstream.llm.workers import broadcast_per_worker, set_default_batch_size
from tillstream.tasks import register_pickle_by_value

# Number of synthetic training passages, and limits on the document sample that supplies their filler words.
TRAINING_PASSAGES = 1500
MAX_TRAINING_DOCUMENTS = 200
WORDS_PER_DOCUMENT = 50

SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


def build_training_example(
    text: str, spans: list[tuple[str, int, int]]
) -> TrainingExample:
    """Build a CRF training example from a short text and its (kind, start, end) entity spans."""
    tokens = TokenizedText(text)
    segments = list(tokens.segments())
    labels = {(start, end): PII_TYPES.index(kind) + 1 for kind, start, end in spans}
    char_spans = {
        (start, end): (tokens.starts[start], tokens.ends[end - 1])
        for start, end, _ in segments
    }
    return TrainingExample(
        segments,
        {
            segment: labels[span]
            for segment, span in char_spans.items()
            if span in labels
        },
    )


def fit_span_model(
    documents: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    passages: int = TRAINING_PASSAGES,
    seed: int = 0,
) -> SemiMarkovField:
    """Train the CRF on synthetic PII mixed with words from at most `max_documents` hash-sampled documents."""
    sample_df = sample_by_hash(documents.select("text"), max_documents).dropna()
    plain_words = regexp_extract_all("text", lit(r"(?<!\S)\p{L}{1,20}(?!\S)"), 0)
    words = [
        word
        for row in sample_df.select(
            F.slice(plain_words, 1, WORDS_PER_DOCUMENT)
        ).collect()
        for word in row[0]
    ]
    rng = random.Random(seed)
    return SemiMarkovField.fit(
        [
            build_training_example(*generate_synthetic_passage(words, rng))
            for _ in range(passages)
        ],
        len(PII_TYPES),
    )


def detect_pii_spans(
    text: str, model: SemiMarkovField
) -> list[tuple[str, int, int, bool]]:
    """Return a text's pattern matches and the predicted spans that do not overlap them, sorted by kind and start."""
    spans = [(*span, True) for span in find_pattern_spans(text)]
    pattern_mask = bytearray(len(text))
    for _, start, end, _ in spans:
        pattern_mask[start:end] = b"\1" * (end - start)
    tokens = TokenizedText(text)
    for token_start, token_end, label in model.decode(
        tokens.segments(), MAX_ENTITY_TOKENS
    ):
        start = tokens.starts[token_start]
        end = tokens.ends[token_end - 1]
        if not any(pattern_mask[start:end]):
            spans.append((PII_TYPES[label - 1], start, end, False))
    return sorted(spans, key=lambda span: (PII_TYPES.index(span[0]), span[1]))


def add_pii_spans(
    documents: DataFrame, model: SemiMarkovField | None = None
) -> DataFrame:
    """Add a `spans` column with the PII in each full `text`: `kind`, `start`, `end` and `by_pattern`.

    Offsets are in code points. If `model` is omitted, one is fitted on the documents first. Pattern matches of
    different kinds may overlap. Null or empty text has no spans. Duplicate rows get the same result, empty
    input gives empty output, and an existing `spans` column is replaced. Texts are not shuffled.
    """
    set_default_batch_size(documents.sparkSession)
    get_model = broadcast_per_worker(
        documents.sparkSession, model or fit_span_model(documents)
    )

    @arrow_udf(
        "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
    )
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        batch_spans = [[]] * len(texts)
        # Skip texts without an anchor: they contain no pattern matches or candidate spans.
        for idx in np.flatnonzero(
            pc.match_substring_regex(texts, ANCHOR_PATTERN).fill_null(False)
        ).tolist():
            batch_spans[idx] = detect_pii_spans(texts[idx].as_py(), get_model())
        return pa.array(batch_spans, pa.list_(SPAN_TYPE))

    return documents.withColumn("spans", detect_spans_udf(sanitize_utf8("text")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, with counts and a SHA-256 digest of the pattern matches."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = [
        f"bigint(size(filter(spans, span -> span.by_pattern AND span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_PII_TYPES
    ]
    return add_pii_spans(load(spark, data_dir)).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({serialize_spans('filter(spans, span -> span.by_pattern)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
        "bigint(size(spans)) AS n_spans",
    )


register_pickle_by_value(__name__)
