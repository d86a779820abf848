"""Synthetic text generators and edge-case rows that every operator must handle."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.shop import to_arrow_table, to_tuples

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "host",
    "size",
    "digest",
    "count",
    "copies",
    "kept",
    "n_words",
    "leaks",
    "_salt",
    "a.b",
)

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wü ça".split()


def generate_text(seed, num_words):
    """Generate `num_words` words split into sentences and lines. Texts from different seeds share no passage."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in random_words
    ).strip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text, *positions):
    """Replace the words at the given positions with unique placeholder words."""
    return " ".join(
        f"new{i}x{sum(positions)}" if i in positions else word
        for i, word in enumerate(words(text))
    )


def make_document(doc_id, text, source="web", lang="xx"):
    return doc_id, text, lang, source, None if text is None else len(text)


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE",
    "no\xa0break\x1c\x85  \x00 \U0001f600 中文 é İ. it's <|endoftext|> a...b 3.5",
    "x" * 70_000,
    generate_text("long", 30_000),
    "the same line again\n" * 40,
    generate_text("twice", 60),
    generate_text("twice", 60),
)

# The edge-case texts, plus a duplicate row, an ID with two texts, a null ID, an all-null row and min/max int64 IDs.
EDGE_CASE_DOCUMENTS = (
    *(
        make_document(doc_id, text, source=(None, "web", "")[doc_id % 3])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[make_document(20, generate_text(20, 40))] * 2,
    make_document(21, generate_text("first", 40), lang=None),
    make_document(21, generate_text("second", 40)),
    make_document(None, generate_text("no id", 40)),
    (None,) * 5,
    make_document(-(2**63), generate_text("least", 40)),
    make_document(2**63 - 1, generate_text("greatest", 40)),
)


def table(spark, name, rows, clashing=False):
    """Create a DataFrame for the named corpus table, appending `CONFLICTING_COLUMNS` if `clashing` is set."""
    arrow_table = to_arrow_table(rows, SCHEMAS[name])
    for column in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            column, pa.array([column] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def write_corpus(corpus_dir, **tables):
    """Write the corpus tables to `corpus_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def read_stored_rows(corpus_dir, name):
    return to_tuples(
        pq.read_table(f"{corpus_dir}/{name}.parquet", columns=list(SCHEMAS[name]))
    )
