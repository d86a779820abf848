"""Test that each pipeline stage takes effect and that clean documents reach the output shards."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    make_document,
    generate_text,
    replace_words,
    table,
    write_corpus,
)
from tests.support.compare import assert_same_rows, collect_rows


def test_stages_drop_expected_documents_and_handle_edge_cases(spark, tmp_path):
    # Mix synthetic spam, duplicates and a benchmark leak in with clean documents.
    clean = [
        make_document(i, generate_text(i, 120), ("web", "", None)[i % 3])
        for i in range(100, 160)
    ]
    spam = [
        make_document(200, "BUY!! NOW!! " * 40),
        make_document(201, generate_text(1, 50).replace(" ", " $$$ ")),
    ]
    duplicates = [
        make_document(210, clean[0][1]),
        make_document(211, replace_words(clean[1][1], 60)),
    ]
    leak = make_document(
        220,
        f"{generate_text(2, 80)} {replace_words(generate_text('item', 30), 9)} {generate_text(3, 80)}",
    )
    corpus_dir = write_corpus(tmp_path, benchmark=[(1, generate_text("item", 30))])
    edge_cases = [row for row in EDGE_CASE_DOCUMENTS if row[0] != 7]
    docs = table(
        spark,
        "documents",
        [*clean, *spam, *duplicates, leak, *edge_cases],
        clashing=True,
    )

    removed_ids = {}
    stage_rows = {None: collect_rows(docs)}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == [*SCHEMAS["documents"], *CONFLICTING_COLUMNS]
        input_counts = Counter(row[0] for row in list(stage_rows.values())[-1])
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        stage_rows[name] = collect_rows(docs)
        removed_ids[name] = set(
            input_counts - Counter(row[0] for row in stage_rows[name])
        )

    assert removed_ids["quality_rules"] == {None, 0, 1, 2, 3, 4, 5, 6, 8, 200, 201}
    assert removed_ids["near_duplicates"] == {10, 20, 21, 210, 211}
    assert removed_ids["decontamination"] == {220}
    assert set(stage_rows["mixing"]) <= set(stage_rows["decontamination"])
    assert set(Counter(stage_rows["mixing"]).values()) == {1, 2}
    assert_same_rows([row[:-2] for row in stage_rows["sharding"]], stage_rows["mixing"])
    assert sorted(
        16 * slot + shard for *_, shard, slot in stage_rows["sharding"]
    ) == list(range(len(stage_rows["mixing"])))


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    sharded_df = corpus_pipeline.run(spark, empty_corpus)
    assert (sharded_df.columns, sharded_df.count()) == (
        [*SCHEMAS["documents"], "shard", "slot"],
        0,
    )
