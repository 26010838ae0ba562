"""Test that every pipeline stage takes effect, using a synthetic corpus with edge-case rows."""

import corpus_pipeline
from edgemeter.storage.scratch import materialize_as_parquet
from tests.llm.support import make_documents, apply_random_edits, generate_text, words

LABEL_SCHEMA = "doc_id long, quality int"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, generate_text(doc_id, 100), "ab"[doc_id % 2]) for doc_id in range(56)
    ]
    low_quality = [
        (100 + n, generate_text(100 + n, 100).replace(" ", " $$$ "), "a")
        for n in range(30)
    ]
    edge_cases = [
        (None, generate_text(500, 100), None),
        (200, None, "a"),
        (201, "", "a"),
        clean[0],
    ]
    duplicates = [
        (300, clean[1][1].replace(" ", "\n"), "b"),
        (301, apply_random_edits(words(2, 100), 1, 0), "b"),
    ]
    labels = [(row[0], 1) for row in clean[:40] + edge_cases] + [
        (row[0], 0) for row in low_quality[:20]
    ]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs = make_documents(
        spark,
        clean + low_quality + edge_cases + duplicates,
        "score",
        "key",
        "verdict",
        "plan",
        "ids",
    )
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize_as_parquet(stage(spark, docs, str(tmp_path)))
        ids_by_stage[name] = sorted(
            -1 if row.doc_id is None else row.doc_id for row in docs.collect()
        )
        assert docs.columns == input_columns + ["n_ids"] * (name == "encode")
    assert ids_by_stage["quality"] == [-1, 0, *range(56), 200, 201, 300, 301]
    assert ids_by_stage["exact_dedup"] == [-1, *range(56), 200, 301]
    assert ids_by_stage["near_dedup"] == [-1, *range(56), 200]
    assert ids_by_stage["encode"] == ids_by_stage["mix"]
    # The null source is capped at 3 of the 57 equal-length texts. The other 54 are split 5:2.
    source_counts = docs.filter("n_ids > 0").groupBy("source").count()
    assert dict(source_counts.collect()) == {"a": 39, "b": 15, None: 3}


def test_empty_input(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
