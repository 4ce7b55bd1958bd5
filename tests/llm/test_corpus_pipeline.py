"""End-to-end tests for the four pipeline stages on synthetic documents and edge cases."""

from __future__ import annotations

from pathlib import Path

import corpus_pipeline
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns

BENCHMARK_TEXT = generate_text(1000, 40)


def write_tables(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT), (2, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 15)
    ]
    clean += [
        (30, generate_text(30, 20_000)),
        (None, generate_text(31, 200)),
        (32, f"{generate_text(32, 900)} {BENCHMARK_TEXT}"),
    ]
    unknown_language = [
        (40, None, "aa"),
        (41, ""),
        (42, "1 2 3"),
        (43, "αυτό είναι κείμενο " * 30),
    ]
    duplicates = [clean[0], (51, clean[1][1]), (52, f"{clean[2][1]} kaki")]
    contaminated = [
        (60, BENCHMARK_TEXT),
        (61, f"{generate_text(61, 200)} {BENCHMARK_TEXT.upper()}"),
    ]
    docs_df = with_clashing_columns(
        make_documents(spark, [*clean, *unknown_language, *duplicates, *contaminated])
    )
    data_dir = write_tables(spark, tmp_path, docs_df)
    expected_by_stage = [
        [*clean, *duplicates, *contaminated],
        [*clean, *contaminated],
        clean,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df = spark.read.parquet(f"{data_dir}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        assert sorted(str(row.doc_id) for row in output_df.collect()) == sorted(
            str(row[0]) for row in expected
        )
        docs_df = output_df
    assert docs_df.filter(docs_df["text"].contains(BENCHMARK_TEXT)).isEmpty()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    packed_rows = corpus_pipeline.run(spark, data_dir).collect()
    assert [
        path.name.split("-")[1]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["packing"]
    assert {row.doc_id for row in packed_rows} == {row[0] for row in clean}
    assert all(
        len(row.ids) == 4 * row.length <= 4 * (4096 - row.offset) for row in packed_rows
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, make_documents(spark, []))
    ).isEmpty()
