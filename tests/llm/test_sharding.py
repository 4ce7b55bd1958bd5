"""Test shard sizes, stratification by source and row order in the output files."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hustings.llm.placement import unit_hash
from hustings.llm.queries import read_table, stratified_shards
from hustings.llm.sharding import plan_shards, write_shards
from tests.llm.corpus import make_documents, generate_text, with_clashing_columns


def mixed_sources(spark):
    source = "CASE WHEN id < 1500 THEN 'hot' WHEN id < 2200 THEN NULL WHEN id < 2300 THEN 'small' "
    return spark.range(3001).selectExpr(
        "id AS doc_id", f"{source} ELSE string(id) END AS source"
    )


def test_shards_are_balanced_and_stratified_by_source(spark):
    df = mixed_sources(spark)
    plan = plan_shards(df, 7).join(df, "doc_id").toPandas().fillna({"source": "none"})
    assert sorted(set(plan.groupby("shard").size())) == [428, 429]
    for _, shard in plan.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        counts = shard["source"].value_counts()
        assert abs(counts["hot"] / 1500 - counts["none"] / 700) <= 1 / 1500 + 1 / 700
        assert abs(counts["hot"] / 1500 - counts["small"] / 100) <= 1 / 1500 + 1 / 100
        assert abs(counts["hot"] - 1500 / 7) < 20


def test_plan_matches_reference_sort_by_fractional_rank(spark):
    df, seed = mixed_sources(spark), F.lit(5)
    hashes = unit_hash(seed, "doc_id", "source"), unit_hash(seed, "source")
    by_source = defaultdict(list)
    for doc_id, source, doc_hash, offset in df.select("*", *hashes).collect():
        by_source[source, offset].append((doc_hash, doc_id))
    sorted_docs = sorted(
        ((rank + offset) / len(rows), doc_id)
        for (_, offset), rows in by_source.items()
        for rank, (_, doc_id) in enumerate(sorted(rows))
    )
    expected, shard_sizes = [], Counter()
    for position, (_, doc_id) in enumerate(sorted_docs):
        shard = position * 7 // len(sorted_docs)
        expected.append((doc_id, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    plan = plan_shards(df, 7, seed=5).select("doc_id", "shard", "slot")
    assert sorted(map(tuple, plan.collect())) == sorted(expected)


def test_null_and_empty_text_have_same_size_and_checksum(spark, tmp_path):
    make_documents(spark, [(1, None), (2, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result = stratified_shards(spark, str(tmp_path)).select("size", "text_crc32")
    assert list(map(tuple, result.collect())) == [(8, 0)] * 2


def test_plan_depends_on_seed_but_not_partitioning(spark):
    df = mixed_sources(spark)
    plan = sorted(plan_shards(df, 7).collect())
    assert plan != sorted(plan_shards(df, 7, seed=1).collect())
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert plan == sorted(
        plan_shards(mixed_sources(other_session).repartition(5), 7).collect()
    )


def test_duplicate_ids_are_distributed_across_all_shards(spark):
    df = spark.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'one' AS source"
    )
    plan = plan_shards(df, 6).toPandas()
    assert len(plan) == 3000
    for _, shard in plan.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(500))
        assert 120 < shard["doc_id"].isna().sum() < 215


def test_files_contain_all_rows_in_slot_order(spark, tmp_path, without_broadcasts):
    rows = [(n, generate_text(n, 3), None, "ab"[n % 2]) for n in range(60)]
    rows += [rows[0], (None, None), (61, ""), (62, generate_text(0, 50_000))]
    df = with_clashing_columns(make_documents(spark, rows))
    written_df = write_shards(df, str(tmp_path / "shards"), 2)
    passthrough_cols = [f"`{name}`" for name in df.drop("shard", "slot").columns]
    assert (
        written_df.select(passthrough_cols)
        .exceptAll(df.select(passthrough_cols))
        .isEmpty()
    )
    assert written_df.count() == len(rows)
    for shard, size in enumerate([32, 32]):
        files = sorted(Path(tmp_path, "shards", f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(size))
    assert write_shards(df.limit(0), str(tmp_path / "none"), 2).isEmpty()


def test_query_returns_each_document_once(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    result = stratified_shards(spark, corpus_dir).toPandas()
    expected = [
        (doc_id, len(text.encode()) + 8, crc32(text.encode())) for doc_id, text in docs
    ]
    assert sorted(
        map(tuple, result[["doc_id", "size", "text_crc32"]].values)
    ) == sorted(expected)
    sizes = result.groupby("shard").size()
    assert list(sizes.index) == list(range(24)) and sizes.max() - sizes.min() <= 1
