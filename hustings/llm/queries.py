"""Queries that run the corpus operators with standard settings on a directory of Parquet tables.

The directory holds ``documents``, ``embeddings``, ``pages`` and ``benchmark``. Vocabulary files
are read from ``$TOKENIZER_DIR`` unless ``tokenizer_dir`` is given. The SQL constants are DuckDB
reference queries that compute the expected results independently of the operators.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hustings.llm.bpe import decode_ids, encode_texts
from hustings.llm.bpe_vocabulary import read_vocabulary
from hustings.llm.decontamination import find_contamination
from hustings.llm.language_id import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from hustings.llm.lexical_search import Bm25Params, search
from hustings.llm.licence_templates import LICENCE_NAMES
from hustings.llm.licences import scan_licences
from hustings.llm.near_duplicates import duplicate_classes
from hustings.llm.packing import pack_pieces
from hustings.llm.resampling import resample
from hustings.llm.sharding import write_shards
from hustings.llm.token_counts import count_tokens
from hustings.llm.token_pieces import token_pieces
from hustings.llm.url_rules import apply_url_rules
from hustings.llm.vector_search import top_k
from hustings.llm.warc import index_records, read_archives, write_archives
from hustings.sources.scratch import Scratch

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
# Pages have no fetch timestamp, but WARC records require a date.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences, and count and locate mentions of the three best known."""
    names = [template.name for template in LICENCE_NAMES]
    name_matches = F.filter("matches", lambda match: match["template"].isin(names))
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.withColumn("named", name_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(named) AS BIGINT) AS n_base",
        "array_min(named.start) AS first_word",
        "array_max(named.start) AS last_word",
        "array_join(array_sort(array_distinct(named.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth vector by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5, scale=256)


NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS levels
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.levels, v.levels)::BIGINT AS score
    FROM quantised q JOIN quantised v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring segmentation."""
    model = _vocabulary(COUNTING_VOCABULARY, tokenizer_dir)
    return count_tokens(read_table(spark, data_dir, "documents"), model)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to equal-length stratified shards and return the shard assignments."""
    documents = read_table(spark, data_dir, "documents")
    return write_shards(documents, Scratch(spark, "shards").path, SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(CAST(coalesce(text, '') AS BINARY)) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return the record index."""
    archive_path = Scratch(spark, "archive").path
    write_archives(
        read_table(spark, data_dir, "pages"), archive_path, UNKNOWN_CAPTURE_TIME
    )
    index = index_records(read_archives(spark, archive_path))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page and return the verdict and the rule that determined it."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules).drop("url")


URL_VERDICTS_SQL = f"""
WITH parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) r(host, path, verdict)
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return duplicate_classes(read_table(spark, data_dir, "documents")).drop(
        "fingerprint"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched item ids."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS BIGINT) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0
), placed AS (
    SELECT id, is_item, least(len(words), 13) AS own_width, unnest(words) AS word,
           generate_subscripts(words, 1) AS start
    FROM texts
), followed AS (
    SELECT *, list(word) OVER (PARTITION BY id, is_item, own_width ORDER BY start
                               ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT DISTINCT * FROM placed)
), stretches AS (
    SELECT id, is_item, own_width, start, width, array_to_string(ahead[:width], ' ') AS wording
    FROM followed JOIN widths ON width <= len(ahead)
), hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM stretches d JOIN stretches i USING (wording)
    WHERE NOT d.is_item AND i.is_item AND i.width = i.own_width
), totals AS (
    SELECT id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item))) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN totals USING (id)
WHERE NOT is_item
"""


def held_out() -> Column:
    """Return a predicate for the third of the documents held out from training for evaluation."""
    return F.expr("crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 3 <=> 1")


def language_model(documents: DataFrame) -> LanguageModel:
    """Train a language identification model on all labelled documents that are not held out."""
    return train_language_model(documents.filter(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and count the components in its language mixture."""
    documents = read_table(spark, data_dir, "documents")
    return identify_languages(documents, language_model(documents)).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("mixture").alias("n_components"),
    )


def training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents into pieces that fit a training sequence, each with a checksum."""
    tokenizer = _vocabulary(TRAINING_VOCABULARY, tokenizer_dir).decode()
    pieces = token_pieces(
        documents, tokenizer, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a training sequence and an offset within it."""
    pieces = training_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, and rank those in the 25% sample."""
    documents, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(documents, target, percent=25, min_words=20, seed=7)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = read_vocabulary(_vocabulary(BYTE_VOCABULARY, tokenizer_dir))
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item by BM25 score."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return search(
        documents, items, k=50, scoring=Bm25Params(k1_tenths=20, b_percent=50)
    )


BEST_DOCUMENTS_SQL = r"""
WITH terms AS (
    SELECT id, is_item, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), counted AS (
    SELECT id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY id) AS length,
           count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), valued AS (
    SELECT doc_id, term, 50 + 50 * length * n // total AS norm,
           floor(1000 * ln((2 * n + 2) / (2 * df + 1)))::BIGINT
               * (1000000000 * tf // (1000 * tf + 20 * norm)) AS value
    FROM (SELECT *, count(DISTINCT doc_id) OVER () AS n, sum(tf) OVER () AS total FROM counted)
), scored AS (
    SELECT id AS item_id, doc_id, sum(value)::BIGINT AS score
    FROM (SELECT DISTINCT id, term FROM terms WHERE is_item) JOIN valued USING (term)
    GROUP BY ALL
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY rank <= 50
"""


def _vocabulary(name: str, tokenizer_dir: str | None) -> bytes:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
