"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages
except the last preserve the input columns, regardless of their names. Texts are never truncated,
and empty input produces empty output.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from hustings.llm.decontamination import decontaminate
from hustings.llm.language_id import filter_by_language, train_language_model
from hustings.llm.near_duplicates import drop_near_duplicates
from hustings.llm.packing import pack_pieces
from hustings.llm.queries import SEQUENCE_TOKENS, read_table, training_pieces
from hustings.sources.scratch import Scratch, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the document labels and keep texts in a known language.

    Drops texts that are null, contain no letters or are mostly in an unknown language. A null label
    only excludes a document from training; if there are no labels, every text with a letter is
    kept. Ties between languages have no effect, since all known languages are kept. Long texts are
    classified in full, duplicate rows and extra columns are preserved, and empty input produces
    empty output.
    """
    return filter_by_language(docs, train_language_model(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows are deduplicated to the first occurrence. All null and empty texts count as
    duplicates of each other, and null ids sort last. Long texts are compared in full, extra columns
    are preserved, and empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and strip matching passages from the rest.

    Documents with no overlap are unchanged, including null texts and duplicate rows. Long texts are
    searched in full, extra columns are preserved, and empty input produces empty output.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Every row is packed; a null or empty text yields only the end-of-document token. Texts are split
    only if they exceed the sequence length. Chunks of equal length are ordered by a hash of their
    id and chunk number. Extra columns are ignored, and empty input produces empty output.
    """
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``; empty input produces empty output.

    Each stage's output is written to the shared directory as Parquet and read back by the next
    stage. The stage's input and intermediate data are then deleted, leaving only the final output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = nullcontext()
    for name, stage in STAGES:
        stage_scratch = Scratch(spark, name)
        with previous_scratch, scratch_scope(spark):
            docs = stage_scratch.keep(stage(spark, docs, sf_dir))
        previous_scratch = stage_scratch
    return docs
