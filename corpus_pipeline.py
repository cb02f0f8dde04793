"""Build shuffled training shards: language filtering, near-deduplication, decontamination, mixing and sharding.

Each stage takes the session, the previous stage's output and the data directory. Its result is checkpointed as
Parquet in the shared checkpoint directory and read back, so losing an executor never recomputes an earlier stage.
Every stage handles empty input and texts of any length, and passes extra columns through regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starmill.llm import decontamination, language, mixing, sharding, simhash
from starmill.llm.lattice import read_vocabulary
from starmill.session import build_session
from starmill.sources.parquet import read_table
from starmill.sources.scratch import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language models on the labeled documents and keep documents whose text likely matches one of them.

    Texts that are null or contain no letters are dropped. Rows are not dropped for being duplicates or for
    having a null or incorrect ``lang``.
    """
    return language.filter_by_language(
        docs, language.fit_languages(docs, read_vocabulary())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash fingerprints linked by Hamming distance <= 2.

    Identical rows are deduplicated too, and all texts without words are duplicates of each other. Null ids sort last.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units.

    Each row is checked on its own text, regardless of id. Null texts, empty texts and clean duplicates are kept.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their standard targets. Each document is sampled zero to two times, in full or in part.

    Null is treated as a separate source, duplicate rows count individually, and texts without words are never sampled.
    """
    packing = mixing.pack_documents(docs)
    return mixing.mixed_documents(
        docs, mixing.mix_sources(packing, mixing.standard_targets(packing.source_sizes))
    )


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle all rows, including duplicates and nulls, into 16 shards; set ``row_number``, ``shard`` and ``slot``."""
    return sharding.assign_shards(docs, shards=16)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in a data directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline on a data folder and store its shards in a new folder, in the order of their slots."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards_path")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with scratch_scope(spark):
        sharding.write_shards(run(spark, args.data_dir), args.shards_path)


if __name__ == "__main__":
    main()
