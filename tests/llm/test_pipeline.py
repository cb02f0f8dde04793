"""End-to-end tests for the corpus pipeline, checking each stage against the previous stage's output."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

from pyspark.sql import DataFrame

import corpus_pipeline
from starmill.llm.mixing import standard_targets
from starmill.sources.scratch import materialize
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)

QUESTION = random_text(random.Random(7), 25)


def write_data_dir(docs_df: DataFrame, data_dir: Path) -> str:
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = table(
        docs_df.sparkSession, "item_id long, text string", [(1, QUESTION)]
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def count_words_by_source(docs_df: DataFrame) -> Counter:
    return Counter(
        source
        for source, text in collect_rows(docs_df.select("source", "text"))
        for _ in text.split()
    )


def test_applies_each_stage_without_filtering_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_rows = [
        (n, random_text(rng, 2_000, lang), lang, f"s{n % 3}")
        for n, lang in enumerate(["aa", "bb", "cc"] * 8, 100)
    ]
    bad_rows = [
        (200, "404 - 500"),
        (201, clean_rows[0][1].upper() + " the"),
        (202, f"{random_text(rng, 99)} {QUESTION}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, edge_case_rows() + clean_rows + bad_rows)
    )
    data_dir = write_data_dir(docs_df, tmp_path)
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    (
        _,
        language_filtered_df,
        deduplicated_df,
        decontaminated_df,
        mixed_df,
        sharded_df,
    ) = results

    def count_dropped_ids(before_df: DataFrame, after_df: DataFrame) -> Counter:
        return Counter(row[0] for row in collect_rows(before_df)) - Counter(
            row[0] for row in collect_rows(after_df)
        )

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert count_dropped_ids(docs_df, language_filtered_df) == Counter(
        [1, 2, 3, None, 200]
    )
    assert count_dropped_ids(language_filtered_df, deduplicated_df) == Counter(
        [5, 7, 201]
    )
    assert count_dropped_ids(deduplicated_df, decontaminated_df) == Counter([202])
    sizes = count_words_by_source(decontaminated_df)
    targets = standard_targets(
        {source: sizes[source] for source in ("books", "s0", "s1", "s2", "web", None)}
    )
    assert count_words_by_source(mixed_df) == {
        source: round(target) for source, target in targets.items()
    }
    assert_rows_equal(
        sharded_df.select("doc_id", "text"), mixed_df.select("doc_id", "text")
    )
    assert_rows_equal(
        sharded_df.select("slot", "shard"),
        [divmod(n, 16) for n in range(mixed_df.count())],
    )
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), sharded_df)


def test_empty_input_produces_no_shards(spark, empty, tmp_path):
    sharded_df = corpus_pipeline.run(spark, write_data_dir(empty, tmp_path))
    assert (
        sharded_df.columns == [*empty.columns, "row_number", "shard", "slot"]
        and sharded_df.count() == 0
    )
