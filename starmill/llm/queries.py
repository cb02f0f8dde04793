"""Queries that run the corpus operators with their default settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.llm import (
    credentials,
    decontamination,
    language,
    mixing,
    quality,
    reputation,
    search,
    sharding,
    simhash,
)
from starmill.llm.lattice import read_vocabulary
from starmill.llm.urls import ALLOW, BLOCK, UrlRule, extract_path
from starmill.sources.parquet import read_table

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for the standard source mixture."""
    packing = mixing.pack_documents(read_table(spark, data_dir, "documents"))
    targets = mixing.standard_targets(packing.source_sizes)
    return mixing.count_sampled_words(
        packing, targets, mixing.mix_sources(packing, targets)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts by kind and verdict, spans, and a digest of the pattern-matched spans.

    Each document is treated as a repository, with its source as the owner.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    documents = read_table(spark, data_dir, "documents")
    scan_input = documents.select(
        "doc_id",
        F.col("doc_id").alias("repository"),
        F.col("source").alias("owner"),
        "text",
    )
    return credentials.list_secrets(scan_input).select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in credentials.PATTERNS
        ),
        F.sha2(format_spans(filter_findings("kind", *credentials.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        *(
            F.size(filter_findings("verdict", verdict))
            .cast("long")
            .alias(f"n_{verdict}")
            for verdict in credentials.VERDICTS
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to site reputation.

    The trailing number in a page's path is its document id. A page is bad if that document
    is labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    doc_id = F.regexp_extract(extract_path("url"), r"/(\d+)(\.html|/)?$", 1).try_cast(
        "long"
    )
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad.alias("bad"))
    url_labels = (
        pages.select("url", doc_id.alias("doc_id")).distinct().join(labels, "doc_id")
    )
    return reputation.classify_urls(
        pages, reputation.site_reputation(pages, url_labels), URL_RULES
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = search.quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return search.top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality (0.3 or higher passes), holding out one of five folds from training."""
    is_held_out = _in_fold(0, folds=5)
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    predictions = quality.classify_quality(
        read_table(spark, data_dir, "documents"), train_labels, pass_mark=0.3
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "strength"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.flag_contaminated(
        documents, read_table(spark, data_dir, "benchmark")
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards balanced by row count, and list each one's position, line size and checksum."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    size = (F.length(text_bytes).cast("long") + 1).alias("size")
    checksum = F.crc32(text_bytes).alias("text_crc32")
    # Shards are balanced by row count. Adding a shard would reassign all rows, so grown_shard is always null.
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), shards=16
    )
    return sharded.select(
        "doc_id", size, checksum, strategy, "shard", "slot", grown_shard, "row_number"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, holding out one of four folds from training."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, folds=4)
    model = language.fit_languages(documents.filter(~is_held_out), read_vocabulary())
    predictions = language.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of three-word shingles and its group at a maximum Hamming distance of 2."""
    groups = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
