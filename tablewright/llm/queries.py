"""Predefined corpus jobs over the tables `documents`, `pages` and `embeddings`. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe,
    context_mixing,
    language,
    mixing,
    neighbours,
    quality,
    secret_scan,
    sharding,
    simhash,
    unigram,
    urls,
)
from tablewright.llm.columns import in_fold, word_count
from tablewright.operators.joins import join_key_aggregates
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table, repartition_small_table

TOKENIZER = "word_bpe_49k.json"
SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, radius=2)
MIX_CONFIG = mixing.MixConfig(mixing.cycle_weights(3, 1, 2), budget=1.5, max_repeats=2)
SHARDING_CONFIG = sharding.ShardingConfig(max_bytes=16 << 20)
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_table(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize and decode every document, and return digests for comparing runs or tokenizers."""
    return token_digests(
        bpe.round_trip(
            read_documents(spark, data_dir),
            bpe.load_tokenizer(TOKENIZER),
            keep=["doc_id"],
        )
    )


def token_digests(tokenized_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Summarize `bpe.round_trip` output as a token count and SHA-256 digests of the token ids and decoded text."""
    return tokenized_df.select(
        "doc_id",
        F.expr("length(packed_ids) DIV 4 AS n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_columns,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quality metrics and apply the standard policy. `base_failed` flags rows that fail the minimal policy."""
    metrics_df = quality.write_quality_metrics(
        read_documents(spark, data_dir), new_work_path(spark, "ledger")
    )
    evaluated_df = quality.apply_policy(metrics_df, quality.STANDARD).withColumn(
        "base_failed", ~quality.MINIMAL.keeps()
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reasons = F.array_join("reasons", ",").alias("reasons")
    return evaluated_df.select(
        "doc_id", *metric_columns, "base_failed", "kept", "failures", "policy", reasons
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the context-mixing and unigram models. A fifth is held out from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", in_fold("doc_id", 5, 1).alias("held_out")
    )
    train_df = docs.where("NOT held_out")
    unigram_model = unigram.train(train_df)
    # The composite join key matches the two scores even when an id is null or duplicated.
    keyed_df = docs.withColumn(
        "key", F.struct("doc_id", F.xxhash64("text").alias("content"))
    )
    unigram_scores = unigram.score(keyed_df, unigram_model, keep=["key", "held_out"])
    context_scores = context_mixing.score(
        keyed_df, context_mixing.train(train_df), keep=["key"]
    ).dropDuplicates(["key"])
    return join_key_aggregates(unigram_scores, context_scores, "key").select(
        "key.doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from its text alone. A quarter is held out from training."""
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 4, 2)
    )
    return language.identify_language(
        docs, language.train(docs.where("NOT held_out")), keep=["doc_id", "held_out"]
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id among its near-duplicates."""
    groups = simhash.find_near_duplicates(
        read_documents(spark, data_dir), SIMHASH_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every page as allowed or blocked by its URL. Pages that match no rule are allowed."""
    rules = urls.build_rule_table(spark, ALLOWED_URLS, BLOCKED_URLS)
    return urls.classify_urls(
        read_table(spark, data_dir, "pages"), rules, keep=["page_id"]
    )


def hash_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as shards, then read them back to report each document's shard and that shard's size."""
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"),
        new_work_path(spark, "shards"),
        SHARDING_CONFIG,
    )
    doc_sizes = sharded_df.select(
        "doc_id", "shard", SHARDING_CONFIG.size().alias("n_bytes")
    )
    shard_totals = doc_sizes.groupBy("shard").agg(
        F.count("*").alias("shard_docs"), F.sum("n_bytes").alias("shard_bytes")
    )
    max_bytes = F.lit(SHARDING_CONFIG.max_bytes).cast("long").alias("max_bytes")
    return join_key_aggregates(doc_sizes, shard_totals, "shard").select(
        "doc_id", "shard", "n_bytes", "shard_docs", "shard_bytes", max_bytes
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find the five nearest neighbours of each vector whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.where("vec_id % 50 = 0"), k=5
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix 1.5 times the size of the corpus."""
    allocated_df = mixing.allocate_copies(
        read_documents(spark, data_dir), MIX_CONFIG, word_count("text"), keep=["doc_id"]
    )
    return allocated_df.select("doc_id", "size", F.inline("shares")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest of the pattern-based findings only."""

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding.kind.isin(*kinds))

    return secret_scan.scan_documents(
        read_documents(spark, data_dir), keep=["doc_id"]
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERN_KINDS
        ),
        F.sha2(format_findings(filter_by_kind(*secret_scan.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_findings(F.col("secrets")).alias("spans"),
    )
