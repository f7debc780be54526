"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes `(spark, docs, sf_dir)`. Its output is checkpointed as Parquet in shared storage and read by the next
stage, so executor loss recomputes at most one stage. Every stage except the last preserves its input columns.
All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, language, mixing, secret_scan, simhash
from tablewright.llm.columns import in_fold, named, word_count
from tablewright.llm.queries import SIMHASH_CONFIG, MIX_CONFIG, TOKENIZER, token_digests
from tablewright.session import new_work_path
from tablewright.sources.tables import read_table, repartition_small_table, write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop documents not mostly in a known language.

    Null texts and texts with no letters are also dropped. Unlabelled documents can pass the filter, but if there
    is no labelled training data, no language is known and the result is empty.
    """
    model = language.train(docs.where(~in_fold("doc_id", 4, 2)))
    predictions = language.identify_language(
        _wrap_rows_in_struct(repartition_small_table(docs)), model, keep=["row"]
    )
    return predictions.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the lowest id per cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(repartition_small_table(docs), SIMHASH_CONFIG)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` for modified texts. All rows are kept, and null texts stay null."""
    redacted = secret_scan.redact_documents(
        _wrap_rows_in_struct(repartition_small_table(docs)), keep=["row"]
    )
    length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
    updated = (
        F.col("row").withField("text", F.col("redacted")).withField("n_chars", length)
    )
    return redacted.select(
        F.when(F.col("n_masks") > 0, updated).otherwise(F.col("row")).alias("row")
    ).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target word count. Upsampled rows keep their id; null counts as a source."""
    return mixing.mix(repartition_small_table(docs), MIX_CONFIG, word_count("text"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed training token ids per row, with digests of the ids and decoded text. Null text has no tokens."""
    encoded = bpe.round_trip(
        repartition_small_table(docs),
        bpe.load_tokenizer(TOKENIZER),
        keep=["doc_id", "lang", "source"],
    )
    return token_digests(encoded, "lang", "source", "packed_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_work_path(spark, name))
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest all columns in a `row` struct alongside `text`, so operator outputs cannot overwrite input columns."""
    return docs.select(F.struct(*map(named, docs.columns)).alias("row"), "text")
