"""Turn raw documents into packed training sequences: quality filtering, three deduplication stages, then packing.

Each stage consumes the output of the previous one. All but the last preserve the input schema and update `n_chars`
where the text changed. Documents that become empty in a stage are dropped; those that were already null or blank
are passed through. See the operators' docstrings for other edge cases.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.llm.line_dedup import deduplicate_lines
from haulcast.llm.near_dedup import group_near_duplicates
from haulcast.llm.packing import pack_documents
from haulcast.llm.quality import MIN_QUALITY_SCORE, is_held_out, train_quality_model
from haulcast.llm.substring_dedup import deduplicate_substrings
from haulcast.llm.tokens import BytePairCodec
from haulcast.session import ensure_checkpoint_dir


def _with_cleaned_text(cleaned_df: DataFrame) -> DataFrame:
    """Flatten the `document` struct, replacing its text with `kept_text` and updating `n_chars` if present."""
    doc_schema = cleaned_df.schema["document"].dataType
    columns = {name: F.col("document")[name] for name in doc_schema.names} | {
        "text": F.col("kept_text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("kept_text").cast(doc_schema["n_chars"].dataType)
    return cleaned_df.select([column.alias(name) for name, column in columns.items()])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents in `sf_dir`. Keep all if there are none."""
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(
        ~is_held_out(F.col("doc_id"))
    )
    model = train_quality_model(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), labels_df
    )
    return (
        docs.filter(model.score(F.col("text")) >= MIN_QUALITY_SCORE)
        if model.n_examples
        else docs
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that are identical or within an edit distance of two, keeping the first occurrence."""
    cleaned_df = deduplicate_lines(docs)
    was_blank = ~F.coalesce(F.col("document.text").rlike(r"\S"), F.lit(False))
    return _with_cleaned_text(
        cleaned_df.filter((F.col("n_original_lines") > 0) | was_blank)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate group (80% five-word shingle similarity) and drop duplicate rows."""
    duplicate_ids_df = (
        group_near_duplicates(docs).filter(~F.col("kept")).select("doc_id")
    )
    hashed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("document")
    )
    retained_df = hashed_df.join(duplicate_ids_df.hint("merge"), "doc_id", "left_anti")
    return retained_df.dropDuplicates(["doc_id", "version"]).select("document.*")


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of any remaining duplicate substring of at least 200 bytes."""
    cleaned_df = deduplicate_substrings(docs)
    return _with_cleaned_text(
        cleaned_df.filter((F.size("spans") == 0) | F.col("kept_text").rlike(r"\S"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and return their segments, packed into sequences of 2,048 tokens."""
    return pack_documents(docs, BytePairCodec())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed segments.

    Each stage's output is written to `output_dir/<stage name>` and read back as the next stage's input. `output_dir`
    defaults to a new directory under the session's checkpoint directory. Existing tables are never overwritten.
    """
    output_dir = (
        output_dir or f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    )
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs
