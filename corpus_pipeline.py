"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir). Every stage except the last preserves the input columns
and keeps `n_chars` consistent with the text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filinglens.llm import packing
from filinglens.llm.compression_quality import assess_quality
from filinglens.llm.passages import remove_passages, find_repeated_passages
from filinglens.llm.pii import PiiDetector
from filinglens.llm.prefix_join import find_jaccard_components
from filinglens.llm.queries import (
    PACKING_END_ID,
    WORD_TOKENIZER_FILE,
    quality_rules,
    read_table,
)
from filinglens.llm.staging import broadcast_if_small, checkpoint_to_parquet
from filinglens.llm.tokenizing import resolve_tokenizer_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the word-level and compression-ratio checks. Null and empty texts are dropped."""
    return docs.filter(
        assess_quality(F.col("text"), quality_rules(spark, docs, sf_dir))["kept"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles).

    Rows that share an id are deduplicated to the one whose text sorts last. Rows with a null id are all kept.
    """
    components_df = find_jaccard_components(docs, shingle_words=5, threshold=0.8)
    duplicates_df = checkpoint_to_parquet(
        components_df.filter("doc_id != component_id OR n_rows > 1"), "near-duplicates"
    )
    n_duplicates = duplicates_df.count()
    unique_df = docs.join(
        broadcast_if_small(duplicates_df, n_duplicates),
        docs["doc_id"] == duplicates_df["doc_id"],
        "left_anti",
    )
    repeated_ids_df = duplicates_df.filter("doc_id = component_id")
    if repeated_ids_df.isEmpty():
        return unique_df
    candidates_df = docs.join(
        broadcast_if_small(repeated_ids_df, n_duplicates),
        docs["doc_id"] == repeated_ids_df["doc_id"],
        "left_semi",
    )
    dedup_window = Window.partitionBy("row.doc_id").orderBy(
        F.desc("row.text"), F.col("row").cast("string")
    )
    ranked_df = candidates_df.select(F.struct("*").alias("row")).withColumn(
        "place", F.row_number().over(dedup_window)
    )
    return unique_df.union(ranked_df.filter("place = 1").select("row.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller id. Drop rows this empties."""
    return _update_char_counts(
        remove_passages(docs, find_repeated_passages(docs), drop_emptied=True)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as '[EMAIL]'. No rows are dropped."""
    return _update_char_counts(PiiDetector(docs).mask(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a 2,048-token sequence."""
    pieces_df = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE), PACKING_END_ID
    )
    return packing.pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        docs = checkpoint_to_parquet(stage_fn(spark, docs, sf_dir), stage_name)
    return docs


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
