"""Predefined queries, each applying one operator with production parameters to a full table in a data directory."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens.llm import language, packing, passages, unigram
from filinglens.llm.compression_quality import (
    QualityRules,
    fit_bands,
    build_quality_report,
)
from filinglens.llm.embedding_dedup import find_embedding_components
from filinglens.llm.pii import PiiDetector
from filinglens.llm.prefix_join import find_jaccard_components
from filinglens.llm.token_shards import write_shards
from filinglens.llm.tokenizing import resolve_tokenizer_path
from filinglens.scratch import new_scratch_path
from filinglens.sources.files import FileSystemPath

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_END_ID = 0
SHARD_END_ID = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_sql_definition(name: str) -> str:
    """Read the DuckDB statement from `<name>.sql` in this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityRules:
    """Return the default quality rules, with bands fitted to `docs` if `data_dir` has a `labels` table."""
    if not FileSystemPath(spark, f"{data_dir}/labels.parquet").exists():
        return QualityRules()
    return fit_bands(docs, read_table(spark, data_dir, "labels"))


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratios, and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return build_quality_report(docs, quality_rules(spark, docs, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as 'kind:start:end', with per-kind counts and a digest of the base spans."""
    docs = read_table(spark, data_dir, "documents")
    detector = PiiDetector(docs)

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            text = F.concat_ws(
                ":",
                span["kind"],
                span["start"].cast("string"),
                span["end"].cast("string"),
            )
            return F.struct(
                F.array_position(F.lit(detector.kinds), span["kind"]),
                span["start"],
                text.alias("text"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["text"], ","
        )

    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detector.find(docs).select(
        "doc_id",
        *(count_base_spans(finder.kind) for finder in detector.finders if finder.base),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), PACKING_END_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def wavelet_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as token shards, then read back each document's position, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = out_dir or new_scratch_path(spark, "token-shards")
    shards = write_shards(
        docs,
        shard_dir,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        SHARD_END_ID,
    )
    return shards.documents().withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using three-word shingles and a Jaccard threshold of 0.9."""
    return find_jaccard_components(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).drop("n_rows")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language, using a text model trained on the documents and their `lang` labels."""
    model = language.train_text_model(read_table(spark, data_dir, "documents"))
    return language.identify_languages(read_table(spark, data_dir, "pages"), model)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component within its label, at a cosine threshold of 0.93."""
    return find_embedding_components(read_table(spark, data_dir, "embeddings"))


def unigram_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    return unigram.encode_documents(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir), verify=True
    )


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, returning the cleaned text and the removed passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = passages.remove_passages(
        docs, passages.find_repeated_passages(docs), report="passages"
    )
    return cleaned.selectExpr(
        "doc_id",
        "text",
        "bigint(size(passages)) AS n_passages",
        "array_sort(array_distinct(passages.source_doc_id)) AS source_doc_ids",
        "passages",
    )
