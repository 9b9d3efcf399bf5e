"""Read and flatten company facts documents: JSON arrays of observations nested by taxonomy, tag and unit."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schemas
from filinglens.functions.parsing import (
    parse_date,
    parse_fiscal_year,
    parse_json_object,
    parse_number,
)
from filinglens.functions.text import document_file_cik
from filinglens.sources.files import read_downloads, read_files, spread

# Maximum string length allowed in each column of the fact store.
MAX_LENGTHS = {
    "taxonomy": 32,
    "tag": 128,
    "unit": 32,
    "fp": 16,
    "form": 16,
    "accn": 32,
    "frame": 32,
}

# Location columns identify an observation within its delivery; content columns hold its reported values.
LOCATION_COLUMNS = ("delivery_id", "cik", "taxonomy", "tag", "unit", "obs_pos")
CONTENT_COLUMNS = (
    "period_start",
    "period_end",
    "fy",
    "fp",
    "form",
    "filed",
    "accn",
    "frame",
    "val",
)
OBSERVATION_COLUMNS = (*LOCATION_COLUMNS, *CONTENT_COLUMNS)


def read_document_files(
    spark: SparkSession, landing_dir: str, as_stream: bool = False
) -> DataFrame:
    """Read a landing directory using the `fact_documents` schema, plus `file_name`.

    The CIK comes from the file name, regardless of the payload. Files that do not match the
    document naming pattern are ignored.
    """
    return (
        read_downloads(spark, landing_dir, as_stream)
        .withColumn("cik", document_file_cik(F.col("file_name")))
        .filter("cik IS NOT NULL")
        .selectExpr(
            "download_id AS delivery_id", "cik", "fetched_at", "payload", "file_name"
        )
    )


def read_listed_documents(manifest: DataFrame, landing_dir: str) -> DataFrame:
    """Read `cik`, `file_name` and `payload` for the files in `manifest`, avoiding a directory listing."""
    files = read_files(
        spread(manifest.select("file_name")), landing_dir
    ).withColumnRenamed("text", "payload")
    return files.withColumn("cik", document_file_cik(F.col("file_name")))


def flatten_documents(documents: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Flatten `payload` into one typed row per observation, passing the other columns through.

    Invalid observations have a rejection `reason` and keep their original fields in `raw`.
    With `keep_empty`, every document produces at least one row: `obs_pos` is null where there is no
    observation, and `is_readable` indicates whether the payload could be parsed as JSON.
    """
    passthrough_columns = [
        column for column in documents.columns if column != "payload"
    ]
    document = parse_json_object(
        F.col("payload"), schemas.DOCUMENT_JSON, _parse_by_level
    )
    df = spread(documents).select(*passthrough_columns, document.alias("document"))
    if keep_empty:
        df = df.selectExpr("*", "document IS NOT NULL AS is_readable")
        passthrough_columns.append("is_readable")
    df = (
        df.selectExpr(
            *passthrough_columns, "explode_outer(document.facts) AS (taxonomy, tags)"
        )
        .selectExpr(
            *passthrough_columns, "taxonomy", "explode_outer(tags) AS (tag, concept)"
        )
        .selectExpr(
            *passthrough_columns,
            "taxonomy",
            "tag",
            "explode_outer(concept.units) AS (unit, observations)",
        )
        .selectExpr(
            *passthrough_columns,
            "taxonomy",
            "tag",
            "unit",
            "posexplode_outer(observations) AS (obs_pos, raw)",
        )
    )
    if not keep_empty:
        df = df.filter("obs_pos IS NOT NULL")
    return (
        df.select(
            "*",
            parse_date(F.col("raw.start")).alias("period_start"),
            parse_date(F.col("raw.end")).alias("period_end"),
            parse_fiscal_year(F.col("raw.fy")).alias("fy"),
            "raw.fp",
            "raw.form",
            parse_date(F.col("raw.filed")).alias("filed"),
            "raw.accn",
            "raw.frame",
            parse_number(F.col("raw.val")).alias("val"),
        )
        .withColumn("reason", _rejection_reason())
        .withColumn("raw", F.expr("IF(reason IS NULL, NULL, raw)"))
    )


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the observations that passed validation. A null `val` is allowed."""
    return observations.filter("reason IS NULL").drop("reason", "raw")


def filter_rejected_observations(observations: DataFrame) -> DataFrame:
    """Return rejected observations with their source location, rejection reason and raw fields."""
    return observations.filter("reason IS NOT NULL").select(
        *LOCATION_COLUMNS, "reason", "raw"
    )


def _parse_by_level(payload: Column) -> Column:
    """Parse a document one nesting level at a time, so a schema mismatch only affects that element."""

    def parse_map(json_col: Column, parse_value: Callable[[Column], Column]) -> Column:
        return F.transform_values(
            F.from_json(json_col, "map<string, string>"),
            lambda _, value: parse_value(value),
        )

    def make_struct_parser(
        field: str, parse_value: Callable[[Column], Column]
    ) -> Callable[[Column], Column]:
        return lambda json_col: F.struct(
            parse_map(
                F.from_json(json_col, f"{field} string")[field], parse_value
            ).alias(field)
        )

    def parse_observations(json_col: Column) -> Column:
        return F.transform(
            F.from_json(json_col, "array<string>"),
            lambda x: F.from_json(x, schemas.OBSERVATION_JSON),
        )

    return make_struct_parser(
        "facts",
        lambda tags: parse_map(tags, make_struct_parser("units", parse_observations)),
    )(payload)


def _rejection_reason() -> Column:
    too_long = " OR ".join(
        f"length({column}) > {limit}" for column, limit in MAX_LENGTHS.items()
    )
    return F.expr(f"""CASE
            WHEN obs_pos IS NULL THEN NULL
            WHEN coalesce(raw.end, '') = '' THEN 'missing_end'
            WHEN period_end IS NULL
                OR (raw.start != '' AND period_start IS NULL)
                OR (raw.filed != '' AND filed IS NULL) THEN 'bad_date'
            WHEN (raw.val IS NOT NULL AND val IS NULL)
                OR (raw.fy IS NOT NULL AND fy IS NULL) THEN 'bad_number'
            WHEN {too_long} THEN 'too_long'
        END""")
