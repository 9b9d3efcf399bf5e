"""Parse market quotes into typed columns from vendor responses with inconsistent keys."""

import logging
import re
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from filinglens import schemas
from filinglens.functions.parsing import coalesce_non_empty_non_zero, parse_number
from filinglens.functions.text import quoted
from filinglens.scratch import materialize

log = logging.getLogger(__name__)

# Candidate keys for each field in the vendor's `fast_info` map, in priority order.
PRICE_KEYS = ("last_price", "lastPrice", "regularMarketPrice", "regular_market_price")
MARKET_CAP_KEYS = ("market_cap", "marketCap")
CURRENCY_KEYS = ("currency", "currencySymbol", "currency_code")

# Source names that disable market data, and the supported file formats.
DISABLED_SOURCES = ("", "none", "null", "off", "disabled")
FILE_SOURCES = ("parquet", "json", "csv")
# Session config that overrides both the quote source and the fallback source for every job.
QUOTE_SOURCE_CONF_KEY = "spark.filinglens.quoteSource"

_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}
# Spark error conditions that indicate a bad source rather than a job or cluster failure.
_SOURCE_ERROR_PATTERN = (
    r"\[(?:PATH_NOT_FOUND|UNABLE_TO_INFER_SCHEMA|FAILED_READ_FILE|MALFORMED_RECORD).*"
)


def resolve_source_name(spark: SparkSession, source: str) -> str:
    """Resolve a source name to one of `FILE_SOURCES` or 'off', applying any session override.

    Case and surrounding whitespace are ignored, and 'on' is an alias for Parquet.
    An unknown name raises `ValueError`, even if it is overridden.
    """
    aliases = (
        dict.fromkeys(DISABLED_SOURCES, "off")
        | {"on": "parquet"}
        | {name: name for name in FILE_SOURCES}
    )
    for name in (source, spark.conf.get(QUOTE_SOURCE_CONF_KEY, "").strip() or source):
        if name.strip().lower() not in aliases:
            raise ValueError(
                f"unknown quote source {name!r}; choose from on, {', '.join(FILE_SOURCES)} or off"
            )
    return aliases[name.strip().lower()]


def read_quotes(
    spark: SparkSession,
    source: str,
    path: str | None = None,
    row_filter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read typed quotes from raw vendor responses ('parquet', 'json') or a manually maintained CSV with a header.

    Market data is optional: a disabled, missing or unreadable source returns no quotes, which leaves
    prices and multiples null. A partially unreadable source is treated the same way, since the remaining
    rows could report stale prices as current, so the source is read eagerly. `row_filter` selects rows
    by `ticker`, `fetched_at` and `quote_id` before numeric fields are parsed.
    """
    source = resolve_source_name(spark, source)
    row_filter = row_filter or (lambda df: df)
    try:
        if source == "parquet" and _has_empty_file(spark, path):
            log.warning("continuing without quotes: %s holds an empty file", path)
        elif source == "csv":
            return materialize(row_filter(_read_quotes_csv(spark, path)))
        elif source != "off":
            snapshots = spark.read.load(
                path, source, schemas.QUOTE_SNAPSHOTS, **_STRICT_READ_OPTIONS
            )
            return materialize(
                parse_quote_snapshots(
                    row_filter(snapshots.withColumn("ticker", F.upper("ticker")))
                )
            )
    except (Py4JJavaError, PySparkException) as error:
        if not (error_match := re.search(_SOURCE_ERROR_PATTERN, str(error))):
            raise
        log.warning("continuing without quotes: %s", error_match[0])
    return schemas.create_empty_df(spark, schemas.QUOTES)


def _has_empty_file(spark: SparkSession, path: str) -> bool:
    """Check for zero-byte Parquet files, which Spark lists but silently skips when reading."""
    files = spark.read.format("binaryFile").load(path)
    n_listed = len(files._jdf.inputFiles())
    return n_listed > 1 and files.filter("length > 0").count() < n_listed


def _read_quotes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a quotes CSV, matching columns by name. Missing columns and unparseable values become null."""
    raw_df = spark.read.load(
        path,
        "csv",
        header=True,
        enforceSchema=False,
        escape='"',
        **_STRICT_READ_OPTIONS,
    )
    raw_columns = {name.strip().lower(): F.col(quoted(name)) for name in raw_df.columns}
    columns = []
    for field in StructType.fromDDL(schemas.QUOTES):
        raw_col = raw_columns.get(field.name, F.lit(None).cast("string"))
        value = (
            parse_number(raw_col)
            if field.dataType == DoubleType()
            else raw_col.try_cast(field.dataType)
        )
        columns.append(value.alias(field.name))
    return raw_df.select(*columns).withColumn("ticker", F.upper("ticker"))


def parse_quote_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each raw vendor response into one typed quote. Supports batch and streaming DataFrames.

    Keys are resolved before parsing, so an invalid value under a higher-priority key yields null
    instead of falling back to the next key. Rows from failed fetches are retained.
    """
    extracted_df = snapshots.withColumns(
        {
            "price": _get_fast_info_value(PRICE_KEYS),
            "market_cap": _get_fast_info_value(MARKET_CAP_KEYS),
            "currency": _get_fast_info_value(CURRENCY_KEYS),
        }
    )
    info = F.col("info")
    market_cap = F.col("market_cap")
    return extracted_df.select(
        "quote_id",
        F.upper("ticker").alias("ticker"),
        "fetched_at",
        parse_number(F.col("price")).alias("price"),
        parse_number(market_cap).alias("market_cap"),
        "currency",
        parse_number(
            coalesce_non_empty_non_zero(info["enterpriseValue"], market_cap)
        ).alias("ev"),
        parse_number(info["totalRevenue"]).alias("ttm_revenue"),
        parse_number(info["ebitda"]).alias("ttm_ebitda"),
    )


def _get_fast_info_value(keys: tuple[str, ...]) -> Column:
    fast_info = F.col("fast_info")
    return coalesce_non_empty_non_zero(*(fast_info[key] for key in keys))
