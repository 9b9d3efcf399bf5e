"""Batch and streaming readers for the input tables in a data folder."""

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schemas
from filinglens.operators.comps import latest_quotes, with_fundamentals_from
from filinglens.scratch import new_scratch_path
from filinglens.sources.files import FileSystemPath
from filinglens.sources.quotes import read_quotes, resolve_source_name
from filinglens.storage.sizing import split_large_row_groups, configure_task_sizes
from filinglens.storage.warehouse import Warehouse

# Highly compressed tables that are much larger in task memory than on disk.
_DENSE_TABLES = ("facts", "fact_documents")


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that stores each table in `schemas.INPUT_TABLES` as a `<name>.parquet` file or directory.

    If a warehouse exists at `own_warehouse`, `facts` and `companies` are read from it instead.
    Quotes are read from `quote_snapshots.<source>`. Fallback revenue and EBITDA for comps are read
    from `fallback_source`, which defaults to `quote_source`.
    """

    spark: SparkSession
    folder: str
    quote_source: str = "on"
    fallback_source: str | None = None

    @property
    def own_warehouse(self) -> str:
        return f"{self.folder}/warehouse"

    def warehouse(self, root: str | None = None) -> Warehouse:
        """Return a warehouse seeded from this folder, located at `root` or at a new shared scratch path."""
        return Warehouse(
            self.spark, root or new_scratch_path(self.spark, "warehouse"), self.folder
        )

    def read(self, table: str) -> DataFrame:
        self._size_tasks(table)
        df = self.spark.read.schema(schemas.INPUT_TABLES[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )
        return self._in_slices(df, table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and future files as a stream. Quotes require a Parquet or JSON source."""
        file_format = (
            resolve_source_name(self.spark, self.quote_source)
            if table == "quote_snapshots"
            else "parquet"
        )
        if file_format not in ("parquet", "json"):
            raise ValueError(
                f"a stream of quotes needs the source parquet or json, not {file_format}"
            )
        if table == "quote_snapshots" and self._has_own_fallback():
            raise ValueError(
                "a stream of quotes cannot have a separate fallback source"
            )
        self._size_tasks(table)
        reader = self.spark.readStream.schema(schemas.INPUT_TABLES[table]).option(
            "mode", "FAILFAST"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that a single file also matches; a plain path would have to be a directory.
        return reader.load(f"{self.folder}/{{{table}}}.{file_format}", file_format)

    def quotes_from(
        self, source: str, row_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read typed quotes from the given source. See `read_quotes`."""
        return read_quotes(
            self.spark,
            source,
            f"{self.folder}/quote_snapshots.{resolve_source_name(self.spark, source)}",
            row_filter,
        )

    def current_quotes(self, before: datetime.date | None = None) -> DataFrame:
        """Return the latest quote per ticker, optionally before a date, with the fallback source's revenue and EBITDA."""

        def select_latest(quotes: DataFrame) -> DataFrame:
            return latest_quotes(
                quotes.filter(F.to_date("fetched_at") < before) if before else quotes
            )

        quotes = self.quotes_from(self.quote_source, select_latest)
        if self._has_own_fallback():
            return latest_quotes(
                with_fundamentals_from(
                    quotes, self.quotes_from(self.fallback_source, select_latest)
                )
            )
        return quotes

    @cached_property
    def facts(self) -> DataFrame:
        return self._maintained.all_facts() if self._maintained else self.read("facts")

    @cached_property
    def companies(self) -> DataFrame:
        return (
            self._maintained.companies.read()
            if self._maintained
            else self.read("companies")
        )

    @cached_property
    def documents(self) -> DataFrame:
        return self.read("fact_documents")

    @cached_property
    def directories(self) -> DataFrame:
        return self.read("ticker_directories")

    @cached_property
    def quotes(self) -> DataFrame:
        """All typed quotes from the quote source, one per input row."""
        return self.quotes_from(self.quote_source)

    @cached_property
    def pack_requests(self) -> DataFrame:
        return self.read("pack_requests")

    @cached_property
    def ingest_requests(self) -> DataFrame:
        return self.read("ingest_requests")

    @cached_property
    def mapping_files(self) -> DataFrame:
        return self.read("mapping_files")

    @cached_property
    def scenarios(self) -> DataFrame:
        return self.read("lbo_scenarios")

    @cached_property
    def _maintained(self) -> Warehouse | None:
        return (
            self.warehouse(self.own_warehouse)
            if FileSystemPath(self.spark, self.own_warehouse).exists()
            else None
        )

    def _size_tasks(self, table: str) -> None:
        if table in _DENSE_TABLES:
            configure_task_sizes(self.spark, f"{self.folder}/{table}.parquet")

    def _in_slices(self, df: DataFrame, table: str) -> DataFrame:
        return (
            split_large_row_groups(df, f"{self.folder}/{table}.parquet")
            if table in _DENSE_TABLES
            else df
        )

    def _has_own_fallback(self) -> bool:
        fallback = (
            self.quote_source if self.fallback_source is None else self.fallback_source
        )
        return resolve_source_name(self.spark, fallback) != resolve_source_name(
            self.spark, self.quote_source
        )
