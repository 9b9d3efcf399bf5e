"""Warehouse tables maintained by the batch and streaming jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from filinglens import schemas
from filinglens.operators.comps import METRIC_COLUMNS
from filinglens.operators.facts import NATURAL_KEY
from filinglens.operators.kpis import KPI_COLUMNS
from filinglens.operators.restatements import SERIES_KEY
from filinglens.operators.statements import LINE_KEY
from filinglens.sources.files import FileSystemPath
from filinglens.storage.sizing import split_large_row_groups, configure_task_sizes
from filinglens.storage.tables import AppendOnlyTable, KeyedTable

_STORED_FACTS_SCHEMA = (
    f"{schemas.FACTS}, delivery_id bigint, fetched_at timestamp_ntz, obs_pos int"
)
_KPIS_SCHEMA = ", ".join(f"{kpi} double" for kpi in KPI_COLUMNS)
_COMPS_SCHEMA = "request_id bigint, peer_pos int, ticker string, " + ", ".join(
    f"{metric} double" for metric in METRIC_COLUMNS
)
_SERIES_KEY_SCHEMA = "cik bigint, taxonomy string, tag string, unit string, period_start date, period_end date"
_VERSION_SCHEMA = "struct<filed: date, accn: string, fact_id: bigint, val: double>"


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables under one root directory.

    `facts` and `companies` are seeded from the input tables in `seed_dir`, which are never copied or modified.
    """

    spark: SparkSession
    root: str
    seed_dir: str | None = None

    def all_facts(self) -> DataFrame:
        """Return the union of batch and streamed facts."""
        return self.facts.read().unionByName(self.streamed_facts.read())

    def highest_fact_id(self) -> int:
        """Return the high-water mark for fact IDs. Only the first call on a warehouse has to scan the facts."""
        markers = FileSystemPath(self.spark, f"{self.root}/highest_fact_id").names()
        if markers:
            return max(map(int, markers))
        max_id = self.all_facts().selectExpr("coalesce(max(fact_id), 0)").first()[0]
        FileSystemPath(self.spark, f"{self.root}/highest_fact_id/{max_id}").touch()
        return max_id

    def reserve_fact_ids(self, new_facts: DataFrame) -> bool:
        """Advance `highest_fact_id` to cover facts about to be written, and return whether there are any."""
        max_id_row = (
            new_facts.select("fact_id").orderBy("fact_id", ascending=False).first()
        )
        if max_id_row:
            FileSystemPath(
                self.spark, f"{self.root}/highest_fact_id/{max_id_row.fact_id}"
            ).touch()
        return max_id_row is not None

    @cached_property
    def facts(self) -> AppendOnlyTable:
        """Immutable facts. Appended rows record their source delivery."""
        seed_paths = [f"{self.seed_dir}/facts.parquet"] if self.seed_dir else []
        configure_task_sizes(
            self.spark, *seed_paths, f"{self.root}/facts", self.streamed_facts.path
        )
        return AppendOnlyTable(
            self.spark, f"{self.root}/facts", _STORED_FACTS_SCHEMA, self._seed("facts")
        )

    @cached_property
    def streamed_facts(self) -> KeyedTable:
        """Facts ingested by a stream. A late-arriving delivery that was fetched earlier can still replace them."""
        return self._keyed("streamed_facts", _STORED_FACTS_SCHEMA, NATURAL_KEY)

    @cached_property
    def quarantine(self) -> KeyedTable:
        """Rejected observations per delivery, with the rejection reason and raw fields."""
        location_schema = "delivery_id bigint, cik bigint, taxonomy string, tag string, unit string, obs_pos int"
        return self._keyed(
            "quarantine",
            f"{location_schema}, reason string, raw {schemas.OBSERVATION_JSON}",
            ["delivery_id"],
        )

    @cached_property
    def companies(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/companies",
            schemas.COMPANIES,
            ["cik"],
            self._seed("companies"),
        )

    @cached_property
    def ticker_claims(self) -> KeyedTable:
        """The latest ticker claim per filer, retained so a filer regains its ticker when a later claimant releases it.

        Filers with no row here default to their ticker in `companies`. Written by both batch and streaming syncs.
        """
        schema = f"{schemas.COMPANIES}, fetched_at timestamp_ntz, directory_id bigint, entry_pos int"
        return self._keyed("ticker_claims", schema, ["cik"])

    @cached_property
    def statement_lines(self) -> KeyedTable:
        schema = (
            "cik bigint, period_type string, line_name string, period_end date, val double, tag string, "
            "unit string, period_start date, filed date, accn string, fact_id bigint, tag_rank int, unit_rank bigint"
        )
        return self._keyed("statement_lines", schema, LINE_KEY)

    @cached_property
    def series_ends(self) -> KeyedTable:
        """The first and last reported version of each fact series."""
        return self._keyed(
            "series_ends",
            f"{_SERIES_KEY_SCHEMA}, first {_VERSION_SCHEMA}, last {_VERSION_SCHEMA}",
            SERIES_KEY,
        )

    @cached_property
    def restatement_alerts(self) -> KeyedTable:
        schema = (
            f"first_fact_id bigint, {_SERIES_KEY_SCHEMA}, first_filed date, first_val double, "
            "last_fact_id bigint, last_filed date, last_val double"
        )
        return self._keyed("restatement_alerts", schema, SERIES_KEY)

    @cached_property
    def kpis(self) -> KeyedTable:
        return self._keyed("kpis", f"cik bigint, {_KPIS_SCHEMA}", ["cik"])

    @cached_property
    def latest_quotes(self) -> KeyedTable:
        return self._keyed("latest_quotes", schemas.QUOTES, ["ticker"])

    @cached_property
    def priced_quotes(self) -> KeyedTable:
        """Deduplicated quotes with a price, used to recompute daily aggregates when a quote arrives late."""
        schema = "ticker string, quote_date date, quote_id bigint, fetched_at timestamp_ntz, price double"
        return self._keyed("priced_quotes", schema, ["quote_date", "quote_id"])

    @cached_property
    def daily_prices(self) -> KeyedTable:
        schema = (
            "ticker string, quote_date date, open_price double, high_price double, low_price double, "
            "close_price double, n_quotes bigint, day_move double"
        )
        return self._keyed("daily_prices", schema, ["ticker", "quote_date"])

    @cached_property
    def comps(self) -> KeyedTable:
        """Comps for every request."""
        return self._keyed("comps", _COMPS_SCHEMA, ["request_id", "peer_pos"])

    @cached_property
    def latest_requests(self) -> KeyedTable:
        schema = (
            "request_id bigint, requested_at timestamp_ntz, target string, peers string"
        )
        return self._keyed("latest_requests", schema, ["target"])

    @cached_property
    def target_comps(self) -> KeyedTable:
        """Comps for each target's latest request."""
        return self._keyed(
            "target_comps", f"target string, {_COMPS_SCHEMA}", ["target"]
        )

    @cached_property
    def unknown_targets(self) -> KeyedTable:
        return self._keyed(
            "unknown_targets", "target string, request_id bigint", ["target"]
        )

    @cached_property
    def packs(self) -> KeyedTable:
        """The latest status per target and, for known targets, summary metrics and the last successful output `folder`."""
        schema = (
            "target string, request_id bigint, status string, error string, folder string, cik bigint, "
            f"n_added bigint, n_annual bigint, n_quarterly bigint, {_KPIS_SCHEMA}, n_comps bigint, n_incomplete bigint, "
            "ev double, ev_revenue double, ev_ebitda double, exit_equity double, irr double"
        )
        return self._keyed("packs", schema, ["target"])

    def _keyed(self, name: str, schema: str, key: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key)

    def _seed(self, table: str) -> DataFrame | None:
        path = f"{self.seed_dir}/{table}.parquet"
        if self.seed_dir is None or not FileSystemPath(self.spark, path).exists():
            return None
        df = self.spark.read.schema(schemas.INPUT_TABLES[table]).parquet(path)
        return split_large_row_groups(df, path) if table == "facts" else df
