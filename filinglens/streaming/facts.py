"""Streaming jobs that update the fact store, statement lines and restatement alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filinglens.jobs.ingest import validate_documents
from filinglens.operators.facts import (
    FIRST_DELIVERY_ORDER,
    find_new_facts,
    with_fact_ids,
)
from filinglens.operators.keyed import Wanted
from filinglens.operators.restatements import (
    SERIES_KEY,
    filter_dated_versions,
    merge_series_endpoints,
)
from filinglens.operators.statements import BEST_CANDIDATE_ORDER, build_line_candidates
from filinglens.scratch import materialize
from filinglens.sources.documents import filter_valid_observations
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.sizing import split_large_partitions
from filinglens.storage.warehouse import Warehouse
from filinglens.streaming.runner import start


def merge_documents(warehouse: Warehouse, documents: DataFrame) -> Wanted:
    """Merge a batch's new valid facts into the fact store and return the batch's filers.

    Deduplication keeps the earliest fetched delivery. Reads of the store are pruned to the batch's filers.
    """
    filers = Wanted.among(documents)
    if not filers.is_empty:
        observations = filter_valid_observations(
            validate_documents(warehouse, documents)
        )
        new_facts = find_new_facts(observations, filers.prune(warehouse.facts.read()))
        facts_with_ids = materialize(
            with_fact_ids(new_facts, warehouse.highest_fact_id())
        )
        if warehouse.reserve_fact_ids(facts_with_ids):
            warehouse.streamed_facts.merge(facts_with_ids, FIRST_DELIVERY_ORDER)
    return filers


def stream_ingest_facts(
    warehouse: Warehouse, documents: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `streamed_facts` and `quarantine` as documents arrive."""
    return start(
        warehouse,
        "ingest_facts",
        documents,
        lambda batch_df: merge_documents(warehouse, batch_df),
        every,
    )


def stream_statement_lines(
    warehouse: Warehouse,
    facts: DataFrame,
    mapping: LineMapping = DEFAULT_MAPPING,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `statement_lines`. A new fact replaces a line's value only if it ranks higher."""

    def process_batch(candidates: DataFrame) -> None:
        warehouse.statement_lines.merge(
            split_large_partitions(candidates, "cik", "period_end"),
            BEST_CANDIDATE_ORDER,
        )

    return start(
        warehouse,
        "statement_lines",
        build_line_candidates(facts, mapping),
        process_batch,
        every,
    )


def stream_restatement_alerts(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain a row in `restatement_alerts` for each series whose last reported value differs from its first."""

    def process_batch(versions: DataFrame) -> None:
        existing_df = warehouse.series_ends.matching(versions)
        endpoints = materialize(
            merge_series_endpoints(
                existing_df, split_large_partitions(versions, "cik", "period_end")
            )
        )
        alerts = endpoints.filter("first.val != last.val OR was_restated").selectExpr(
            *SERIES_KEY,
            *(
                f"{end}.{field} AS {end}_{field}"
                for end in ("first", "last")
                for field in ("fact_id", "filed", "val")
            ),
        )
        # Write alerts first: a replayed batch needs the previous endpoints to determine which alerts to delete.
        warehouse.restatement_alerts.upsert(
            alerts, remove_if=F.expr("first_val = last_val")
        )
        warehouse.series_ends.upsert(endpoints)

    return start(
        warehouse,
        "restatement_alerts",
        filter_dated_versions(facts),
        process_batch,
        every,
    )
