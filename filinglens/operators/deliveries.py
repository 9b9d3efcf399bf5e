"""Reports on delivered company documents: data quality, changes between deliveries, and freshness."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import document_file_name
from filinglens.operators.facts import NATURAL_KEY
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.ordered import build_skewed_key_condition, with_previous
from filinglens.scratch import materialize
from filinglens.sources.documents import filter_valid_observations, flatten_documents

_DELIVERY_ORDER = ("fetched_at", "delivery_id")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each company's most recent delivery with a non-null payload."""
    return deduplicate_by_key(
        documents.filter("payload IS NOT NULL"),
        ["cik"],
        ["fetched_at DESC", "delivery_id DESC"],
    )


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return the observation count, tag count and latest period end of each landed file."""
    return (
        flatten_documents(documents, keep_empty=True)
        .groupBy("cik", "file_name", "taxonomy", "tag")
        .agg(F.expr("count(obs_pos) AS n"), F.expr("max(period_end) AS period_end"))
        .groupBy("cik", "file_name")
        .agg(
            F.expr("sum(n) AS n_observations"),
            F.expr("count_if(n > 0) AS n_tags"),
            F.expr("max(period_end) AS last_period_end"),
        )
    )


def delivery_audit(documents: DataFrame) -> DataFrame:
    """Return each delivery's read status and its counts of rejected observations, distinct facts and duplicates."""
    return (
        flatten_documents(documents, keep_empty=True)
        .groupBy("delivery_id", "is_readable", *NATURAL_KEY)
        .agg(F.expr("count(obs_pos) AS n"), F.expr("count(reason) AS n_flawed"))
        .groupBy("delivery_id", "cik", "is_readable")
        .agg(
            F.expr(
                "IF(is_readable, IF(sum(n) > 0, 'read', 'empty'), 'unreadable') AS status"
            ),
            F.expr("sum(n) AS n_observations"),
            F.expr("sum(n_flawed) AS n_rejected"),
            F.expr("count_if(n > n_flawed) AS n_facts"),
        )
        .selectExpr(
            "* EXCEPT (is_readable)",
            "n_observations - n_rejected - n_facts AS n_repeats",
        )
    )


def delivery_changes(documents: DataFrame) -> DataFrame:
    """Count each delivery's new, dropped, revised and unchanged facts relative to the company's previous delivery.

    Deliveries without facts are skipped. A window over each fact's history is the cheapest strategy. Pairwise
    comparison is the fallback when delivery ids are ambiguous, and for companies with so many deliveries that one
    fact's history could skew a partition.
    """
    delivery_metadata = materialize(documents.select("cik", *_DELIVERY_ORDER))
    if _has_ambiguous_ids(delivery_metadata):
        return _count_changes_by_pair(documents)
    is_skewed = build_skewed_key_condition(delivery_metadata, ["cik"])
    if is_skewed is None:
        return _count_changes_by_fact(documents)
    return _count_changes_by_fact(documents.filter(~is_skewed)).unionByName(
        _count_changes_by_pair(documents.filter(is_skewed))
    )


def _has_ambiguous_ids(delivery_metadata: DataFrame) -> bool:
    """Return whether any delivery id is null or is reused across companies or fetch times."""
    id_counts = delivery_metadata.distinct().groupBy("delivery_id").count()
    return not id_counts.filter("delivery_id IS NULL OR count > 1").isEmpty()


def _count_changes_by_fact(documents: DataFrame) -> DataFrame:
    """Compute `delivery_changes` with a single shuffle of the facts; later stages shuffle only counts.

    A delivery shares a fact with the previous delivery if and only if the fact was last seen in that delivery.
    """
    # Repartition up front so that both windows share one shuffle and one sort.
    observations = filter_valid_observations(flatten_documents(documents)).repartition(
        *NATURAL_KEY
    )
    history_window = (
        f"PARTITION BY {', '.join(NATURAL_KEY)} ORDER BY {', '.join(_DELIVERY_ORDER)}"
    )
    counts = materialize(
        deduplicate_by_key(observations, [*NATURAL_KEY, *_DELIVERY_ORDER], ["obs_pos"])
        .selectExpr(
            "*",
            f"lag(delivery_id) OVER ({history_window}) AS last_seen_in",
            f"val <=> lag(val) OVER ({history_window}) AS is_same",
        )
        .groupBy("cik", *_DELIVERY_ORDER, "last_seen_in")
        .agg(F.expr("count(*) AS n"), F.expr("count_if(is_same) AS n_same"))
    )
    deliveries = materialize(
        counts.groupBy("cik", *_DELIVERY_ORDER).agg(F.expr("sum(n) AS n_facts"))
    )
    delivery_pairs = with_previous(
        deliveries, ["cik"], _DELIVERY_ORDER, "delivery_id", "n_facts"
    )
    shared_counts = counts.selectExpr(
        "delivery_id", "last_seen_in AS previous_delivery_id", "n AS n_shared", "n_same"
    )
    return (
        lookup_join(
            delivery_pairs,
            shared_counts.filter("previous_delivery_id IS NOT NULL"),
            ["delivery_id", "previous_delivery_id"],
        )
        .fillna(0, ["n_facts", "previous_n_facts", "n_shared", "n_same"])
        .selectExpr(
            "delivery_id",
            "cik",
            "previous_delivery_id",
            "n_facts - n_shared AS n_new",
            "previous_n_facts - n_shared AS n_dropped",
            "n_shared - n_same AS n_revised",
            "n_same AS n_unchanged",
        )
    )


def _count_changes_by_pair(documents: DataFrame) -> DataFrame:
    """Compute `delivery_changes` by comparing consecutive deliveries, at the cost of three shuffles of the facts."""
    facts = materialize(
        filter_valid_observations(flatten_documents(documents))
        .groupBy("delivery_id", "fetched_at", *NATURAL_KEY)
        .agg(F.min_by("val", "obs_pos").alias("val"))
    )
    deliveries = materialize(
        facts.select("cik", "fetched_at", "delivery_id").distinct()
    )
    # Each delivery appears in two comparisons: as the later side of its own and the earlier side of its successor's.
    comparison_sides = with_previous(
        deliveries, ["cik"], ["fetched_at", "delivery_id"], "delivery_id"
    ).selectExpr(
        "delivery_id AS compared",
        "previous_delivery_id",
        "stack(2, delivery_id, true, previous_delivery_id, false) AS (delivery_id, is_later)",
    )
    return (
        lookup_join(
            facts,
            comparison_sides.filter("delivery_id IS NOT NULL"),
            ["delivery_id"],
            "inner",
        )
        .groupBy("compared", "previous_delivery_id", *NATURAL_KEY)
        .agg(
            F.expr("any(is_later) AS in_later"),
            F.expr("any(NOT is_later) AS in_earlier"),
            F.expr(
                "max(val) FILTER (WHERE is_later) <=> max(val) FILTER (WHERE NOT is_later) AS is_same"
            ),
        )
        .groupBy(F.col("compared").alias("delivery_id"), "cik", "previous_delivery_id")
        .agg(
            F.expr("count_if(NOT in_earlier) AS n_new"),
            F.expr("count_if(NOT in_later) AS n_dropped"),
            F.expr("count_if(in_earlier AND in_later AND NOT is_same) AS n_revised"),
            F.expr("count_if(in_earlier AND in_later AND is_same) AS n_unchanged"),
        )
    )


def build_fetch_manifest(
    companies: DataFrame, documents: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return each company's document file name, delivery count, last fetch time and last filing date."""
    fetch_stats = documents.groupBy("cik").agg(
        F.expr("count(*) AS n"), F.expr("max(fetched_at) AS last_fetched_at")
    )
    last_filing_dates = facts.groupBy("cik").agg(F.expr("max(filed) AS last_filed"))
    return (
        companies.join(fetch_stats, "cik", "left")
        .join(last_filing_dates, "cik", "left")
        .select(
            "cik",
            "ticker",
            document_file_name(F.col("cik")).alias("file_name"),
            F.expr("coalesce(n, 0) AS n_deliveries"),
            "last_fetched_at",
            "last_filed",
        )
    )
