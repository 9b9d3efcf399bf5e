"""Aggregate analyst reviews of tag-to-line assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import TRIM_PATTERN
from filinglens.operators.statements import lookup_mapped_lines
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# Verdict for a tag that does not belong to any statement line.
NO_LINE = "none"


def compute_review_consensus(
    reviews: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return `n_votes` and the strict-majority `consensus` per reviewed tag (null if there is no majority).

    A verdict counts as a vote if it matches a mapped line name or `NO_LINE`, ignoring case and
    surrounding whitespace. `contradicts_mapping` flags tags that should be added, removed or remapped.
    """
    verdict = F.lower(F.regexp_replace("verdict", TRIM_PATTERN, ""))
    vote = F.coalesce(
        *(
            F.when(verdict == name.lower(), name)
            for name in (*mapping.line_names, NO_LINE)
        )
    )
    mapped_lines = F.coalesce(
        lookup_mapped_lines(mapping)["line_name"], F.lit([NO_LINE])
    )
    return (
        reviews.withColumn("vote", vote)
        .groupBy("taxonomy", "tag", "vote")
        .agg(F.count("vote").alias("n"))
        .groupBy("taxonomy", "tag")
        .agg(
            F.expr("sum(n) AS n_votes"),
            F.expr("IF(2 * max(n) > sum(n), max_by(vote, n), NULL) AS consensus"),
        )
        .withColumn(
            "contradicts_mapping",
            F.array_contains(mapped_lines, F.col("consensus")).eqNullSafe(False),
        )
    )
