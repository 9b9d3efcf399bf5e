"""Suggest a statement line for unmapped tags.

Each tag is compared with each line's mapped tags on five features: the head word of its name, its main
words, its qualifiers, the type, sign and magnitude of its values, and how often its filers have
no other tag for that line. Mapped tags are scored leave-one-out, as if they were unmapped. These held-out
comparisons are used to fit the feature weights and the decision threshold, which is the midpoint
between the mean scores of held-out tags for their correct line and for the best incorrect one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.parsing import finite_or_null
from filinglens.models.regression import fit_least_squares
from filinglens.operators.keyed import deduplicate_by_key, lookup_join
from filinglens.operators.statements import map_facts_to_lines
from filinglens.scratch import materialize
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping

# Words after a preposition are qualifiers, and the word before it is the head, e.g. "cost" in "cost of sales".
PREPOSITIONS = ("at", "for", "from", "in", "including", "of", "to", "within")
ROLES = ("head", "main", "qualifier", "value")
FEATURES = (*ROLES, "fills_gap")

# Synthetic (label, *features) examples added to the held-out ones, and the only training data if no line
# has two tags. They encode the prior that a tag must resemble its line in both name and values.
PRIOR_EXAMPLES = (
    (True, 3.0, 3.0, 0.0, 1.5, 0.5),
    (True, 0.0, 2.0, 0.0, 1.5, 1.0),
    (False, 1.5, 0.5, 0.0, 0.0, 0.0),
    (False, 0.0, 0.0, 2.0, 0.5, 0.0),
    (False, 0.0, 0.0, 0.0, 1.5, 0.0),
    (False, 0.0, 0.0, 0.0, 1.5, 0.5),
    (False, 0.0, 0.0, 0.0, 0.0, 0.0),
)
# Variance floor for scores (roughly 0 to 1), since a small held-out sample cannot justify a lower estimate.
MIN_VARIANCE = 0.01

_TAG_KEY = ["taxonomy", "tag"]


def suggest_lines(
    facts: DataFrame, rules: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Return one row per filed tag that is covered by neither the mapping nor the user rules.

    `closest_line` is the highest-scoring line and `probability` is the estimated probability that it
    is correct. `suggested_line` equals `closest_line` if that probability exceeds 0.5, and is otherwise null.
    """
    return (
        _classify_tags(facts, rules, mapping)
        .filter("known_line IS NULL")
        .drop("known_line", "n_siblings")
    )


def evaluate_leave_one_out(
    facts: DataFrame, rules: DataFrame, mapping: LineMapping = DEFAULT_MAPPING
) -> DataFrame:
    """Classify each mapped tag as if it alone were unmapped, and flag correct results with `is_right`.

    A tag with no other tags on its `known_line` (`n_siblings` = 0) is expected to get no suggestion.
    """
    mapped_tags = _classify_tags(facts, rules, mapping).filter("known_line IS NOT NULL")
    return mapped_tags.selectExpr(
        "*", "suggested_line <=> IF(n_siblings > 0, known_line, NULL) AS is_right"
    )


def _classify_tags(
    facts: DataFrame, rules: DataFrame, mapping: LineMapping
) -> DataFrame:
    usage = materialize(_uses(facts))
    tags = materialize(
        _with_known_lines(
            usage.groupBy(*_TAG_KEY).agg(F.sum("n_facts").alias("n_facts")),
            rules,
            mapping,
        )
    )
    labels = tags.select(*_TAG_KEY, "known_line")
    tag_features = materialize(
        _extract_name_features(tags)
        .unionByName(_extract_value_features(usage))
        .join(labels, _TAG_KEY)
    )
    pairs = materialize(
        _with_gap_feature(_compute_line_similarity(tag_features, labels), usage, labels)
    )

    held_out = pairs.filter("known_line IS NOT NULL").selectExpr(
        "xxhash64(taxonomy, tag) AS example",
        "line_name = known_line AS is_own",
        *FEATURES,
    )
    priors = F.array(
        *(
            F.struct(*map(F.lit, (index, *prior)))
            for index, prior in enumerate(PRIOR_EXAMPLES)
        )
    )
    examples = held_out.union(facts.sparkSession.range(1).select(F.inline(priors)))
    score = fit_least_squares(examples, FEATURES, "double(is_own)")
    max_scores = examples.groupBy("example", "is_own").agg(F.max(score).alias("score"))
    moments = max_scores.groupBy("is_own").agg(F.avg("score"), F.var_pop("score"))
    (_, neg_mean, neg_variance), (_, pos_mean, pos_variance) = sorted(moments.collect())
    slope = max(pos_mean - neg_mean, 0) / max(
        (pos_variance + neg_variance) / 2, MIN_VARIANCE
    )

    best_matches = deduplicate_by_key(
        pairs.withColumn("score", score), _TAG_KEY, ["score DESC", "line_name"]
    ).select(
        *_TAG_KEY,
        F.col("line_name").alias("closest_line"),
        (1 / (1 + F.exp(slope * ((pos_mean + neg_mean) / 2 - F.col("score"))))).alias(
            "chance"
        ),
    )
    return tags.join(best_matches, _TAG_KEY, "left").selectExpr(
        *tags.columns,
        "IF(chance > 0.5, closest_line, NULL) AS suggested_line",
        "closest_line",
        "coalesce(chance, 0) AS probability",
    )


def _uses(facts: DataFrame) -> DataFrame:
    """Compute the fact count and mean annualized log magnitude per company, tag, unit, value type and sign."""
    period_days = "coalesce(nullif(abs(datediff(period_end, period_start)), 0), 365)"
    return (
        facts.withColumn("val", finite_or_null(F.col("val")))
        .groupBy(
            "cik",
            *_TAG_KEY,
            "unit",
            F.expr("period_start IS NULL AS is_balance"),
            F.expr("val < 0 AS is_negative"),
        )
        .agg(
            F.count("*").alias("n_facts"),
            F.expr(f"avg(log10(abs(val)) + log10(365 / {period_days})) AS size"),
        )
    )


def _with_known_lines(
    tags: DataFrame, rules: DataFrame, mapping: LineMapping
) -> DataFrame:
    """Add `known_line` and `n_siblings`. The active mapping takes precedence over the most common user rule."""
    mapped_tags = map_facts_to_lines(tags, mapping).select(*_TAG_KEY, "line_name")
    votes = rules.groupBy(*_TAG_KEY, "line_name").agg(
        F.count_distinct("mapping_name").alias("votes")
    )
    candidates = mapped_tags.unionByName(
        votes.join(tags, _TAG_KEY, "left_semi"), allowMissingColumns=True
    )
    known_lines = deduplicate_by_key(
        candidates, _TAG_KEY, ["votes DESC NULLS FIRST", "line_name"]
    ).selectExpr(
        *_TAG_KEY,
        "line_name AS known_line",
        "count(*) OVER (PARTITION BY line_name) - 1 AS n_siblings",
    )
    return tags.join(known_lines, _TAG_KEY, "left")


def _extract_name_features(tags: DataFrame) -> DataFrame:
    """Tokenize camel-case tag names into singular words by `role`. The head word also counts as a main word."""
    words = F.regexp_extract_all("tag", F.lit(r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})"), 0)
    stems = F.transform(
        words, lambda word: F.regexp_replace(F.lower(word), r"(?<=[^s])s\z", "")
    )
    precedes_preposition = f"(word, place) -> NOT arrays_overlap(slice(stems, 1, place + 1), array{PREPOSITIONS})"
    return (
        tags.withColumn("stems", F.array_remove(stems, "and"))
        .selectExpr("*", f"filter(stems, {precedes_preposition}) AS main")
        .selectExpr(
            *_TAG_KEY,
            f"""stack(3,
                'head', slice(main, -1, 1),
                'main', array_distinct(main),
                'qualifier', array_except(stems, main || array{PREPOSITIONS})
            ) AS (role, words)""",
        )
        .selectExpr(
            *_TAG_KEY,
            "role",
            "explode(words) AS clue",
            "1 / size(words) AS weight",
            "1D AS presence",
        )
    )


def _extract_value_features(usage: DataFrame) -> DataFrame:
    """Compute each tag's value distribution by type, sign and magnitude relative to the filer's 90th percentile."""
    with_size = usage.filter("size IS NOT NULL")
    scales = with_size.groupBy("cik", "unit").agg(
        F.percentile_approx("size", 0.9).alias("scale")
    )
    bucket_sql = """concat_ws(' ',
        IF(is_balance, 'balance', 'flow'),
        CASE WHEN unit = 'shares' THEN 'count' WHEN unit LIKE '%/%' THEN 'rate' ELSE 'money' END,
        IF(is_negative, 'negative', 'positive'),
        int(round(2 * (size - scale))))"""
    with_scale = lookup_join(with_size, scales, ["cik", "unit"], "inner")
    counts = with_scale.groupBy(*_TAG_KEY, F.expr(bucket_sql).alias("clue")).agg(
        F.sum("n_facts").alias("n")
    )
    share = "n / sum(n) OVER (PARTITION BY taxonomy, tag)"
    return counts.selectExpr(
        *_TAG_KEY,
        "'value' AS role",
        "clue",
        f"{share} AS weight",
        f"{share} AS presence",
    )


def _compute_line_similarity(tag_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each tag, line and role by the lift of the tag's features among the line's other tags versus all tags."""
    n_tags = labels.agg(F.count("*")).scalar()
    base_rates = tag_features.groupBy("role", "clue").agg(
        (F.sum("presence") / n_tags).alias("overall")
    )
    line_sizes = labels.groupBy("known_line").agg(F.count("*").alias("n_in_line"))
    line_stats = (
        tag_features.filter("known_line IS NOT NULL")
        .groupBy("known_line", "role", "clue")
        .agg(F.sum("presence").alias("in_line"))
        .join(line_sizes, "known_line")
        .join(base_rates, ["role", "clue"])
        .withColumnRenamed("known_line", "line_name")
    )
    return (
        lookup_join(tag_features, line_stats, ["role", "clue"], "inner")
        .selectExpr("*", "int(line_name <=> known_line) AS own")
        .filter("n_in_line > own")
        .selectExpr(
            "*",
            "weight * log1p((in_line - own * presence) / (n_in_line - own) / overall) AS evidence",
        )
        .groupBy(*_TAG_KEY, "known_line", "line_name")
        .agg(
            *(
                F.expr(f"sum(IF(role = '{role}', evidence, 0)) AS {role}")
                for role in ROLES
            )
        )
    )


def _with_gap_feature(
    pairs: DataFrame, usage: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add `fills_gap`: the value similarity times the share of the tag's filers with no other tag for the line."""
    company_tags = materialize(
        lookup_join(usage.select("cik", *_TAG_KEY).distinct(), labels, _TAG_KEY)
    )
    company_lines = (
        company_tags.filter("known_line IS NOT NULL")
        .groupBy("cik", F.col("known_line").alias("line_name"))
        .count()
    )
    coverage = (
        lookup_join(company_tags, company_lines, ["cik"], "inner")
        .groupBy(*_TAG_KEY, "line_name")
        .agg(F.expr("count_if(count > int(line_name <=> known_line)) AS n_covered"))
    )
    return (
        pairs.join(coverage, [*_TAG_KEY, "line_name"], "left")
        .join(company_tags.groupBy(*_TAG_KEY).count(), _TAG_KEY)
        .selectExpr(
            *pairs.columns, "value * (1 - coalesce(n_covered, 0) / count) AS fills_gap"
        )
    )
