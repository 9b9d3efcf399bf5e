"""PII detection and masking with weak supervision, using only built-in Spark functions.

Finders generate candidate spans, and regex, checksum, gazetteer and context labelers vote on each.
A single pass over the corpus counts candidates by signature (votes and features). From those counts,
expectation-maximisation estimates each labeler's reliability, and a logistic classifier is trained
on the resulting soft labels. Its weights are embedded in a column expression, so detection and
masking need no shuffle and no Python on the executors.

Rows are processed independently, regardless of id. A null text has no spans and stays null.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.parsing import evaluate_once
from filinglens.llm.literals import double_array_literal
from filinglens.llm.pii_labelers import PREFILTERS, FINDERS, LABELER_PRIORS, SpanFinder
from filinglens.llm.pii_model import SpanModel, fit_span_model
from filinglens.llm.spans import locate_matches, mask_spans, find_matches, sweep_spans

# Classifier features besides the votes, as (match field, pattern for 1, pattern for -1). The first hit applies.
FEATURES = (
    ("value", r"(?s)\A.{20}", r"(?s)\A.{0,11}\z"),
    ("value", r"\A\P{L}*+\z", r"\A\D*+\z"),
    ("value", r" ", r"\A\w*+\z"),
    ("before", r"""[=:"'] ?\z""", r"(?:\A|[.!?\n]) ?\z"),
    ("after", r"""\A["']""", r"\A(?:[.!?\n]|\z)"),
)


class PiiDetector:
    """Detects and masks PII, with one model per finder fitted on the `text` column of a corpus.

    Fitting collects at most 3 ** 9 counts per finder to the driver: one for each combination of four
    votes and five features.
    """

    def __init__(self, docs: DataFrame, finders: Sequence[SpanFinder] = FINDERS):
        self.finders = tuple(finders)
        self.kinds = list(dict.fromkeys(finder.kind for finder in finders))
        self._candidates = _candidates(F.col("text").cast("string"), self.finders)
        signature_counts = (
            docs.select(F.inline(self._candidates))
            .groupBy("finder", "signature")
            .count()
            .collect()
        )
        table = np.array(
            sorted(
                [finder, count, *signature]
                for finder, signature, count in signature_counts
            ),
            np.int64,
        )
        table = table.reshape(-1, 2 + len(LABELER_PRIORS) + len(FEATURES))
        rows_by_finder = (
            table[table[:, 0] == finder_index] for finder_index in range(len(finders))
        )
        self.models: list[SpanModel] = [
            fit_span_model(rows[:, 2:], rows[:, 1]) for rows in rows_by_finder
        ]

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and its `spans`, sorted by `start`.

        Each span has `start`, `end`, `kind`, `base` and `probability`. `base` spans are always included.
        Other spans are included if the classifier accepts them and they are not contained in another span.
        """
        return docs.select("doc_id", self._spans().alias("spans"))

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace each detected span in `text` with a placeholder for its kind, such as '[EMAIL]'."""
        return docs.withColumn(
            "text",
            evaluate_once(
                self._spans(), lambda spans: mask_spans(F.col("text"), spans)
            ),
        )

    def _spans(self) -> Column:
        weights = double_array_literal([model.weights for model in self.models])
        kinds = F.lit([finder.kind for finder in self.finders])
        base_flags = F.lit([finder.base for finder in self.finders])

        def classify(candidate: Column) -> Column:
            finder_index = candidate["finder"]
            signature = candidate["signature"]
            terms = F.zip_with(
                weights[finder_index],
                signature,
                lambda value_weights, value: value_weights[value + 1],
            )
            log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            is_base = base_flags[finder_index] & (signature[0] >= 0)
            span = F.struct(
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                kinds[finder_index].alias("kind"),
                is_base.alias("base"),
                (1 / (1 + F.exp(-log_odds))).alias("probability"),
            )
            return F.struct(
                candidate["start"], -candidate["end"], ~is_base, span.alias("span")
            )

        def nullify_if_contained(span: Column, max_end: Column) -> Column:
            return F.when(span["base"] | (span["end"] > max_end), span)

        sorted_spans = F.sort_array(F.transform(self._candidates, classify))["span"]
        accepted_spans = F.filter(
            sorted_spans, lambda span: span["base"] | (span["probability"] > 0.5)
        )
        return evaluate_once(
            accepted_spans,
            lambda spans: F.filter(
                sweep_spans(spans, nullify_if_contained), lambda span: span.isNotNull()
            ),
        )


def _candidates(text: Column, finders: Sequence[SpanFinder]) -> Column:
    """Return the matches of all finders as an array of structs: `finder` (index), `start`, `end` and `signature`."""

    def run_finders(prefilter_flags: Column) -> Column:
        results = []
        for finder in finders:
            passes_prefilter = F.array_contains(
                F.array(*(prefilter_flags[name] for name in finder.clues)), True
            )
            results.append(
                F.when(
                    passes_prefilter & text.rlike(finder.pattern),
                    find_matches(text, finder.pattern),
                )
            )
        return F.array(*results)

    def build_candidates(matches: Column, finder_index: Column) -> Column:
        def build_candidate(match: Column) -> Column:
            votes = F.coalesce(
                *(
                    F.when(finder_index == index, finder.votes(match))
                    for index, finder in enumerate(finders)
                )
            )
            features = [
                F.when(match[field].rlike(positive_pattern), 1)
                .when(match[field].rlike(negative_pattern), -1)
                .otherwise(0)
                for field, positive_pattern, negative_pattern in FEATURES
            ]
            signature = F.concat(votes, F.array(*features)).alias("signature")
            return F.struct(
                finder_index.alias("finder"),
                match["start"].alias("start"),
                match["end"].alias("end"),
                signature,
            )

        return F.when(
            matches.isNotNull(), F.transform(locate_matches(matches), build_candidate)
        ).otherwise(F.array())

    prefilter_flags = F.struct(
        *(predicate(text).alias(name) for name, predicate in PREFILTERS.items())
    )
    return F.flatten(
        F.transform(evaluate_once(prefilter_flags, run_finders), build_candidates)
    )
