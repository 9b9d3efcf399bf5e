"""Tests for text statistics against a pure-Python reference, and for filtering by compression-ratio bands."""

import base64
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F

from filinglens.llm.compression_quality import (
    QualityRules,
    assess_quality,
    fit_bands,
    build_quality_report,
)
from filinglens.llm.queries import compression_bands, read_table
from tests.build import frame
from tests.compare import collect_sorted
from tests.conftest import get_sample_dir
from tests.llm.corpus import (
    documents,
    generate_text,
    load_sample_texts,
    with_edge_case_texts,
    split_words,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_random_text(n_words: int) -> str:
    rng = random.Random(1)
    return " ".join(
        base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
    )


def test_counts_match_python_reference(spark, small_sample):
    half_repeated = " ".join(
        [generate_text(1, 25), generate_text(2, 50), generate_text(1, 25)]
    )
    edge_cases = [
        "a\n\n \na\na \na\r\n \n",
        "a a a a",
        "A b c a b c",
        generate_text(3, 49),
        generate_text(3, 50),
        half_repeated,
    ]
    texts = with_edge_case_texts(
        load_sample_texts(small_sample),
        *edge_cases,
        half_repeated[:-1],
        generate_text(4, 200_000),
    )
    expected = sorted(
        (doc_id, *reference_counts(text)) for doc_id, text in texts.items()
    )
    assert (
        collect_sorted(
            build_quality_report(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
        )
        == expected
    )


def test_reports_rejection_reason_for_each_quality_issue(spark):
    cases = {
        generate_text(1, 400): None,
        generate_text(1, 20): "too_short",
        "buy it now " * 40: "repeated_words",
        " ".join(f"product-listing-entry-{i}" for i in range(300)): "repetitive",
        generate_random_text(200): "incompressible",
        f"{generate_text(1, 900)} {generate_random_text(300)}": "outlying_chunks",
        f"{generate_text(1, 3000)} {generate_random_text(100)}": None,
    }
    results = collect_sorted(
        build_quality_report(documents(spark, list(cases))), "doc_id", "reason", "kept"
    )
    assert [row[1:] for row in results] == [
        (reason, reason is None) for reason in cases.values()
    ]


def test_compression_ratio_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=((512, 0.0, 1.0), (8192, 0.9, 1.0)), max_outlying_share=1
    )
    assert rules.band(2048)[0] == pytest.approx(0.45)
    texts = [generate_text(1, 60), generate_text(1, 2000)]
    report = collect_sorted(
        build_quality_report(documents(spark, texts), rules),
        "doc_id",
        "kept",
        "ratio",
        "n_chunks",
    )
    ratios = [len(zstandard.compress(text.encode(), 3)) / len(text) for text in texts]
    assert report == [
        (0, True, ratios[0], 0),
        (1, False, ratios[1], -(-len(texts[1]) // 1024)),
    ]


def test_high_quality_sample_documents_are_within_bands(spark, sample):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pandas()
    report = compression_bands(spark, sample).toPandas().merge(labels)
    assert report.query("quality == 1 and not base_failed").kept.all()
    assert (report.kept == (report.in_bands & ~report.base_failed)).all()
    assert not report.query("n_repeat_words > 0.9 * n_words").in_bands.any()


def test_fitted_bands_keep_high_quality_and_reject_most_low_quality_held_out_documents(
    spark,
):
    docs_df, labels_df = (
        read_table(spark, get_sample_dir("sf0.1"), table)
        for table in ("documents", "labels")
    )
    fitted_rules = fit_bands(docs_df, labels_df.filter("doc_id % 2 = 0"))

    def compute_pass_rates(rules: QualityRules) -> dict[int, float]:
        assessed_df = docs_df.join(
            labels_df.filter("doc_id % 2 = 1"), "doc_id"
        ).withColumn("report", assess_quality(docs_df["text"], rules))
        by_label = assessed_df.filter("NOT report.base_failed").groupBy("quality")
        return dict(collect_sorted(by_label.agg(F.expr("avg(int(report.kept))"))))

    fitted_pass_rates = compute_pass_rates(fitted_rules)
    assert (
        fitted_pass_rates[1] > 0.999
        and fitted_pass_rates[0] < compute_pass_rates(QualityRules())[0] - 0.5
    )
    assert (
        fit_bands(docs_df.limit(0), labels_df)
        == fit_bands(docs_df, labels_df.limit(0))
        == QualityRules()
    )


def test_fit_bands_adjusts_only_thresholds_with_distinct_positives_and_a_negative(
    spark,
):
    # Synthetic low-quality text: prose with a run of symbols after every word.
    low_quality_text = " ".join(
        f"{word}#####" for word in generate_text(0, 1000).split()
    )[:4096]

    def fit_rules(
        high_quality_texts: list[str], extra_labels: list[tuple] = ()
    ) -> QualityRules:
        labels = [
            (0, 0),
            (0, None),
            (None, 1),
            *((i + 1, 1) for i in range(len(high_quality_texts))),
            *extra_labels,
        ]
        return fit_bands(
            documents(spark, [low_quality_text, *high_quality_texts]),
            frame(spark, "doc_id bigint, quality int", labels * 2),
        )

    high_quality_texts = [
        None,
        "",
        *(generate_text(seed, 1500)[: 3000 + 60 * seed] for seed in range(1, 41)),
    ]
    rules = fit_rules(high_quality_texts)
    default_rules = QualityRules()
    assert (
        rules.band(4096)[0] > default_rules.band(4096)[0]
        and rules.band(4096)[1] == default_rules.band(4096)[1]
    )
    assert all(
        rules.band(size) == pytest.approx(default_rules.band(size))
        for size in (100, 2048, 8192, 10**6)
    )
    kept_ids = collect_sorted(
        build_quality_report(
            documents(spark, [low_quality_text, *high_quality_texts]), rules
        ).filter("kept"),
        "doc_id",
    )
    assert kept_ids == [(doc_id,) for doc_id in range(3, 43)]
    assert (
        fit_rules([f"{high_quality_texts[20]} copy-{i}" for i in range(200)])
        == default_rules
    )
    assert fit_rules(high_quality_texts, [(0, 1)]) == default_rules


def test_handles_nulls_duplicates_column_name_collisions_and_empty_input(spark):
    schema = "doc_id bigint, text string, report string, kept int"
    rows = [
        (None, None, "x", 1),
        (1, generate_text(1, 60), None, 0),
        (1, generate_text(1, 60), None, 0),
    ]
    assert collect_sorted(
        build_quality_report(frame(spark, schema, rows)), "doc_id", "kept"
    ) == [(None, False), (1, True), (1, True)]
    assert build_quality_report(frame(spark, schema, [])).isEmpty()
