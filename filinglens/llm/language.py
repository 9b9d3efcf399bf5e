"""Identify the language of web pages by Bayesian fusion of their text, markup and URL.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host)

The text model is naive Bayes over hashed byte n-grams. The other two factors are estimated by
aggregating the text model's predictions over all pages. Host priors use hierarchical smoothing
(host, domain, suffix, corpus), so a host with few pages backs off to the higher levels. Each page is
excluded from its own prior. The text likelihood dominates for long texts; short ones rely more on
the other factors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.parsing import evaluate_once
from filinglens.llm.arrays import pad_texts, slice_by_bytes, to_list_array
from filinglens.llm.literals import double_array_literal
from filinglens.llm.staging import checkpoint_to_parquet
from filinglens.operators.keyed import lookup_join, top_per_key

NGRAM_ORDERS = (2, 3, 4)
BUCKET_BITS = 17
# Limits the size of the broadcast model, which takes half a megabyte per language.
MAX_LANGUAGES = 256
SAMPLE_PER_LANGUAGE = 1000

# Country-code TLDs, keyed by the predominant language of their sites.
COUNTRY_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
# Labels that form a suffix together with a country code, as in 'co.uk'.
SECOND_LEVEL_DOMAINS = "ac co com edu gob gouv gov net org"

_DOMAIN_SUFFIX_PATTERN = (
    rf"(?:(?:{'|'.join(SECOND_LEVEL_DOMAINS.split())})\.[a-z]{{2}}|[^.]++)\z"
)
_HOST_PATTERN = r"\A\s*+(?:(?:[a-z][a-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+([^/?#:\s]*+)"
_DECLARED_LANG_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*?(?:content-language|og:locale))[^<>]*?\scontent\s*+=\s*+["']?([a-z]{2,3})(?![a-z])""",
)
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer|aside)(?=[\s>]).*?(?:</\1\s*+>|\z)|[!/?a-z][^<>]*+>)"
    r"|&#?\w{1,8};"
)
_LOWERCASE_LETTER_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
).lower()
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class TextModel:
    """N-gram `log_likelihoods[language, bucket]`. Bucket 0 collects n-grams between words and has zero weight."""

    languages: list[str]
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class LanguagePriors:
    """Prior hyperparameters. `prior_pages` is the pseudo-count given to each level's prior in the level below."""

    declaration_accuracy: float = 0.9
    country_suffix_share: float = 0.7
    prior_pages: float = 10.0


def train_text_model(
    labelled_df: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE
) -> TextModel:
    """Train on the full `text` of at most `sample_per_language` rows per `lang`, sampled by hash.

    Rows with a null `lang` or `text` are ignored.
    """
    hashed_df = labelled_df.selectExpr(
        "string(lang) AS lang", "string(text) AS text", "xxhash64(doc_id, text) AS draw"
    )
    valid_df = hashed_df.dropna()
    rows_per_lang = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(rows_per_lang) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    if not rows_per_lang:
        return TextModel([], np.zeros((0, 2**BUCKET_BITS), np.float32))
    # Prefilter to the lowest hashes so that only about twice the sample size is shuffled.
    row_count = F.create_map(
        *(F.lit(item) for entry in rows_per_lang.items() for item in entry)
    )[F.col("lang")]
    prefiltered_df = valid_df.filter(
        F.col("draw") / 2.0**64 + 0.5 <= (2 * sample_per_language + 20) / row_count
    )
    sample_df = top_per_key(
        prefiltered_df, ["lang"], ["draw"], sample_per_language, "place"
    ).select("lang", "text")

    def count_ngrams(group: pa.Table) -> pa.Table:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for rows in slice_by_bytes(group["text"], _SLICE_BYTES):
            counts += np.bincount(
                _hash_ngrams(group["text"][rows])[0].ravel(), minlength=len(counts)
            )
        return pa.table({"lang": group["lang"][:1], "counts": [counts.tobytes()]})

    count_rows = sorted(
        sample_df.groupBy("lang")
        .applyInArrow(count_ngrams, "lang string, counts binary")
        .collect()
    )
    counts = np.array(
        [np.frombuffer(row.counts, np.int64)[1:] for row in count_rows]
    ).reshape(-1, 2**BUCKET_BITS - 1)
    # Uniform interpolation gives unseen n-grams the same probability in every language, regardless of training size.
    probs = (
        0.98 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        + 0.02 / counts.shape[1]
    )
    return TextModel(
        [row.lang for row in count_rows],
        np.pad(np.log(probs), [(0, 0), (1, 0)]).astype(np.float32),
    )


def identify_languages(
    pages_df: DataFrame, model: TextModel, priors: LanguagePriors = LanguagePriors()
) -> DataFrame:
    """Predict the language of each row of `page_id`, `url` and `html`.

    Returns `page_id`, `host`, `declared_lang`, `text_lang`, `lang` and `confidence`. `text_lang` is the
    text-only prediction, and is null if the text has no letters. `lang` combines all evidence; null or
    unparseable inputs are ignored, and ties are broken alphabetically. Duplicate rows are counted
    separately. If the model has no languages, the last three columns are null.
    """
    html = F.col("html").cast("string")
    host = F.nullif(
        F.rtrim(
            F.regexp_extract(F.lower(F.col("url").cast("string")), _HOST_PATTERN, 1),
            F.lit("."),
        ),
        F.lit(""),
    )
    declarations = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARED_LANG_PATTERNS
    ]
    declared_lang = F.lower(F.coalesce(*declarations))
    metadata_cols = [
        "page_id",
        host.alias("host"),
        declared_lang.alias("declared_lang"),
    ]
    if not model.languages:
        null_exprs = [
            "string(NULL) AS text_lang",
            "string(NULL) AS lang",
            "double(NULL) AS confidence",
        ]
        return pages_df.select(*metadata_cols, *map(F.expr, null_exprs))

    scores = _score_text(
        pages_df, model, F.regexp_replace(html, _BOILERPLATE_PATTERN, " ")
    )
    scored_df = checkpoint_to_parquet(
        pages_df.select(*metadata_cols, scores.alias("scores")), "page-scores"
    ).withColumns(
        {
            "suffix": F.regexp_substr(
                "host", F.lit(rf"(?<![^.]){_DOMAIN_SUFFIX_PATTERN}")
            ),
            "domain": F.regexp_substr(
                "host", F.lit(rf"(?<![^.])(?:[^.]++\.)?{_DOMAIN_SUFFIX_PATTERN}")
            ),
            "has_text": F.array_min("scores") < 0,
        }
    )
    has_text = F.col("has_text").cast("int")
    evidence_df = scored_df.withColumn(
        "own", F.transform(_softmax(F.col("scores")), lambda prob: prob * has_text)
    )

    languages = F.lit(model.languages)
    declared_index = F.coalesce(
        F.array_position(languages, F.col("declared_lang")), F.lit(0)
    ).cast("int")
    declared_df = evidence_df.withColumn("declared", declared_index)
    corpus_prior, declared_probs = _estimate_corpus_probabilities(
        declared_df, len(model.languages), priors
    )
    with_priors_df = _with_host_priors(
        evidence_df, model.languages, corpus_prior, priors
    )
    metadata_scores = F.zip_with(
        "prior",
        double_array_literal(declared_probs)[declared_index],
        lambda prior, likelihood: F.log(prior * likelihood),
    )
    posterior_df = with_priors_df.withColumn(
        "posterior", _softmax(F.zip_with("scores", metadata_scores, lambda x, y: x + y))
    )

    def get_top_language(column: str) -> Column:
        return F.element_at(
            languages, F.array_position(column, F.array_max(column)).cast("int")
        )

    return posterior_df.select(
        "page_id",
        "host",
        "declared_lang",
        F.when(F.col("has_text"), get_top_language("scores")).alias("text_lang"),
        get_top_language("posterior").alias("lang"),
        F.array_max("posterior").alias("confidence"),
    )


def _estimate_corpus_probabilities(
    evidence_df: DataFrame, n_languages: int, priors: LanguagePriors
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus language distribution and the matrix of P(declared | language).

    Row 0 is for pages without a usable declaration; declared languages start at row 1.
    """
    counts = np.zeros((n_languages + 1, n_languages))
    for declared_index, total in (
        evidence_df.groupBy("declared").agg(_vector_sum("own", n_languages)).collect()
    ):
        counts[declared_index] = total
    prior_confusion = np.where(
        np.eye(n_languages),
        priors.declaration_accuracy,
        (1 - priors.declaration_accuracy) / max(n_languages - 1, 1),
    )
    confusion = counts[1:] + priors.prior_pages * prior_confusion
    language_counts = counts.sum(axis=0) + priors.prior_pages / n_languages
    return language_counts / language_counts.sum(), np.vstack(
        [np.ones(n_languages), confusion / confusion.sum(axis=0)]
    )


def _with_host_priors(
    evidence_df: DataFrame,
    languages: list[str],
    corpus_prior: np.ndarray,
    priors: LanguagePriors,
) -> DataFrame:
    """Add each page's `prior`. Pages are pre-aggregated by host before any shuffle and joined to the totals once."""
    n_languages = len(languages)
    by_host = evidence_df.filter("host IS NOT NULL").groupBy("suffix", "domain", "host")
    host_totals_df = by_host.agg(_vector_sum("own", n_languages).alias("in_host"))
    hosts_df = levels_df = checkpoint_to_parquet(host_totals_df, "host-languages")
    for level in ("domain", "suffix"):
        levels_df = lookup_join(
            levels_df,
            hosts_df.groupBy(level).agg(
                _vector_sum("in_host", n_languages).alias(f"in_{level}")
            ),
            [level],
        )

    country_code = F.substring_index("suffix", ".", -1)
    prior = double_array_literal(corpus_prior)
    for language, one_hot in zip(languages, np.eye(n_languages)):
        if language in COUNTRY_SUFFIXES:
            country_prior = (
                priors.country_suffix_share * one_hot
                + (1 - priors.country_suffix_share) * corpus_prior
            )
            prior = F.when(
                country_code.isin(COUNTRY_SUFFIXES[language].split()),
                double_array_literal(country_prior),
            ).otherwise(prior)
    # Subtract the child level's counts at each level to avoid double-counting pages.
    for level, child_level in (
        ("in_suffix", "in_domain"),
        ("in_domain", "in_host"),
        ("in_host", "own"),
    ):
        sibling_counts = F.zip_with(
            F.coalesce(level, "own"),
            F.coalesce(child_level, "own"),
            lambda total, child_total: total - child_total,
        )
        prior = _normalize_weights(
            F.zip_with(
                sibling_counts,
                prior,
                lambda count, parent_prior: F.abs(count)
                + priors.prior_pages * parent_prior,
            )
        )
    return lookup_join(
        evidence_df, levels_df.drop("suffix", "domain"), ["host"]
    ).withColumn("prior", prior)


def _score_text(pages_df: DataFrame, model: TextModel, text: Column) -> Column:
    """Return the text's log-likelihood per language, scaled down because each byte occurs in several n-grams."""
    broadcast_weights = pages_df.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros((len(texts), len(broadcast_weights.value)))
        for rows in slice_by_bytes(texts, _SLICE_BYTES):
            buckets, offsets = _hash_ngrams(texts[rows])
            for lang_index, weights in enumerate(broadcast_weights.value):
                scores[rows, lang_index] = np.add.reduceat(
                    weights[buckets].sum(axis=0), offsets[:-1], dtype=np.float64
                )
        return to_list_array(
            scores.ravel() / sum(NGRAM_ORDERS),
            np.arange(len(texts) + 1) * len(broadcast_weights.value),
        )

    return F.arrow_udf(score_batch, "array<double>")(text)


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the n-gram starting at each byte (one row per order) and the text offsets."""
    data, offsets = pad_texts(texts, b" ", b"   ")
    four_grams = np.ndarray(
        len(data),
        "<u4",
        data.tobytes().translate(_LOWERCASE_LETTER_TABLE) + b"   ",
        strides=(1,),
    ).copy()
    ngrams = four_grams & np.array(
        [[2 ** (8 * order) - 1] for order in NGRAM_ORDERS], np.uint32
    )
    buckets = np.maximum(
        ngrams * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS), 1
    )
    return (buckets * (four_grams & 0xFFFF != 0x2020)).astype(np.intp), offsets


def _vector_sum(column: str, size: int) -> Column:
    return F.array(*(F.sum(F.col(column)[index]) for index in range(size)))


def _normalize_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return evaluate_once(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return evaluate_once(weights, divide_by_sum)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return evaluate_once(
            F.array_max(values),
            lambda max_value: F.transform(values, lambda x: F.exp(x - max_value)),
        )

    return _normalize_weights(evaluate_once(logits, exponentiate))
