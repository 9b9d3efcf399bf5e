"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from filinglens.llm.queries import WORD_TOKENIZER_FILE
from filinglens.llm.tokenizing import resolve_tokenizer_path
from tests.build import frame

SYLLABLES = (
    "an ble de er es he in ing la ment nd on or ou re sch st te th tion un ver".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two",
    "no break wide \x1c\x00 control",
    "ÉCOLE École école ΟΔΟΣ İstanbul é ́",
    "日本語の文章です。 🙂🙂 𝔘𝔫𝔦",
    "it's 1,250.5 <|endoftext|>! ▁marker ▁",
    "x" * 5000,
    "again " * 400,
]


def documents(spark: SparkSession, texts: list | dict) -> DataFrame:
    """Build a documents DataFrame, using list indices or dict keys as `doc_id`."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_documents_df(spark, list(rows))


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return frame(spark, "doc_id bigint, text string", rows)


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(generate_words(seed, n_words))


def replace_words(text: str, positions) -> str:
    """Return the text with the words at the given positions altered by a suffix."""
    words = text.split(" ")
    for position in positions:
        words[position] += f"~{position}"
    return " ".join(words)


def split_words(text: str | None, fold_case: bool = False) -> list[str]:
    normalized = (
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        if fold_case
        else text or ""
    )
    return re.findall(r"[^\x20\x09-\x0D]+", normalized)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def with_edge_case_texts(texts: dict[int, str], *extra_texts: str) -> dict[int, str]:
    return texts | {
        -1 - i: text for i, text in enumerate([*EDGE_CASE_TEXTS, *extra_texts])
    }


def reference_token_ids(
    texts: list, end_id: int, name: str = WORD_TOKENIZER_FILE
) -> list[list[int]]:
    """Encode each full text directly with the `tokenizers` library and append `end_id`."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
