"""Edge-case tests for column expressions."""

import hashlib
import math

from pyspark.sql import functions as F

from filinglens.functions import parsing, text
from tests.build import day, frame
from tests.compare import collect_sorted


def check(spark, column_fn, cases: dict, data_type: str = "string"):
    input_df = frame(spark, f"position int, value {data_type}", list(enumerate(cases)))
    results = [
        result
        for _, result in collect_sorted(
            input_df.select("position", column_fn(F.col("value")))
        )
    ]
    assert dict(zip(cases, results)) == cases


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2023",
        "2023-6-30",
        " 2023-06-30",
        "2023-06-30T00:00",
        "2023-06-30\n",
        "0000-01-01",
        "",
        None,
    ]
    check(
        spark,
        parsing.parse_date,
        {"2024-02-29": day("2024-02-29")} | dict.fromkeys(invalid),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"12": 12, " -1.5e3 ": -1500, "+.5": 0.5, "7.": 7}
    invalid = [
        "1,250",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "2.4B",
        "(5)",
        "١٢",
        ".",
        "",
        None,
    ]
    check(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


def test_coalesce_skips_empty_and_zero_values_but_keeps_non_numeric_text(spark):
    skipped = dict.fromkeys([None, "", "0", " -0.00 ", "0e5", ".0"], "9")
    preserved = {value: value for value in ["5", "0.01", "n/a", "nan", " ", "0,0", "."]}
    check(
        spark,
        lambda value: parsing.coalesce_non_empty_non_zero(value, F.lit("9")),
        skipped | preserved,
    )
    check(
        spark,
        lambda value: parsing.coalesce_non_empty_non_zero(F.lit(""), value),
        {"0": "0", "": "", None: None},
    )


def test_parse_json_object_requires_single_complete_object(spark):
    # Intentionally malformed inputs.
    invalid = [
        '{"a": "x"',
        '{"a": "x"}}',
        '{"a": "x"} junk',
        "{}{}",
        '[{"a": "x"}]',
        "{'a': 'x'}",
        "null",
        "3",
        "",
        None,
    ]
    valid = {' {"a": "x"}\n': True, "{}": True, '{"a": [1]}': True}
    cases = valid | dict.fromkeys(invalid, False)
    check(
        spark,
        lambda value: parsing.parse_json_object(value, "struct<a: int>").isNotNull(),
        cases,
    )


def test_parse_ticker_list_preserves_order_and_duplicates(spark):
    cases = {
        " bbb, ,Aaa,bbb": ["BBB", "AAA", "BBB"],
        "\ta b\n,\N{NO-BREAK SPACE}straße\N{IDEOGRAPHIC SPACE}": ["A B", "STRASSE"],
        ",,": [],
        None: [],
    }
    check(spark, text.parse_ticker_list, cases)


def test_document_file_names_are_zero_padded_without_truncation(spark):
    check(
        spark,
        text.document_file_name,
        {42: "CIK0000000042.json", 123456789012: "CIK123456789012.json"},
        "bigint",
    )
    check(
        spark,
        text.document_file_cik,
        {"CIK0000000042.json": 42, "notes.json": None, "CIK42.json.bak": None},
    )


def test_path_safe_escapes_special_characters_and_hashes_long_tickers(spark):
    long_ticker = "É" * 50
    cases = {"AAA.B": "AAA.B", "../A B*": "..%2FA+B%2A", "A+B": "A%2BB"}
    check(
        spark,
        text.path_safe,
        cases | {long_ticker: hashlib.sha256(long_ticker.encode()).hexdigest()},
    )


def test_display_number_formatting(spark):
    cases = {
        465.0: "465.0",
        1e7: "10000000.0",
        1e40: "1" + "0" * 40 + ".0",
        -0.0625: "-0.062",
        0.1875: "0.188",
        100.1: "100.1",
        -0.0004: "0.0",
        math.inf: "nan",
        None: "nan",
    }
    check(spark, text.display_number, cases, "double")
