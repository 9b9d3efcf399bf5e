"""Strict parsers for raw string columns. Invalid input returns null instead of raising an error."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are more lenient than these patterns: they accept '2023' as a date and '1d' as a number.
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
BLANK_OR_ZERO_PATTERN = r"\A(?: *[+-]?(?:0+(?:\.0*)?|\.0+)(?:[eE][+-]?[0-9]+)? *)?\z"
FISCAL_YEAR_PATTERN = r"\A-?[0-9]{1,9}\z"
CIK = r"\A[0-9]{1,18}\z"


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is infinite or NaN."""
    # Infinity times zero is NaN. Unlike a CASE expression, this form lets Spark evaluate the input only once.
    return F.nanvl(number + number * 0, F.lit(None))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return F.when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Allows a sign, exponent and surrounding spaces, but no thousands separators."""
    return finite_or_null(F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")))


def parse_fiscal_year(text: Column) -> Column:
    """Parse a fiscal year as an integer of at most nine digits."""
    return F.when(text.rlike(FISCAL_YEAR_PATTERN), text.try_cast("int"))


def parse_cik(text: Column) -> Column:
    """Parse a CIK (SEC filer ID) of 1 to 18 digits. Leading zeros are allowed."""
    return F.when(text.rlike(CIK), text.try_cast("bigint"))


def parse_json_object(
    text: Column, schema: str, fallback_parser: Callable[[Column], Column] | None = None
) -> Column:
    """Parse the text if it is exactly one complete JSON object; otherwise return null.

    `from_json` alone cannot distinguish a truncated document from an empty one and ignores trailing
    garbage. The text is therefore wrapped as the only element of an array in a two-key envelope. The
    second key is the text's hash, so the input cannot inject keys or close the envelope early.

    An object that does not fully match the schema is reparsed with `fallback_parser` (default: `from_json`).
    """
    sentinel_key = F.xxhash64(text).cast("string")

    def parse_envelope(envelope: Column, body_schema: str) -> Column:
        def extract_body(parsed: Column) -> Column:
            arrays_by_key = parsed["sealed"]
            is_well_formed = parsed["flawed"].isNull() & (
                F.map_keys(arrays_by_key) == F.array(F.lit("body"), sentinel_key)
            )
            return F.when(
                is_well_formed & (F.size(arrays_by_key["body"]) == 1),
                arrays_by_key["body"][0],
            )

        envelope_schema = (
            f"struct<sealed: map<string, array<{body_schema}>>, flawed: string>"
        )
        options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flawed"}
        return evaluate_once(
            F.from_json(envelope, envelope_schema, options), extract_body
        )

    def parse_with_fallback(body: Column) -> Column:
        is_object = body.isNotNull() & text.rlike(r"\A\s*+\{")
        return F.when(
            is_object,
            fallback_parser(body) if fallback_parser else F.from_json(body, schema),
        )

    wrapped_json = F.concat(
        F.lit('{"sealed":{"body":['), text, F.lit('],"'), sentinel_key, F.lit('":[]}}')
    )
    return evaluate_once(
        wrapped_json,
        lambda envelope: F.coalesce(
            parse_envelope(envelope, schema),
            evaluate_once(parse_envelope(envelope, "string"), parse_with_fallback),
        ),
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row no matter where or how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def coalesce_non_empty_non_zero(*columns: Column) -> Column:
    """Return the first string that is not null, empty or numerically zero, falling back to the last column."""
    *preferred, fallback = columns
    return F.coalesce(
        *(F.when(~text.rlike(BLANK_OR_ZERO_PATTERN), text) for text in preferred),
        fallback,
    )
