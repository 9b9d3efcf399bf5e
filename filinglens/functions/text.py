"""String helpers for ticker lists, file names and human-readable output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filinglens.functions.parsing import finite_or_null

TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"

# File systems limit names to 255 bytes, so leave room for a prefix and an extension.
MAX_NAME_PART_LENGTH = 200

# Spreadsheet programs expect quotes to be escaped by doubling, and whitespace in a ticker is significant.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def quoted(column: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + column.replace("`", "``") + "`"


def reverse_sort_key(text: Column) -> Column:
    """Build a key that sorts strings in descending order, nulls last, for struct fields, which cannot use DESC."""
    inverted_hex = F.translate(F.hex(text), "0123456789ABCDEF", "FEDCBA9876543210")
    # G sorts after every hex digit, so a string sorts after all longer strings that it is a prefix of.
    return F.coalesce(F.concat(inverted_hex, F.lit("G")), F.lit("H"))


def parse_ticker_list(text: Column) -> Column:
    """Split a comma-separated list into trimmed, uppercase tickers. Keeps order and duplicates; drops blanks."""
    items = F.split(F.upper(F.coalesce(text, F.lit(""))), ",")
    stripped = F.transform(items, lambda item: F.regexp_replace(item, TRIM_PATTERN, ""))
    return F.array_remove(stripped, "")


def document_file_name(cik: Column) -> Column:
    """Return the SEC file name of a company's facts document."""
    return F.format_string("CIK%010d.json", cik)


def document_file_cik(file_name: Column) -> Column:
    """Extract the CIK from a document file name, or return null if the name does not match the pattern."""
    return F.regexp_extract(file_name, r"\ACIK(-?[0-9]+)\.json\z", 1).try_cast("bigint")


def path_safe(text: Column) -> Column:
    """Percent-encode the text for use in a file name, falling back to its SHA-256 hash if the result is too long."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.when(F.length(encoded) <= MAX_NAME_PART_LENGTH, encoded).otherwise(
        F.sha2(text, 256)
    )


def display_number(number: Column) -> Column:
    """Format in fixed-point notation with one to three decimals, rounding half to even; 'nan' if null or non-finite."""
    fixed_point = F.format_string("%.3f", F.bround(number, 3))
    return F.when(finite_or_null(number).isNull(), "nan").otherwise(
        F.regexp_replace(fixed_point, r"0{1,2}\z", "")
    )


def format_text_file(lines: Column) -> Column:
    """Join an array of lines into text file content with a trailing newline."""
    return F.concat(F.array_join(lines, "\n"), F.lit("\n"))


def format_csv_file(header: list[str], rows: Column) -> Column:
    """Format an array of structs as CSV file content, writing nulls as empty fields."""
    header_line = F.to_csv(F.struct(*map(F.lit, header)), CSV_OPTIONS)
    lines = F.transform(rows, lambda row: F.to_csv(row, CSV_OPTIONS))
    return format_text_file(
        F.concat(F.array(header_line), F.coalesce(lines, F.array()))
    )
