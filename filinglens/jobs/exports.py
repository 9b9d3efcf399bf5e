"""Export individual results as CSV, JSON and text files for analysts and downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import (
    CSV_OPTIONS,
    document_file_name,
    path_safe,
    format_text_file,
)
from filinglens.operators import packs as render
from filinglens.operators.comps import COMPS_COLUMNS
from filinglens.operators.deliveries import get_latest_documents
from filinglens.scratch import materialize
from filinglens.sources.files import write_files

SHEET_NAMES = {"FY": "history_annual", "Q": "history_quarterly"}


def export_comps(comps_df: DataFrame, output_dir: str) -> DataFrame:
    """Write comps as CSV with a header and empty fields for nulls, grouped by request and sorted by peer position."""
    sorted_df = (
        comps_df.select(*COMPS_COLUMNS)
        .repartition("request_id")
        .sortWithinPartitions("request_id", "peer_pos")
    )
    output_df = materialize(sorted_df)
    output_df.write.options(**CSV_OPTIONS).csv(output_dir, header=True)
    return output_df


def export_history(
    history_df: DataFrame,
    targets_df: DataFrame,
    line_names: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Write each target's annual and quarterly history CSVs, where data exists, and return the file listing."""
    sheets_df = render.collect_history_periods(history_df, line_names).join(
        targets_df, "cik"
    )
    sheet_name = F.when(F.col("period_type") == "FY", SHEET_NAMES["FY"]).otherwise(
        SHEET_NAMES["Q"]
    )
    files_df = sheets_df.select(
        "target",
        "period_type",
        F.concat(sheet_name, F.lit("/"), build_pack_name(".csv")).alias("file_name"),
        render.render_history_csv(F.col("periods"), line_names).alias("text"),
    )
    return write_files(files_df, output_dir)


def export_pack_documents(packs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON document per pack and return the file listing."""
    files_df = packs_df.select(
        "target",
        build_pack_name(".json").alias("file_name"),
        render.render_pack_document().alias("text"),
    )
    return write_files(files_df, output_dir)


def export_reports(packs_df: DataFrame, output_dir: str) -> DataFrame:
    """Write one text report per pack and return the file listing."""
    text = format_text_file(render.render_report_lines())
    return write_files(
        packs_df.select(
            "target", build_pack_name(".txt").alias("file_name"), text.alias("text")
        ),
        output_dir,
    )


def export_raw_documents(documents_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each company's latest payload unchanged, using its SEC file name."""
    file_name = document_file_name(F.col("cik")).alias("file_name")
    return write_files(
        get_latest_documents(documents_df).select(
            "cik", file_name, F.col("payload").alias("text")
        ),
        output_dir,
    )


def build_pack_name(suffix: str = "") -> Column:
    """Build the file or directory name for a row's `target`.

    The prefix prevents tickers that start with '.' or '_' from producing hidden files.
    """
    return F.concat(F.lit("pack-"), path_safe(F.col("target")), F.lit(suffix))
