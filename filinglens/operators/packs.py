"""Assemble analyst packs as one denormalized row per target and render them as JSON, CSV and text.

A pack's comps come from a single request's peer list and its history has at most one row per
calendar day, so pack size is bounded regardless of table size.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filinglens.functions.parsing import finite_or_null, parse_json_object
from filinglens.functions.text import format_csv_file, display_number, quoted
from filinglens.operators import lbo
from filinglens.operators.comps import METRIC_COLUMNS
from filinglens.operators.dcf import DEFAULT_DCF
from filinglens.operators.kpis import KPI_COLUMNS

# Display labels for the comps columns, and the default assumptions included in every pack.
FIGURE_LABELS = {metric: metric for metric in METRIC_COLUMNS} | {
    "ev_revenue": "EV/Revenue",
    "ev_ebitda": "EV/EBITDA",
}
COMPS_HEADER = ["ticker", *FIGURE_LABELS.values()]
DEFAULT_ASSUMPTIONS = {
    "WACC": DEFAULT_DCF.wacc,
    "Terminal_Growth": DEFAULT_DCF.terminal_growth,
}

PACK_JSON_SCHEMA = (
    "struct<ticker: string, "
    f"kpis: struct<{', '.join(f'{kpi}: double' for kpi in KPI_COLUMNS)}>, "
    f"comps: array<struct<ticker: string, {', '.join(f'`{label}`: double' for label in COMPS_HEADER[1:])}>>>"
)


def assemble_packs(comps: DataFrame) -> DataFrame:
    """Return one row per request with its `target`, `cik`, the target's `kpis` and the ordered `comps`.

    KPIs come from filings only; vendor data is used only to fill missing values in the comps.
    """
    member_struct = F.struct(
        "ticker",
        *(
            finite_or_null(F.col(metric)).alias(label)
            for metric, label in FIGURE_LABELS.items()
        ),
    )
    packs = (
        comps.withColumn("member", member_struct)
        .groupBy("target", "request_id")
        .agg(
            F.expr("min_by(struct(cik, kpis), peer_pos) AS own"),
            F.expr(
                "sort_array(collect_list(struct(peer_pos, member))).member AS comps"
            ),
        )
    )
    kpis = F.struct(
        *(finite_or_null(F.col(f"own.kpis.{kpi}")).alias(kpi) for kpi in KPI_COLUMNS)
    )
    return packs.select("target", "request_id", "own.cik", kpis.alias("kpis"), "comps")


def render_pack_document() -> Column:
    """Serialize a pack as strict JSON, including every field and writing missing numbers as null."""
    return F.to_json(
        F.expr("struct(target AS ticker, kpis, comps)"), {"ignoreNullFields": "false"}
    )


def parse_pack_document(json_text: Column) -> Column:
    """Parse a pack's JSON into a struct, or return null if the text is not a complete document."""
    return parse_json_object(json_text, PACK_JSON_SCHEMA)


def diff_packs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each `target` and ticker in either side's `comps` as added, dropped or kept, with old and new metrics."""

    def explode_comps(documents: DataFrame, side: str) -> DataFrame:
        # Duplicate tickers within a document have identical metrics, so array_distinct removes them.
        return documents.selectExpr(
            "target", f"explode(array_distinct(comps)) AS {side}"
        ).select("*", f"{side}.ticker")

    metric_exprs = [
        f"{side}.`{FIGURE_LABELS[metric]}` AS {side}_{metric}"
        for metric in ("price", "ttm_ebitda", "ev_ebitda")
        for side in ("old", "new")
    ]
    membership = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped' ELSE 'kept' END AS membership"
    joined = explode_comps(before, "old").join(
        explode_comps(after, "new"), ["target", "ticker"], "full"
    )
    return joined.selectExpr("target", "ticker", membership, *metric_exprs)


def render_report_lines() -> Column:
    """Render a pack's report as an array of lines: the title, non-null KPIs and the comps table."""
    kpis = F.expr(
        f"map_entries(map({', '.join(f'{kpi!r}, kpis.{kpi}' for kpi in KPI_COLUMNS)}))"
    )
    non_null_kpis = F.filter(kpis, lambda kpi: kpi["value"].isNotNull())

    def format_table_row(member: Column) -> Column:
        metrics = F.array(*(member[label] for label in FIGURE_LABELS.values()))
        return F.concat_ws(
            " | ", member["ticker"], F.transform(metrics, display_number)
        )

    return F.concat(
        F.expr("array('Analyst Pack: ' || target)"),
        F.transform(
            non_null_kpis,
            lambda kpi: F.concat_ws(": ", kpi["key"], display_number(kpi["value"])),
        ),
        F.lit(["Trading Comps", " | ".join(COMPS_HEADER)]),
        F.transform("comps", format_table_row),
    )


def explode_report_lines(packs: DataFrame) -> DataFrame:
    """Return one row per target and report line."""
    return packs.select(
        "target", F.posexplode(render_report_lines()).alias("line_no", "line_text")
    )


def render_comps_csv() -> Column:
    """Render a pack's comps as CSV."""
    return format_csv_file(COMPS_HEADER, F.col("comps"))


def render_buyout_csv() -> Column:
    """Render the inputs and results of an LBO model row as CSV."""
    sections = {"input": ("ebitda", *lbo.INPUT_COLUMNS), "result": lbo.RESULT_COLUMNS}
    rows = [
        F.expr(
            f"struct('{section}' AS section, '{item}' AS item, double({item}) AS value)"
        )
        for section, items in sections.items()
        for item in items
    ]
    return format_csv_file(["section", "item", "value"], F.array(*rows))


def render_assumptions_csv(
    assumptions: Mapping[str, float] = DEFAULT_ASSUMPTIONS,
) -> Column:
    """Render a pack's assumptions as CSV."""
    return format_csv_file(
        ["ticker", "assumption", "value"], _build_assumption_rows(assumptions)
    )


def summarize_assumptions(
    targets: DataFrame, assumptions: Mapping[str, float] = DEFAULT_ASSUMPTIONS
) -> DataFrame:
    """Return one row per target and assumption."""
    return targets.select(F.inline(_build_assumption_rows(assumptions)))


def _build_assumption_rows(assumptions: Mapping[str, float]) -> Column:
    rows = [
        F.struct("target", F.lit(name), F.lit(float(value)))
        for name, value in assumptions.items()
    ]
    return F.array(*rows).cast(
        "array<struct<target: string, assumption: string, value: double>>"
    )


def collect_history_periods(history: DataFrame, line_names: Sequence[str]) -> DataFrame:
    """Collect statements into a `periods` array per company and period type, oldest first."""
    period = F.struct("period_end", *map(quoted, line_names))
    return history.groupBy("cik", "period_type").agg(
        F.sort_array(F.collect_list(period)).alias("periods")
    )


def render_history_csv(periods: Column, line_names: Sequence[str]) -> Column:
    """Render an array from `collect_history_periods` as CSV: the period end date, then the line items."""
    return format_csv_file(["period_end", *line_names], periods)


def parse_history_csv(csv_files: DataFrame, line_names: Sequence[str]) -> DataFrame:
    """Parse each CSV file's `text` into rows with a zero-based `row_no`."""
    schema = ", ".join(
        ["period_end string", *(f"{quoted(name)} double" for name in line_names)]
    )
    passthrough_columns = csv_files.drop("text").columns
    return (
        csv_files.selectExpr(
            *passthrough_columns, r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .filter("line_no > 0 AND line != ''")
        .select(
            *passthrough_columns,
            F.expr("line_no - 1 AS row_no"),
            F.from_csv("line", F.lit(schema)).alias("cells"),
        )
        .select(*passthrough_columns, "row_no", "cells.*")
    )
