"""Build, publish and verify analyst packs.

Pack directories are content-addressed: each is named after its target and a hash of its content. A restart
therefore completes the directories left by an interrupted run, and a rerun writes only changed or corrupted
packs. Packs are published atomically in a single commit to the warehouse's `packs` table, which points each
target to its current directory and so supersedes its previous pack.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filinglens.functions.text import format_text_file
from filinglens.jobs.exports import SHEET_NAMES, build_pack_name
from filinglens.jobs.ingest import ingest_documents
from filinglens.jobs.sync import sync_tickers
from filinglens.operators import lbo
from filinglens.operators import packs as render
from filinglens.operators.comps import (
    find_incomplete_comps,
    latest_quotes,
    compute_member_metrics,
)
from filinglens.operators.keyed import Wanted, deduplicate_by_key, lookup_join
from filinglens.operators.kpis import KPI_LINES, company_kpis
from filinglens.operators.requests import latest_requests, resolve_members, with_targets
from filinglens.operators.statements import (
    BEST_CANDIDATE_ORDER,
    LINE_KEY,
    build_line_candidates,
    pivot_lines,
)
from filinglens.scratch import materialize, new_scratch_path, materialize_to_parquet
from filinglens.sources.files import read_files, spread, write_folders
from filinglens.sources.mappings import DEFAULT_MAPPING, LineMapping
from filinglens.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

DOCUMENT_FILE = "data.json"


@dataclass(frozen=True)
class PackSettings:
    """User-configurable settings for building a pack."""

    mapping: LineMapping = field(default_factory=lambda: DEFAULT_MAPPING)
    buyout: lbo.BuyoutInputs = lbo.DEFAULT_BUYOUT
    assumptions: Mapping[str, float] = field(
        default_factory=lambda: render.DEFAULT_ASSUMPTIONS
    )
    vendor_fallback: bool = True


DEFAULT_SETTINGS = PackSettings()


@dataclass(frozen=True)
class VerificationResult:
    """The targets without a readable document, and the comps rows that lack revenue or EBITDA."""

    missing: DataFrame
    incomplete: DataFrame
    n_missing: int
    n_incomplete: int

    @property
    def passed(self) -> bool:
        return self.n_missing == 0 and self.n_incomplete == 0


def build_packs(
    warehouse: Warehouse,
    requests_df: DataFrame,
    documents_df: DataFrame,
    quotes_df: DataFrame,
    settings: PackSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh each target's facts and publish a pack for its latest request. Peer facts are not refreshed.

    Returns the targets' rows from the `packs` table. `status` is 'built', 'unknown_ticker', or 'failed'
    if the target's files could not be written, in which case `folder` still points to its last successful
    build. A failure for one target does not affect the others.
    """
    members_df, target_filter = _resolve_members_and_targets(
        requests_df, warehouse.companies.read()
    )
    added_counts_df = (
        ingest_documents(warehouse, documents_df, target_filter)
        .added.groupBy("cik")
        .count()
    )
    outcomes_df = _write_packs(
        warehouse, members_df, target_filter, warehouse.all_facts(), quotes_df, settings
    )
    n_added = F.when(F.col("cik").isNotNull(), F.zeroifnull("count"))
    return _report_outcomes(
        warehouse.packs.upsert(
            lookup_join(outcomes_df, added_counts_df, ["cik"]).withColumn(
                "n_added", n_added
            )
        )
    )


def batch_packs(
    warehouse: Warehouse,
    pages_df: DataFrame,
    requests_df: DataFrame,
    documents_df: DataFrame,
    quotes_df: DataFrame,
    settings: PackSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the unattended batch job: sync tickers once, then run `build_packs` against the updated company table."""
    sync_tickers(warehouse, pages_df)
    return build_packs(warehouse, requests_df, documents_df, quotes_df, settings)


def republish_packs(
    destination: Warehouse,
    requests_df: DataFrame,
    companies_df: DataFrame,
    facts_df: DataFrame,
    quotes_df: DataFrame,
    settings: PackSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the scheduled full refresh: replace all of the destination's packs with those built from these inputs.

    Nothing is ingested. Returns the `render.diff_packs` comparison of the published documents before and after.
    """
    before_df = (
        read_documents(list_published_documents(destination), destination.root)
        if destination.packs.exists()
        else None
    )
    outcomes_df = _write_packs(
        destination,
        *_resolve_members_and_targets(requests_df, companies_df),
        facts_df,
        quotes_df,
        settings,
    )
    _report_outcomes(
        destination.packs.replace(
            outcomes_df.withColumn("n_added", F.lit(None).cast("bigint"))
        )
    )
    after_df = read_documents(list_published_documents(destination), destination.root)
    return render.diff_packs(
        after_df.limit(0) if before_df is None else before_df, after_df
    )


def _resolve_members_and_targets(
    requests_df: DataFrame, companies_df: DataFrame
) -> tuple[DataFrame, Wanted]:
    members_df = resolve_members(
        latest_requests(with_targets(requests_df)), companies_df
    )
    return members_df, Wanted(members_df.filter("peer_pos = 0"))


def _write_packs(
    warehouse: Warehouse,
    members_df: DataFrame,
    target_filter: Wanted,
    facts_df: DataFrame,
    quotes_df: DataFrame,
    settings: PackSettings,
) -> DataFrame:
    """Return the `packs` table rows, without `n_added`. Pack files are written lazily, when the rows are evaluated."""
    staging_path = new_scratch_path(warehouse.spark, "pack_contents")
    contents_df = materialize_to_parquet(
        _build_pack_contents(members_df, target_filter, facts_df, quotes_df, settings),
        staging_path,
    )
    written_df = write_folders(
        _build_bundles(spread(contents_df), settings), warehouse.root
    )
    last_good_df = warehouse.packs.read().selectExpr("target", "folder AS last_good")
    resolved_df = written_df.join(last_good_df, "target", "left").selectExpr(
        "* EXCEPT (folder, last_good)",
        "coalesce(folder, last_good) AS folder",
        "IF(error IS NULL, 'built', 'failed') AS status",
    )
    unresolved_df = members_df.filter("peer_pos = 0 AND cik IS NULL").select(
        "target", "request_id"
    )
    return resolved_df.unionByName(
        unresolved_df.withColumn("status", F.lit("unknown_ticker")),
        allowMissingColumns=True,
    )


def _build_pack_contents(
    members_df: DataFrame,
    target_filter: Wanted,
    facts_df: DataFrame,
    quotes_df: DataFrame,
    settings: PackSettings,
) -> DataFrame:
    """Build one row per resolved target with its KPIs, comps, LBO model and statement history.

    For peers that are not also targets, only the statement lines needed for KPIs are computed.
    """
    candidates_df = build_line_candidates(
        Wanted(members_df.select("cik").distinct()).prune(facts_df), settings.mapping
    )
    is_kpi_input = (F.col("period_type") == "Q") & F.col("line_name").isin(*KPI_LINES)
    deduplicated_df = deduplicate_by_key(
        target_filter.prune(candidates_df, keep=is_kpi_input),
        LINE_KEY,
        BEST_CANDIDATE_ORDER,
    )
    lines_df = materialize(deduplicated_df.select(*LINE_KEY, "val"))

    kpis_df = company_kpis(lines_df.filter(is_kpi_input))
    comps_df = compute_member_metrics(
        members_df, kpis_df, latest_quotes(quotes_df), settings.vendor_fallback
    )
    packs_df = render.assemble_packs(comps_df).filter("cik IS NOT NULL")
    lbo_inputs_df = lbo.with_lbo_inputs(
        packs_df.selectExpr("*", "comps[0].ttm_ebitda AS ebitda"), settings.buyout
    )
    line_names = settings.mapping.line_names
    history_df = (
        render.collect_history_periods(
            pivot_lines(target_filter.prune(lines_df), line_names), line_names
        )
        .groupBy("cik")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(period_type, periods))) AS history"
            )
        )
    )
    return lbo.lbo_model(lbo_inputs_df).join(history_df, "cik", "left")


def _build_bundles(contents_df: DataFrame, settings: PackSettings) -> DataFrame:
    """Return each pack's summary metrics, rendered `files` and content-addressed `folder`."""
    file_contents = {
        f"{name}.csv": render.render_history_csv(
            F.col("history")[period_type], settings.mapping.line_names
        )
        for period_type, name in SHEET_NAMES.items()
    } | {
        "comps.csv": render.render_comps_csv(),
        "buyout.csv": render.render_buyout_csv(),
        "assumptions.csv": render.render_assumptions_csv(settings.assumptions),
        "report.txt": format_text_file(render.render_report_lines()),
        DOCUMENT_FILE: render.render_pack_document(),
    }
    summary_exprs = [
        "bigint(coalesce(array_size(history['FY']), 0)) AS n_annual",
        "bigint(coalesce(array_size(history['Q']), 0)) AS n_quarterly",
        "bigint(size(comps)) AS n_comps",
        "bigint(size(filter(comps, row -> row.ttm_revenue IS NULL OR row.ttm_ebitda IS NULL))) AS n_incomplete",
        *(
            f"comps[0].`{render.FIGURE_LABELS[name]}` AS {name}"
            for name in ("ev", "ev_revenue", "ev_ebitda")
        ),
    ]
    files = F.map_from_arrays(
        F.lit(list(file_contents)), F.array(*file_contents.values())
    ).alias("files")
    content_hash = F.substring(F.sha2(F.to_json("files"), 256), 1, 16)
    bundles_df = contents_df.select(
        "target",
        "request_id",
        "cik",
        "kpis.*",
        "exit_equity",
        "irr",
        *map(F.expr, summary_exprs),
        files,
    )
    return bundles_df.withColumn(
        "folder", F.concat_ws("/", F.lit("pack_files"), build_pack_name(), content_hash)
    )


def _report_outcomes(outcomes_df: DataFrame) -> DataFrame:
    for status, n_targets in outcomes_df.groupBy("status").count().collect():
        log.log(
            logging.INFO if status == "built" else logging.WARNING,
            "%s: %d targets",
            status,
            n_targets,
        )
    return outcomes_df


def list_published_documents(warehouse: Warehouse) -> DataFrame:
    """List each resolved target with its document's `file_name` relative to the warehouse root, or null if none."""
    resolved_df = warehouse.packs.read().filter("status != 'unknown_ticker'")
    return resolved_df.selectExpr(
        "target", f"folder || '/{DOCUMENT_FILE}' AS file_name"
    )


def read_documents(manifest_df: DataFrame, base_dir: str) -> DataFrame:
    """Read `comps` from the document at each `target`'s `file_name`.

    `comps` is null if the document is missing, is malformed or belongs to a different ticker.
    """
    document = render.parse_pack_document(F.col("text")).alias("document")
    parsed_df = materialize(
        read_files(manifest_df, base_dir).select("target", document)
    )
    return parsed_df.selectExpr(
        "target", "IF(document.ticker = target, document.comps, NULL) AS comps"
    )


def verify_packs(manifest_df: DataFrame, base_dir: str) -> VerificationResult:
    """Check that each `target` has a readable document at `file_name` whose comps all have revenue and EBITDA."""
    documents_df = read_documents(manifest_df, base_dir)
    missing_df = documents_df.filter("comps IS NULL").select("target")
    members_df = documents_df.selectExpr(
        "target", "posexplode(comps) AS (peer_pos, member)"
    ).select("*", "member.*")
    incomplete_df = find_incomplete_comps(members_df).select(
        "target", "peer_pos", "ticker", "missing_revenue", "missing_ebitda"
    )
    result = VerificationResult(
        missing_df, incomplete_df, missing_df.count(), incomplete_df.count()
    )
    log.log(
        logging.INFO if result.passed else logging.WARNING,
        "pack check %s: %d documents missing, %d comps rows without revenue or EBITDA",
        "passed" if result.passed else "failed",
        result.n_missing,
        result.n_incomplete,
    )
    return result
