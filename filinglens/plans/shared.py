"""Input loading steps shared across query plans."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from filinglens.operators import comps, kpis, requests
from filinglens.operators.keyed import Wanted
from filinglens.session import run_concurrently
from filinglens.sources.mappings import LineMapping
from filinglens.storage.inputs import Inputs


def load_valid_requests(inputs: Inputs) -> DataFrame:
    """Load all pack requests with a known target."""
    return requests.filter_known_targets(
        requests.with_targets(inputs.pack_requests), inputs.companies
    )


def current_requests(inputs: Inputs) -> DataFrame:
    """Return the latest pack request for each known target."""
    latest = requests.latest_requests(requests.with_targets(inputs.pack_requests))
    return requests.filter_known_targets(latest, inputs.companies)


def load_comps(
    selected_requests: DataFrame, inputs: Inputs, mapping: LineMapping
) -> DataFrame:
    """Load the current comps for the given requests."""
    return load_member_figures(
        lambda: requests.resolve_members(selected_requests, inputs.companies),
        inputs,
        mapping,
    )


def load_member_figures(
    load_members: Callable[[], DataFrame], inputs: Inputs, mapping: LineMapping
) -> DataFrame:
    """Load current metrics for the materialized rows returned by `load_members`, reading quotes concurrently."""

    def load_members_and_kpis() -> tuple[DataFrame, DataFrame]:
        members = load_members()
        return members, load_member_kpis(members, inputs, mapping)

    (members, member_kpis), quotes = run_concurrently(
        inputs.spark, load_members_and_kpis, inputs.current_quotes
    )
    return comps.compute_member_metrics(members, member_kpis, quotes)


def load_member_kpis(
    members: DataFrame, inputs: Inputs, mapping: LineMapping
) -> DataFrame:
    """Load current KPIs for the companies in the materialized `members`. Other companies may be included."""
    return kpis.company_kpis(
        kpis.build_kpi_lines(load_member_facts(members, inputs), mapping)
    )


def load_member_facts(members: DataFrame, inputs: Inputs) -> DataFrame:
    """Load facts for the companies in the materialized `members`. Other companies may be included."""
    return Wanted(members.select("cik").distinct()).prune(inputs.facts)


def load_listed_figures(inputs: Inputs, mapping: LineMapping) -> DataFrame:
    """Load current metrics for every listed company."""
    company_kpis = kpis.company_kpis(kpis.build_kpi_lines(inputs.facts, mapping))
    return comps.company_figures(
        inputs.companies, company_kpis, inputs.current_quotes()
    )
