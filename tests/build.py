"""Helpers for building small input tables. All companies, tickers and values in the tests are synthetic."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from filinglens.schemas import INPUT_TABLES


def day(text: str | None) -> datetime.date | None:
    return text and datetime.date.fromisoformat(text)


def parse_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def arrow(schema: str, records: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def frame(spark: SparkSession, schema: str, records: list) -> DataFrame:
    return spark.createDataFrame(arrow(schema, records))


def write_inputs(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder` and return its path. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(arrow(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def make_fact(
    end: str,
    val: float | None,
    *,
    start: str | None = None,
    filed: str | None = "2024-05-01",
    **overrides,
) -> dict:
    defaults = {
        "cik": 1,
        "taxonomy": "us-gaap",
        "tag": "Revenues",
        "unit": "USD",
        "form": "10-Q",
        "accn": "a1",
    }
    return (
        defaults
        | {
            "period_start": day(start),
            "period_end": day(end),
            "filed": day(filed),
            "val": val,
        }
        | overrides
    )


def assign_fact_ids(facts: list[dict]) -> list[dict]:
    return [{"fact_id": fact_id} | fact for fact_id, fact in enumerate(facts, start=1)]


def make_observation(**overrides) -> dict:
    return {
        "end": "2024-03-31",
        "val": 100,
        "accn": "a1",
        "form": "10-Q",
        "filed": "2024-05-01",
    } | overrides


def document(*observations: dict, tag: str = "Revenues") -> str:
    return json.dumps(
        {"facts": {"us-gaap": {tag: {"units": {"USD": list(observations)}}}}}
    )


def make_directory_json(*entries: tuple) -> str:
    records = [dict(zip(("cik_str", "ticker", "title"), entry)) for entry in entries]
    return json.dumps(dict(enumerate(records)))
