"""Read and parse the regulator's ticker directory: JSON pages listing each filer's ticker and name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filinglens import schemas
from filinglens.functions.parsing import parse_cik, parse_json_object
from filinglens.sources.files import read_downloads

# Maximum ticker and name lengths allowed in the company table.
MAX_TICKER_LENGTH = 16
MAX_NAME_LENGTH = 256


def read_directory_files(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read downloaded directory pages, one per file, using the `ticker_directories` schema."""
    return read_downloads(spark, path, as_stream).selectExpr(
        "download_id AS directory_id", "fetched_at", "payload"
    )


def parse_directory_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into entries, indexed in document order and flagged with `is_valid`. Skip unparseable pages."""
    parsed_page = parse_json_object(F.col("payload"), schemas.DIRECTORY_JSON)
    return (
        pages.select(
            "directory_id",
            "fetched_at",
            F.posexplode(F.map_values(parsed_page)).alias("entry_pos", "entry"),
        )
        .select(
            "directory_id",
            "entry_pos",
            "fetched_at",
            parse_cik(F.col("entry.cik_str")).alias("cik"),
            F.upper("entry.ticker").alias("ticker"),
            F.col("entry.title").alias("company_name"),
        )
        .selectExpr(
            "*",
            f"""(cik IS NOT NULL AND length(ticker) <= {MAX_TICKER_LENGTH}
                 AND length(company_name) <= {MAX_NAME_LENGTH}) IS TRUE AS is_valid""",
        )
    )
