"""Readers for the catalog's stored inputs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The twelve catalog columns, in delivery order.
CATALOG_COLUMNS = [
    "show_id",
    "type",
    "title",
    "director",
    "cast",
    "country",
    "date_added",
    "release_year",
    "rating",
    "duration",
    "listed_in",
    "description",
]
# Columns the load adds to every delivered record.
LOAD_COLUMNS = ["source_file", "line_no", "ingested_at"]
RECORD_COLUMNS = CATALOG_COLUMNS + LOAD_COLUMNS


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class CatalogInputs:
    """The three inputs of the catalog model.

    feed     delivered catalog records (`title_feed`)
    junk     whole director values that mark test or distributor records
    aliases  curated director alias rules
    """

    feed: DataFrame
    junk: DataFrame
    aliases: DataFrame


def load_catalog(spark: SparkSession, base_dir: str) -> CatalogInputs:
    return CatalogInputs(
        feed=read_table(spark, base_dir, "title_feed"),
        junk=read_table(spark, base_dir, "junk_directors"),
        aliases=read_table(spark, base_dir, "director_aliases"),
    )
