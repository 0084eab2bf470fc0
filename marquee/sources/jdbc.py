"""Load catalog rows into a relational database table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.sources.tables import CATALOG_COLUMNS

MODES = {"replace": "overwrite", "append": "append"}


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "replace",
               properties: dict[str, str] | None = None, partitions: int | None = None) -> None:
    """Write the twelve catalog columns to `table`, replacing it or appending rows.

    Values go as they are (NULLs, untrimmed text, Unicode) and no index
    column is added. Each partition opens its own connection and inserts in
    batches, so `partitions` bounds the number of concurrent connections the
    database sees.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}, not {mode!r}")
    out = df.select(*CATALOG_COLUMNS)
    if partitions:
        out = out.coalesce(partitions)
    out.write.jdbc(url, table, mode=MODES[mode], properties=properties or {})


def read_jdbc(spark, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Read a table back, for checking an export."""
    return spark.read.jdbc(url, table, properties=properties or {})
