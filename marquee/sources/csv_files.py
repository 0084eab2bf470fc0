"""Read catalog CSV files directly with Spark's CSV source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.sources.tables import CATALOG_COLUMNS

CATALOG_SCHEMA = StructType(
    [StructField(c, LongType() if c == "release_year" else StringType(), True) for c in CATALOG_COLUMNS]
)


MALFORMED = "malformed_record"


def read_catalog_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = (),
                     multi_line: bool = True) -> DataFrame:
    """Catalog rows from headed CSV files, with the fixed twelve-column schema and `malformed_record`.

    Cells may be quoted with `"` (a quote inside is doubled) and may hold
    newlines; empty cells are NULL and text is kept untrimmed. `null_tokens`
    adds words that also mean NULL (e.g. "NA"). The text of a record that does
    not fit the schema stands in `malformed_record`, which is NULL for all
    others; what could be read of it is in the other columns.
    `multi_line` is needed for cells with newlines but reads each file in
    one task; turn it off for very large files without such cells.
    """
    df = (
        spark.read.schema(StructType([*CATALOG_SCHEMA, StructField(MALFORMED, StringType(), True)]))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    # Spark checks only the columns it reads; this makes it read the year with the record, which it never equals
    df = df.withColumn(MALFORMED, F.nullif(MALFORMED, F.col("release_year").cast("string")))
    if not null_tokens:
        return df
    tokens = list(null_tokens)
    return df.select(*[
        F.when(F.col(c).isin(tokens), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
        if c != "release_year" else F.col(c)
        for c in CATALOG_COLUMNS
    ], MALFORMED)
