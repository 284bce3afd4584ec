"""Load the two CSV exports into the raw tables that cleaning reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinestat.sources.raw import CATALOGUE_SCHEMA, ENGAGEMENT_SCHEMA, read_csv_export


def column_completeness(table: DataFrame, file: str) -> DataFrame:
    """Per column: records, records with a value, and different values.

    Cells are counted by value before they are shuffled, so a value that fills
    a column travels once per task.
    """
    cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns))
    values = table.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count("*").alias("records"))
    found = values.groupBy("column_name").agg(
        F.sum("records").alias("row_count"),
        F.sum(F.when(F.col("value").isNotNull(), F.col("records"))).alias("filled"),
        F.count("value").alias("distinct_values"),
    )
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    counts = (F.coalesce(c, F.lit(0)).alias(c) for c in ("row_count", "filled", "distinct_values"))
    return columns.join(found, "column_name", "left").select(F.lit(file).alias("file"), "column_name", *counts)


def import_csv_exports(spark: SparkSession, catalogue_csv: str, engagement_csv: str, target: str) -> DataFrame:
    """Write both exports as raw tables into the new folder ``target``; report each column's completeness.

    ``target`` then serves as the input folder of the cleaning jobs, next to
    the filter terms.  Columns are found by header name.
    """
    exports: dict[str, tuple[str, StructType]] = {
        "catalogue": (catalogue_csv, CATALOGUE_SCHEMA),
        "engagement_report": (engagement_csv, ENGAGEMENT_SCHEMA),
    }
    reports = []
    for name, (source, schema) in exports.items():
        path = f"{target.rstrip('/')}/{name}.parquet"
        read_csv_export(spark, source, schema).write.parquet(path)
        reports.append(column_completeness(spark.read.schema(schema).parquet(path), name))
    return reports[0].union(reports[1])
