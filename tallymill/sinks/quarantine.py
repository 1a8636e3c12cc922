"""Writers that quarantine rejected records alongside a job's output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tallymill.operators.rejects import REJECTION_COLUMNS, rejected
from tallymill.sinks.versions import publish


def write_rejects(tallied: DataFrame, output: str, *further_columns: str) -> DataFrame:
    """Overwrite ``output`` with the rejected rows from ``aggregate_with_rejects`` and return the written rows.

    ``copies`` is greater than 1 when a text file contains duplicates of an invalid line.
    """
    spark = tallied.sparkSession
    rejects_df = rejected(tallied, col("records").alias("copies"), *further_columns)
    return spark.read.schema(rejects_df.schema).parquet(
        publish(spark, output, rejects_df.write.parquet)
    )


def write_with_quarantine(
    validated_df: DataFrame, schema: str, output: str
) -> DataFrame:
    """Write valid rows to the ``outcome=accepted`` partition and invalid rows to ``outcome=rejected`` in one pass.

    Returns the accepted rows as written, with the columns of ``schema``.
    """
    spark = validated_df.sparkSession
    metadata_columns = [*REJECTION_COLUMNS, "outcome"]
    output_schema = StructType.fromDDL(
        ", ".join([schema, *[f"{name} string" for name in metadata_columns]])
    )
    outcome = when(col("reason").isNull(), "accepted").otherwise("rejected")
    output_df = validated_df.withColumn("outcome", outcome).to(output_schema)
    path = publish(spark, output, output_df.write.partitionBy("outcome").parquet)
    return (
        spark.read.schema(output_schema)
        .parquet(path)
        .filter("outcome = 'accepted'")
        .drop(*metadata_columns)
    )
