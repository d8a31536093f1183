"""Publish a result as a table, overwriting the previous version."""

from pyspark.sql import DataFrame


def publish(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Overwrite the Parquet table `table_name` in `output_dir` with `df` and read it back."""
    path = f"{output_dir}/{table_name}"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
