"""Read Parquet files with an explicit schema."""

import re
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopperlens.errors import SourceError
from shopperlens.sources import folders


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema`. Raise if the first file lacks a column, which Spark would fill with nulls."""
    df = spark.read.schema(schema).parquet(path)
    files = df._jdf.inputFiles()
    if len(files):
        file_columns = {name.lower() for name in _read_column_names(spark, files[0])}
        if missing := [name for name in schema.names if name not in file_columns]:
            raise SourceError(f"{path} lacks the column(s) {', '.join(missing)}")
    # Restore the schema's column order, since Spark puts partition columns last.
    return df.selectExpr(*schema.names)


def _read_column_names(spark: SparkSession, uri: str) -> list[str]:
    """Read column names from a file's partition path and footer, avoiding a Spark job for schema inference."""
    parquet = spark._jvm.org.apache.parquet.hadoop
    fs, hadoop_path = folders.get_filesystem_and_path(spark, unquote(uri))
    input_file = parquet.util.HadoopInputFile.fromPath(hadoop_path, fs.getConf())
    with closing(parquet.ParquetFileReader.open(input_file)) as reader:
        file_schema = reader.getFileMetaData().getSchema()
        return re.findall(r"/(\w+)=", uri) + [
            file_schema.getFieldName(i) for i in range(file_schema.getFieldCount())
        ]
