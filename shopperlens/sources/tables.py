"""Read the input tables from a data directory."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopperlens.errors import SourceError
from shopperlens.operators.execution import run_concurrently
from shopperlens.sources import folders, schemas
from shopperlens.sources.csv_files import read_csv, to_source_column_name, write_csv
from shopperlens.sources.parquet_files import read_parquet


@dataclass(frozen=True)
class Tables:
    """Reader for tables stored in `folder` as `<name>.parquet` or `<name>.csv`, each a file or a directory.

    `null_tokens` lists the strings, such as "NA", that represent null in CSV. `file_names` maps table names to
    file names, without the extension, where the two differ.
    """

    spark: SparkSession
    folder: str
    null_tokens: Sequence[str] = ()
    file_names: Mapping[str, str] = field(default_factory=dict)

    def read(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its declared schema. Only the requested `columns` must exist in the source."""
        table_schema = schemas.TABLE_SCHEMAS[name]
        schema = schemas.select_fields(table_schema, columns or table_schema.names)
        base_path = self._stem(name)
        if self.is_parquet(name):
            return read_parquet(self.spark, f"{base_path}.parquet", schema)
        if folders.exists(self.spark, f"{base_path}.csv"):
            return read_csv(self.spark, f"{base_path}.csv", schema, self.null_tokens)
        raise SourceError(
            f"The source {name} is missing: found neither {base_path}.parquet nor {base_path}.csv"
        )

    def read_all(
        self, columns: Mapping[str, Sequence[str] | None]
    ) -> dict[str, DataFrame]:
        """Read several tables concurrently, given a mapping from table name to the columns to select."""
        return dict(
            zip(
                columns,
                run_concurrently(
                    *(partial(self.read, *args) for args in columns.items())
                ),
            )
        )

    @contextmanager
    def delivered_as_csv(self, names: Sequence[str]) -> Iterator["Tables"]:
        """Yield the named tables as CSV sources. If any is Parquet, all are exported to a temporary directory."""
        if not any(self.is_parquet(name) for name in names):
            yield self
            return
        with folders.scratch(self.spark, "delivery") as export_dir:
            run_concurrently(
                *(partial(self._deliver, name, export_dir) for name in names)
            )
            yield Tables(self.spark, export_dir)

    def is_parquet(self, name: str) -> bool:
        """Return whether the table exists as Parquet, which takes precedence over CSV."""
        return folders.exists(self.spark, f"{self._stem(name)}.parquet")

    @property
    def lines(self) -> DataFrame:
        """Basket line items with all columns."""
        return self.read("basket_lines")

    def purchases(self, *extra_columns: str) -> DataFrame:
        """Read the household, basket, day and sales value of each line item, plus any `extra_columns`."""
        return self.read(
            "basket_lines",
            ("household_key", "basket_id", "day", "sales_value", *extra_columns),
        )

    @property
    def demographics(self) -> DataFrame:
        """Demographic attributes, available for a subset of households."""
        return self.read("demographics")

    @property
    def campaigns(self) -> DataFrame:
        """Campaigns with their start and end days."""
        return self.read("campaigns")

    @property
    def targets(self) -> DataFrame:
        """Campaign mailings sent to households."""
        return self.read("campaign_targets")

    @property
    def redemptions(self) -> DataFrame:
        """Coupon redemptions."""
        return self.read("coupon_redemptions")

    @property
    def products(self) -> DataFrame:
        """The product catalogue."""
        return self.read("products")

    def _stem(self, name: str) -> str:
        return f"{self.folder}/{self.file_names.get(name, name)}"

    def _deliver(self, name: str, export_dir: str) -> None:
        df = self.read(name)
        write_csv(
            df,
            f"{export_dir}/{name}.csv",
            [to_source_column_name(column) for column in df.columns],
        )
