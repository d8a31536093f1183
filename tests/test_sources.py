"""Tests for reading and writing CSV files, scratch folders and stored tables."""

import random
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shopperlens.errors import SourceError
from shopperlens.operators.frames import create_local_dataframe
from shopperlens.sources import folders
from shopperlens.sources.csv_files import read_csv, write_csv
from shopperlens.sources.stored import UpsertTable
from shopperlens.sources.tables import Tables
from tests.datasets import EDGE_CASE_STRINGS
from tests.support import configured, collect_sorted_rows, stop_during_write

SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "2k"}
LINES_HEADER = "household_key,BASKET_ID,DAY,SALES_VALUE,NOTE\r\n"


@pytest.fixture(params=["whole files", "split files"])
def splits(request, spark):
    """Run a test once with the default input split size and once with 2 KB splits."""
    with configured(spark, SMALL_SPLITS_CONF if request.param == "split files" else {}):
        yield


def test_csv_round_trip_preserves_arbitrary_strings(spark, tmp_path, splits):
    rng = random.Random(0)
    # Fuzz with characters that CSV dialects often mishandle.
    fuzz_strings = [
        "".join(rng.choices("a,\"\\\n\r \t'#\0\ufeff\u2028é", k=rng.randint(1, 6)))
        for _ in range(4000)
    ]
    texts = EDGE_CASE_STRINGS + fuzz_strings
    rows = [(row_id, text, rng.choice(texts)) for row_id, text in enumerate(texts)]
    df = create_local_dataframe(spark, rows, "id int, first string, last string")
    write_csv(df, str(tmp_path / "texts"))
    expected = [(row_id, first or None, last or None) for row_id, first, last in rows]
    assert (
        collect_sorted_rows(read_csv(spark, str(tmp_path / "texts"), df.schema))
        == expected
    )


def test_csv_columns_match_by_name_and_extra_columns_are_ignored(spark, tmp_path):
    text = "\ufeffDAY,TRANS_TIME,SALES_VALUE,household_key,Basket_Id\r\n3,1631,1.39,23,70000000001\r\n4,12,,1,7\r\n"
    (tmp_path / "receipts.csv").write_text(text, newline="")
    tables = Tables(spark, str(tmp_path), file_names={"basket_lines": "receipts"})
    assert collect_sorted_rows(tables.purchases()) == [
        (1, 7, 4, None),
        (23, 70000000001, 3, Decimal("1.39")),
    ]


def test_null_tokens_are_read_as_strings_unless_configured(spark, tmp_path):
    (tmp_path / "campaign_targets.csv").write_text(
        "DESCRIPTION,household_key,CAMPAIGN\nNA,1,2\n"
    )
    (tmp_path / "coupon_redemptions.csv").write_text(
        "household_key,DAY,COUPON_UPC,CAMPAIGN\n1,NA,5,6\n"
    )
    assert collect_sorted_rows(Tables(spark, str(tmp_path)).targets) == [(1, 2, "NA")]
    assert collect_sorted_rows(
        Tables(spark, str(tmp_path), null_tokens=["NA"]).targets
    ) == [(1, 2, None)]
    assert collect_sorted_rows(
        Tables(spark, str(tmp_path), null_tokens=["NA"]).redemptions
    ) == [(1, 5, 6, None)]


def test_source_error_names_missing_source_or_column(spark, tmp_path):
    (tmp_path / "campaigns.csv").write_text("CAMPAIGN,DESCRIPTION,START_DAY\n1,A,5\n")
    spark.range(1).selectExpr(
        "id AS product_id", "'Dairy' AS department"
    ).write.parquet(f"{tmp_path}/products.parquet")
    tables = Tables(spark, str(tmp_path))
    with pytest.raises(SourceError, match="source demographics is missing"):
        tables.read("demographics")
    with pytest.raises(SourceError, match="end_day"):
        tables.read("campaigns")
    with pytest.raises(SourceError, match="category, product_desc"):
        tables.read("products")


@pytest.mark.parametrize(
    "second_file",
    ["household_key,CAMPAIGN\n1,three\n", "CAMPAIGN,household_key\n3,4\n"],
)
def test_read_fails_on_malformed_value_or_header_mismatch(spark, tmp_path, second_file):
    source_dir = tmp_path / "campaign_targets.csv"
    source_dir.mkdir()
    (source_dir / "a.csv").write_text("household_key,CAMPAIGN\n1,2\n")
    (source_dir / "b.csv").write_text(second_file)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        Tables(spark, str(tmp_path)).read(
            "campaign_targets", ["household_key", "campaign"]
        ).collect()


@pytest.mark.parametrize("amount", ['"1,50"', "1.005", "12345678901234567", "1 50"])
def test_invalid_amounts_are_rejected_instead_of_coerced(spark, tmp_path, amount):
    (tmp_path / "basket_lines.csv").write_text(f"{LINES_HEADER}1,1,5,{amount},\n")
    with pytest.raises(
        Exception, match="sales_value takes numbers with 2 decimal places"
    ):
        Tables(spark, str(tmp_path)).purchases().collect()


def test_amount_parsing_tolerates_trailing_zeros_and_floating_point_error(
    spark, tmp_path
):
    amounts = {
        "1.500": "1.5",
        "1.3900000000000001": "1.39",
        "5.551115e-17": "0",
        "-9999999999999999.99": None,
    }
    rows = "".join(f"{key},1,5,{text},\n" for key, text in enumerate(amounts))
    (tmp_path / "basket_lines.csv").write_text(LINES_HEADER + rows)
    loaded = [
        amount
        for *_, amount in collect_sorted_rows(Tables(spark, str(tmp_path)).purchases())
    ]
    assert loaded == [Decimal(expected or text) for text, expected in amounts.items()]


def test_newline_in_ignored_column_does_not_add_rows(spark, tmp_path, splits):
    rows = "".join(
        f'{key},1,5,1.50,"see\n7,8,9,100.00,x"\r\n\r\n' for key in range(300)
    )
    (tmp_path / "basket_lines.csv").write_text(
        f"\ufeff{LINES_HEADER}{rows}", newline=""
    )
    assert collect_sorted_rows(Tables(spark, str(tmp_path)).purchases()) == [
        (key, 1, 5, Decimal("1.5")) for key in range(300)
    ]


@pytest.mark.parametrize("description", ["one, line", "two\nlines"])
def test_large_csv_with_quoted_fields_is_read_in_multiple_partitions(
    cluster, tmp_path, description
):
    rows = "".join(f'{key},1,"{description}"\n' for key in range(1000))
    (tmp_path / "campaign_targets.csv").write_text(
        f"household_key,CAMPAIGN,DESCRIPTION\n{rows}"
    )
    with configured(cluster, SMALL_SPLITS_CONF):
        targets_df = Tables(cluster, str(tmp_path)).targets
        assert targets_df.select(F.spark_partition_id()).distinct().count() >= 4
        assert collect_sorted_rows(targets_df) == [
            (key, 1, description) for key in range(1000)
        ]


def test_unescaped_quotes_in_split_file_fail_instead_of_merging_rows(spark, tmp_path):
    (tmp_path / "basket_lines.csv").write_text(
        LINES_HEADER + '1,1,5,1.50,5" nail\n' * 300
    )
    with configured(spark, SMALL_SPLITS_CONF), pytest.raises(
        Exception, match="stray quote"
    ):
        Tables(spark, str(tmp_path)).purchases().collect()


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    with folders.scratch(spark, "test") as folder:
        folders.touch(spark, f"{folder}/file")
        assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert not folders.exists(spark, folder)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_upsert_table_merges_compacts_and_recovers_from_interrupted_writes(
    spark, tmp_path
):
    def open_table() -> UpsertTable:
        return UpsertTable(
            spark,
            str(tmp_path),
            "key int",
            "hits long, label string",
            {"hits": F.sum},
            fold_every=2,
        )

    def merge(batch_id: int, *rows: tuple) -> None:
        open_table().merge(
            batch_id,
            create_local_dataframe(spark, rows, "key int, hits long, label string"),
        )

    assert collect_sorted_rows(open_table().read()) == []
    merge(0, (1, 1, "old"), (None, 5, "no key"))
    with stop_during_write(1):
        merge(1, (1, 10, "new"), (2, 1, "two"))
    assert collect_sorted_rows(open_table().read()) == [
        (None, 5, "no key"),
        (1, 1, "old"),
    ]
    with stop_during_write(2):
        merge(1, (1, 10, "new"), (2, 1, "two"))
    merge(1, (1, 10, "new"), (2, 1, "two"))
    merge(5, (2, 1, None))
    merge(6, (1, 100, "newer"))
    merge(0, (1, 1, "old"))
    assert collect_sorted_rows(open_table().read()) == [
        (None, 5, "no key"),
        (1, 111, "newer"),
        (2, 2, None),
    ]
    assert {
        path.split("/")[-3:-1][0]
        for path in open_table().read().inputFiles()
        if "batch=5" in path
    } == {"folded"}
    with pytest.raises(ValueError, match="too late"):
        merge(3, (1, 1, "skipped"))
