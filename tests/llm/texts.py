"""Synthetic texts and DataFrames for testing the corpus operators."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopperlens.operators.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "one",
    "  two   words ",
    "123 456 -- !!",
    "Ünï çödé İstanbul ΟΔΟΣ ẞ e\u0301 \u0301x 中文 没有空格 🙂👩‍👩‍👧",
    "no\u00a0break\u2003space\u0085next\x1fline\x0bvertical\x0cfeed\x00nul",
    "▁marker ▁▁ in▁side <s> </s> <unk> <|endoftext|> a<|startoftext|>b it's 'tis",
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "id place block bucket line number numbers words content size host path rule score kept length run slot shard "
    "position cell tokens ids payload address digest fold family count found_run curve_index found identity "
    "lines_removed rows columns"
).split()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` random words separated by spaces."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word replacements, insertions or deletions to the text."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_deleted] = generate_text(
            rng.getrandbits(60), num_inserted
        ).split()
    return " ".join(words)


def repartition_with_extra_columns(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame and add columns whose names collide with those used by the operators."""
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    )


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows with extra conflicting columns."""
    return repartition_with_extra_columns(
        create_local_dataframe(spark, rows, "doc_id long, text string")
    )


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    """Read a generated Parquet table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
