"""Locality-sensitive hashing (LSH) of lines by their character n-grams, using only DataFrame operations.

A line's `sample` is its MinHash signature over 64 random permutations (Broder, 1997), and each hash table buckets the
line by a few signature values. The probability that two lines collide depends on the fraction of their text that
differs, regardless of their length or whether they contain spaces.
"""

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.operators.execution import setting

_NUM_PERMUTATIONS = 64
_MULTIPLIERS = [
    int.from_bytes(sha256(bytes([seed])).digest()[:4], signed=True) | 1
    for seed in range(_NUM_PERMUTATIONS)
]
# Permutation offsets relative to the table index. No difference repeats, so two tables share at most one permutation.
_OFFSETS = ((0, 1, 4, 6), (0, 7, 15, 24))
# A sketch has four bits per permutation. Unrelated lines differ in about 59 positions. Lines that share a third of
# their n-grams, which is typical at 80% edit similarity, differ in about 40.
_SKETCH_LONGS = _NUM_PERMUTATIONS // 16
_MAX_HAMMING_DISTANCE = 50
# Number of n-grams packed into each input row of the aggregation.
_PANEL_GRAMS = 32
# The lowest bits of a bucket ID encode the n-gram width, and the bits above them encode the table index.
_WIDTH_BITS, _TABLE_BITS = 4, 7


class _LshScale(NamedTuple):
    """LSH parameters for pairs whose longer line has `shortest` to `longest` characters."""

    shortest: int
    longest: int
    width: int
    grams_per_key: int
    tables: int


# Short lines need short n-grams so that some are unaffected by an edit. Long lines would share short ones by chance.
_SCALES = (
    _LshScale(1, 16, width=2, grams_per_key=4, tables=128),
    _LshScale(17, 48, width=3, grams_per_key=4, tables=128),
    _LshScale(49, 128, width=5, grams_per_key=4, tables=128),
    _LshScale(129, 2**31 - 1, width=8, grams_per_key=3, tables=64),
)


def sample_ngrams(lines: DataFrame, percent: int) -> DataFrame:
    """Compute a MinHash `sample` per (id, text) at each scale within `percent` of its length, keeping other columns."""
    scales = F.array(
        *(
            F.struct(*(F.lit(v).alias(k) for k, v in scale._asdict().items()))
            for scale in _SCALES
        )
    )
    texts = lines.select("*", F.inline(scales))
    texts = texts.filter(
        f"length(text) <= longest AND 100L * length(text) >= {percent} * shortest"
    )
    group_cols = [
        *(name for name in lines.columns if name != "text"),
        "width",
        "grams_per_key",
        "tables",
    ]
    # Fixed-width UTF-32 allows random access to an n-gram without scanning from the start of the line.
    texts = texts.selectExpr(
        *group_cols, "encode(concat(' ', text, ' '), 'UTF-32') AS wide"
    )
    texts = texts.selectExpr("*", "greatest(length(wide) - 4 * width + 1, 1) AS last")
    chunks = texts.selectExpr(
        "*", f"explode(sequence(1, last, {4 * _PANEL_GRAMS})) AS start"
    )
    # Pad the final chunk with the line's last n-gram, which does not affect any minimum.
    slots = range(_PANEL_GRAMS)
    hashes = (
        f"xxhash64(substring(wide, least(start + {4 * i}, last), 4 * width)) >>> 33"
        for i in slots
    )
    # Setting the top bit flips the sign bit of every odd multiple, so signed products sort in unsigned order.
    ngram_exprs = (
        f"int(({hash_expr}) | {2**31}L) AS gram{i}"
        for i, hash_expr in enumerate(hashes)
    )
    permuted_hashes = (
        ", ".join(f"gram{i} * {multiplier}" for i in slots)
        for multiplier in _MULTIPLIERS
    )
    min_hashes = (
        F.expr(f"min(least({products})) AS first{perm}")
        for perm, products in enumerate(permuted_hashes)
    )
    signature_cols = ", ".join(f"first{perm}" for perm in range(_NUM_PERMUTATIONS))
    # Disable ANSI mode because the products and casts intentionally overflow, keeping only their low bits.
    with setting(lines.sparkSession, "spark.sql.ansi.enabled", "false"):
        signatures = (
            chunks.selectExpr(*group_cols, *ngram_exprs)
            .groupBy(*group_cols)
            .agg(*min_hashes)
        )
        return signatures.selectExpr(
            *group_cols, f"CAST(array({signature_cols}) AS array<smallint>) AS sample"
        )


def build_sketch(signature_col: str) -> Column:
    """Pack the lowest four bits of each signature value into a b-bit MinHash sketch."""
    parts = (
        f"aggregate(slice({signature_col}, {16 * part + 1}, 16), 0L, (bits, gram) -> (bits << 4) | (gram & 15)) AS part{part}"
        for part in range(_SKETCH_LONGS)
    )
    return F.expr(f"struct({', '.join(parts)})")


def assign_lsh_buckets(
    signatures: DataFrame, batch_index: int, num_batches: int
) -> DataFrame:
    """Return (id, bucket) for the hash tables where `table % num_batches == batch_index`."""
    exploded = signatures.selectExpr(
        "*", f"explode(sequence({batch_index}, tables - 1, {num_batches})) AS table"
    )
    key = f"xxhash64({', '.join(_bucket_key_exprs('sample', 'table'))}) << {_TABLE_BITS + _WIDTH_BITS}"
    return exploded.selectExpr(
        "id", f"({key}) | (table << {_WIDTH_BITS}) | width AS bucket"
    )


def bucket_ngram_width(bucket_col: str) -> Column:
    """Extract the n-gram width from a bucket ID."""
    return F.expr(f"int({bucket_col} & {2**_WIDTH_BITS - 1})")


def is_first_shared_bucket(bucket_col: str, left: str, right: str) -> Column:
    """Return true if two signatures collide in no earlier table or either is null. Needs a `grams_per_key` column."""
    table = f"int(({bucket_col} >> {_WIDTH_BITS}) & {2**_TABLE_BITS - 1})"
    keys_match = " AND ".join(
        f"{a} = {b}"
        for a, b in zip(
            _bucket_key_exprs(left, "earlier"), _bucket_key_exprs(right, "earlier")
        )
    )
    has_earlier_collision = (
        f"exists(sequence(0, {table}), earlier -> {keys_match} AND earlier < {table})"
    )
    return F.expr(f"{left} IS NULL OR {right} IS NULL OR NOT {has_earlier_collision}")


def passes_hamming_filter(left: str, right: str) -> Column:
    """Return true if two sketches are within the Hamming distance threshold for comparison or either is null."""

    def count_mismatches(part: int) -> str:
        diff_bits = " | ".join(
            f"(({left}.part{part} ^ {right}.part{part}) >>> {shift})"
            for shift in range(4)
        )
        return f"bit_count(({diff_bits}) & {0x1111111111111111}L)"

    return F.expr(
        f"coalesce({' + '.join(map(count_mismatches, range(_SKETCH_LONGS)))} <= {_MAX_HAMMING_DISTANCE}, true)"
    )


def _bucket_key_exprs(signature_col: str, table: str) -> list[str]:
    """Return SQL expressions for the signature values that form a table's bucket key."""
    return [
        f"IF({slot} < grams_per_key, {signature_col}[({table} + IF({table} < {_NUM_PERMUTATIONS}, {low_offset}, {high_offset})) % {_NUM_PERMUTATIONS}], 0S)"
        for slot, (low_offset, high_offset) in enumerate(zip(*_OFFSETS))
    ]
