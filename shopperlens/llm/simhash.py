"""SimHash fingerprints of lines (Charikar, 2002), using only DataFrame operations.

Each fingerprint bit is set by a majority vote of the line's distinct words. The projections are sparse: a word
contributes to one block of every pair, so even in a short line, changing a word leaves some blocks unchanged.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.llm.frames import let

_EXTRA_WHITESPACE = "\t\r\N{NO-BREAK SPACE}"

# Votes for many fingerprint bits are counted at once in the lanes of a long (SWAR). Each chunk of seven words is
# pre-aggregated in 4-bit lanes, and only the chunk totals go through the aggregation, in 16-bit lanes.
_WORDS_PER_CHUNK = 7
_LANE_MASK_4BIT = f"{0x1111111111111111}L"
_LANE_MASK_16BIT = f"{0x0001000100010001}L"
_VOTE_BITS = 14
# To avoid lane overflow, a line with more distinct words than this is split into parts, each with its own fingerprint.
_MAX_WORDS_PER_PART = (2**_VOTE_BITS - 1) // _WORDS_PER_CHUNK * _WORDS_PER_CHUNK
# Blocks built from fewer words would often collide by chance, so they are set to zero, which never matches.
_MIN_FEATURES = 4


@dataclass(frozen=True)
class SimHash:
    """Fingerprint layout. More blocks match less similar lines; wider blocks reduce random collisions."""

    blocks: int = 4
    block_bits: int = 32

    def __post_init__(self):
        if self.blocks not in range(2, 65, 2) or not 1 <= self.block_bits <= 56:
            raise ValueError(
                "A fingerprint has an even number of blocks, up to 64, of 1 to 56 bits each."
            )

    @property
    def columns(self) -> list[str]:
        """Names of the 64-bit columns that hold the blocks."""
        return [
            f"bits{index}" for index in range(self.blocks // self._blocks_per_column)
        ]

    def vote_mask(self, word_hash: str, column_index: int) -> str:
        """Return SQL for the mask of the bits that a word votes on in the given column."""
        if self._blocks_per_column == 2:
            return f"({2**32 - 1}L << int(({word_hash} >>> {column_index}) & 32))"
        return f"IF(({word_hash} >>> {column_index // 2}) & 1 = {column_index % 2}, -1L, 0L)"

    def buckets(self) -> Column:
        """Return one bucket key per block: its bits tagged with its index, or null for an all-zero block."""
        keys = []
        for block in range(self.blocks):
            column_index, half = divmod(block, self._blocks_per_column)
            keys.append(
                f"nullif((bits{column_index} >>> {32 * half}) & {2**self.block_bits - 1}L, 0) | {block << 56}L"
            )
        return F.array(*map(F.expr, keys))

    @property
    def _blocks_per_column(self) -> int:
        return 2 if self.block_bits <= 32 else 1


def normalised_words(line: Column) -> Column:
    """Split a line into lowercase words with punctuation removed."""
    return F.array_remove(F.split(_lowercase_and_strip_punctuation(line), " "), "")


def normalised_text(line: Column) -> Column:
    """Return the `normalised_words` joined by spaces, without the cost of building the array."""
    return F.trim(
        let(
            _lowercase_and_strip_punctuation(line),
            lambda t: F.when(
                t.contains("  "), F.regexp_replace(t, "  +", " ")
            ).otherwise(t),
        )
    )


def has_word(line: Column) -> Column:
    """Check whether a line has any `normalised_words`, stopping at the first match."""
    return line.rlike(rf"[^\p{{P}} {_EXTRA_WHITESPACE}]")


def _lowercase_and_strip_punctuation(line: Column) -> Column:
    # A `contains` check is much cheaper than a regex replacement that matches nothing.
    has_extra_whitespace = reduce(or_, map(line.contains, _EXTRA_WHITESPACE))
    line = F.when(
        has_extra_whitespace, F.regexp_replace(line, f"[{_EXTRA_WHITESPACE}]", " ")
    ).otherwise(line)
    return F.regexp_replace(F.lower(line), r"\p{P}", "")


def compute_fingerprints(
    documents: DataFrame, simhash: SimHash, normalised: bool = False
) -> DataFrame:
    """Compute the SimHash of every `line` that has a word. Set `normalised` if lines are already `normalised_text`."""
    lines = documents.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (number, raw)"
    )
    word_array = (
        F.array_remove(F.split("raw", " "), "")
        if normalised
        else normalised_words(F.col("raw"))
    )
    words = lines.select(
        "doc_id", "number", F.array_distinct(word_array).alias("voters")
    )
    chunks = words.selectExpr(
        "*",
        f"explode(sequence(0, greatest(size(voters) - 1, 0), {_WORDS_PER_CHUNK})) AS first",
    )
    chunks = chunks.selectExpr(
        *("doc_id", "number", f"first div {_MAX_WORDS_PER_PART} AS part"),
        f"least(size(voters) - first, {_WORDS_PER_CHUNK}) AS seated",
        *(
            f"xxhash64(get(voters, first + {slot})) AS word{slot}"
            for slot in range(_WORDS_PER_CHUNK)
        ),
    )
    for column_index in range(len(simhash.columns)):
        chunks = _with_bit_votes(chunks, simhash, column_index)

    vote_counts = (
        F.expr(
            f"sum(({name}_at{bit % 4} >>> {bit - bit % 4}) & 15 * {_LANE_MASK_16BIT}) AS {name}_{bit}"
        )
        for name in simhash.columns
        for bit in range(16)
    )
    word_counts = (
        F.expr(f"sum({name}_voters) AS {name}_voters") for name in simhash.columns
    )
    totals = (
        chunks.filter("seated > 0")
        .groupBy("doc_id", "number", "part")
        .agg(*word_counts, *vote_counts)
    )
    return totals.selectExpr(
        "struct(doc_id, number) AS line",
        "part",
        *map(_majority_bits_sql, simhash.columns),
    )


def _with_bit_votes(
    chunks: DataFrame, simhash: SimHash, column_index: int
) -> DataFrame:
    """Add each chunk's vote counts for 64 bits: lane i of `<name>_at<shift>` holds the count for bit 4i + shift."""
    name = simhash.columns[column_index]
    slots = range(_WORDS_PER_CHUNK)
    masks = [
        f"IF({slot} < seated, {simhash.vote_mask(f'word{slot}', column_index)}, 0L)"
        for slot in slots
    ]
    chunks = chunks.selectExpr(
        "*", *(f"{mask} AS {name}_mask{slot}" for slot, mask in enumerate(masks))
    )
    masked_hashes = (
        f"xxhash64(word{slot}, {column_index}) & {name}_mask{slot} AS {name}_of{slot}"
        for slot in slots
    )
    word_counts = " + ".join(
        f"({name}_mask{slot} & {_LANE_MASK_16BIT})" for slot in slots
    )
    votes = (
        " + ".join(
            f"(({name}_of{slot} >>> {shift}) & {_LANE_MASK_4BIT})" for slot in slots
        )
        for shift in range(4)
    )
    totals = (f"{total} AS {name}_at{shift}" for shift, total in enumerate(votes))
    return chunks.selectExpr("*", *masked_hashes).selectExpr(
        "*", f"{word_counts} AS {name}_voters", *totals
    )


def _majority_bits_sql(name: str) -> str:
    """Return SQL that sets the bits with a strict majority. A bias makes only those lanes carry into a flag bit."""

    def carry_flags_sql(lanes: str) -> str:
        return f"((({lanes}) >>> {_VOTE_BITS}) & {_LANE_MASK_16BIT})"

    count_mask = f"{2**_VOTE_BITS - 1} * {_LANE_MASK_16BIT}"
    bias = f"(~({name}_voters >>> 1) & {count_mask})"
    majority_bits = " | ".join(
        f"({carry_flags_sql(f'{name}_{bit} + {bias}')} << {bit})" for bit in range(16)
    )
    has_min_features = carry_flags_sql(
        f"{name}_voters + {2**_VOTE_BITS - _MIN_FEATURES} * {_LANE_MASK_16BIT}"
    )
    return f"({majority_bits}) & (({has_min_features} << 16) - {has_min_features}) AS {name}"
