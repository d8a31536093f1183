"""Rule-based quality filtering at both the document and host level.

Every document is checked against a set of rules. Failures are counted per host, and each host's failure rate is shrunk
towards a beta prior fitted to all hosts. A mostly low-quality host therefore has all its documents rejected, even those
that pass the rules, while a small host is not rejected because of one bad page.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopperlens.llm import arrays
from shopperlens.llm.frames import checkpoint_and_release, unique_column_name
from shopperlens.operators.joins import fits_broadcast, lookup_join

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each rule is a SQL predicate over `MEASURES` that is true when a document fails.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
RULES = BASE_RULES | {
    "symbol_heavy": "10 * n_symbols > n_words",
    "overlong_words": "word_chars > 25 * n_words",
}

_SYMBOLS = b"#*$%&|<>"
_WINDOW_WORDS = 5
_CHUNK_BYTES = 2 * 2**20
# Lower and upper bounds on the prior's effective sample size, regardless of the variance between hosts.
_PRIOR_WEIGHTS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """Prior on a host's failure rate, given by its mean and its effective sample size in documents."""

    mean: float
    weight: float


def evaluate_documents(
    documents: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return doc_id, host, the `MEASURES`, failed_rules, host_rate, host_passed and kept for each input row.

    A document is kept if it passes every rule and its host's smoothed failure rate is at most `max_host_rate`. Null
    text is treated as empty, so it fails as too short. A document with a null host has a null `host_rate` and is
    evaluated on the rules alone. Texts are not truncated, duplicate rows are counted separately, other columns are
    ignored, and empty input produces empty output.
    """
    failed_rules = F.array_compact(
        F.array(*(F.when(F.expr(rule), name) for name, rule in rules.items()))
    )
    metrics = checkpoint_and_release(
        measure_texts(documents, host_col).withColumn("failed_rules", failed_rules)
    )
    host_rates = estimate_host_failure_rates(metrics).select("host", "host_rate")
    evaluated = lookup_join(metrics, host_rates, ["host"], "left").select(
        *metrics.columns,
        "host_rate",
        F.expr(f"coalesce(host_rate <= {max_host_rate}, true) AS host_passed"),
    )
    return evaluated.withColumn(
        "kept", F.expr("host_passed AND size(failed_rules) = 0")
    )


def filter_by_quality(
    documents: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that pass `evaluate_documents`, with all their columns.

    Rows with a duplicate or null id are evaluated independently. The texts are shuffled only if the measured size of
    the rejected keys is too large for a broadcast join.
    """
    key_col = unique_column_name(documents, "identity")
    join_key = F.struct(
        "doc_id", F.col(host_col).alias("host"), F.xxhash64("text").alias("digest")
    )
    evaluated = evaluate_documents(
        documents.withColumn("doc_id", join_key), host_col, rules, max_host_rate
    )
    rejected_keys = checkpoint_and_release(
        evaluated.filter("NOT kept").select(F.col("doc_id").alias(key_col)).distinct()
    )
    rejected_keys = rejected_keys.hint(
        "broadcast" if fits_broadcast(rejected_keys) else "shuffle_hash"
    )
    return documents.join(rejected_keys, join_key == F.col(key_col), "left_anti")


def measure_texts(documents: DataFrame, host_col: str = "source") -> DataFrame:
    """Return doc_id, host and the `MEASURES` for each text, splitting words on ASCII whitespace.

    `word_chars` counts code points in words, `n_symbols` the characters #*$%&|<>, `n_dup_lines` the non-blank lines
    that duplicate an earlier line, and `n_repeat_words` the words inside five-word windows that occur more than once.
    """
    texts = documents.select(
        "doc_id", F.col(host_col).alias("host"), F.expr("coalesce(text, '') AS text")
    )
    schema = ", ".join(
        [texts.drop("text").schema.toDDL(), *(f"{name} long" for name in MEASURES)]
    )
    return texts.mapInArrow(_measure_batches, schema)


def estimate_host_failure_rates(metrics: DataFrame) -> DataFrame:
    """Return each host's document count, failure count and posterior mean failure rate (`host_rate`)."""
    agg_exprs = F.expr("count(*) AS documents"), F.expr(
        "count_if(size(failed_rules) > 0) AS failures"
    )
    host_counts = checkpoint_and_release(
        metrics.filter("host IS NOT NULL").groupBy("host").agg(*agg_exprs)
    )
    prior = fit_prior(host_counts)
    posterior_mean = (F.col("failures") + prior.mean * prior.weight) / (
        F.col("documents") + prior.weight
    )
    return host_counts.withColumn("host_rate", posterior_mean)


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to (documents, failures) by the method of moments, weighting all hosts equally."""
    mean, variance, mean_inverse_count = host_counts.selectExpr(
        "coalesce(avg(failures / documents), 0)",
        "coalesce(var_samp(failures / documents), 0)",
        "coalesce(avg(1 / documents), 1)",
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    excess_variance = variance - mean * (1 - mean) * mean_inverse_count
    weight = (
        mean * (1 - mean) * (1 - mean_inverse_count) / excess_variance - 1
        if excess_variance > 0
        else max_weight
    )
    return BetaPrior(mean, min(max(weight, min_weight), max_weight))


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), list(_SYMBOLS))
    for chunk in arrays.rebatch_by_text_size(batches, _CHUNK_BYTES):
        words = arrays.split_words(chunk["text"])
        data, offsets = arrays.string_bytes(chunk["text"])
        metrics = [
            np.diff(words.offsets),
            arrays.list_sums(
                pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
            ),
            np.diff(np.searchsorted(np.flatnonzero(is_symbol[data]), offsets)),
            _count_duplicate_lines(chunk["text"]),
            _count_repeated_words(words),
        ]
        columns = [
            chunk["doc_id"],
            chunk["host"],
            *(pa.array(counts, pa.int64()) for counts in metrics),
        ]
        yield pa.record_batch(columns, names=["doc_id", "host", *MEASURES])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = arrays.dictionary_encode(
        line_lists.flatten(), line_lists.offsets.to_numpy()
    )
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy() > 0
    )[lines.codes]
    keys = np.sort((arrays.parent_indices(lines.offsets) << 32 | lines.codes)[has_word])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: arrays.EncodedWords) -> np.ndarray:
    window_starts = arrays.concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - _WINDOW_WORDS + 1, 0)
    )
    doc_word_keys = arrays.parent_indices(words.offsets) << 32 | words.codes
    hashes = arrays.window_hashes(doc_word_keys.view(np.uint64), _WINDOW_WORDS)[
        window_starts
    ]
    sorted_hashes = np.sort(hashes)
    is_candidate, _ = arrays.find_in_sorted(
        sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hashes
    )

    # Hashes can collide, so candidate windows are compared word by word.
    windows = window_starts[is_candidate, None] + np.arange(_WINDOW_WORDS)
    window_bytes = doc_word_keys[windows].view(f"V{8 * _WINDOW_WORDS}").ravel()
    _, inverse, counts = np.unique(
        window_bytes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[windows[counts[inverse] > 1]] = True
    return arrays.list_sums(is_repeated, words.offsets)
