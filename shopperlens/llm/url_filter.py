"""Allow or block URLs by rule, falling back to gradient-boosted trees on lexical features when no rule matches.

Features and verdicts are column expressions. The trees are fitted by Spark ML and compiled to CASE expressions, so
no row leaves the JVM.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopperlens.llm.frames import checkpoint_and_release
from shopperlens.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_CHAR_COUNTS_SQL = "transform(array_distinct(split(url, '')), sign -> length(url) - length(replace(url, sign, '')))"
_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "entropy": f"log2(length(url)) - try_divide(aggregate({_CHAR_COUNTS_SQL}, 0D, (s, n) -> s + n * log2(n)), length(url))",
    "parameters": "regexp_count(query, '[^&]+')",
}
_SUFFIX_EXPRS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "lower(regexp_extract(path, '[.]([^./]*)$'))",
}
FEATURES = (
    *_LEXICAL_FEATURES,
    *(f"{kind}_{stat}" for kind in _SUFFIX_EXPRS for stat in ("seen", "block_rate")),
)

# Suffix statistics exclude the URL's own fold to prevent label leakage.
_NUM_FOLDS = 5
# Pseudo-count, in URLs, used to smooth a suffix's block rate towards the overall rate.
_PRIOR_URLS = 10


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, as SQL for the block probability, and the label statistics that their features need."""

    block_chance: str
    block_rate: float
    suffixes: DataFrame


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Match each URL to the longest applicable rule and return (page_id, url, host, path, query, rule, blocked).

    The host runs from the first "://" to "/", "?" or "#", with A-Z lowercased, and the path from there to "?" or "#".
    Both are empty for a null URL or one without "://". Ties in length go to the first rule. If no rule matches, `rule`
    and `blocked` are null.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}.")
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = F.lit(None).cast("struct<rule: string, blocked: boolean>")
    parsed = _parse_urls(pages.select("page_id", "url"))
    with_match = parsed.withColumn(
        "fit", F.coalesce(*map(_outcome_if_matched, longest_first), no_match)
    )
    return with_match.select(*parsed.columns, "fit.*")


def fit_url_model(
    labelled: DataFrame,
    max_rows: int = 200_000,
    num_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Fit a URL classifier on (url, blocked) rows, ignoring null labels.

    Suffix statistics use every labelled row. The trees are fitted on at most `max_rows` rows, sampled by hash.
    Without labels the model allows everything, and with a single class it always predicts that class.
    """
    parsed = checkpoint_and_release(
        _parse_urls(labelled.filter("blocked IS NOT NULL").select("url", "blocked"))
    )
    block_rate = parsed.selectExpr("coalesce(avg(int(blocked)), 0)").first()[0]
    baseline = UrlModel(
        f"{block_rate}D",
        block_rate,
        checkpoint_and_release(_out_of_fold_suffix_counts(parsed)),
    )
    if block_rate in (0, 1):
        return baseline
    sample = checkpoint_and_release(
        parsed.orderBy(F.xxhash64("url"), "blocked").limit(max_rows)
    )
    # Train on a single sorted partition so that the trees do not depend on the input partitioning.
    examples = (
        with_features(sample, baseline)
        .repartition(1)
        .sortWithinPartitions("url", "blocked")
    )
    examples = checkpoint_and_release(
        examples.selectExpr(*FEATURES, "double(blocked) AS label")
    )
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        examples
    )
    gbt = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=5,
        seed=0,
    ).fit(vectors)
    margin = " + ".join(
        f"{weight}D * {_tree_to_sql(iter(tree.toDebugString.splitlines()[1:]))}"
        for weight, tree in zip(gbt.treeWeights, gbt.trees)
    )
    return UrlModel(f"1 / (1 + exp(-2 * ({margin})))", block_rate, baseline.suffixes)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each row's URL and return (page_id, host, path, rule, verdict, block_chance).

    A matching rule determines the verdict; otherwise it is "block" if the predicted probability exceeds the threshold.
    A null URL is treated as empty. URLs are never truncated, duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    scored = with_features(apply_url_rules(pages, rules), model).withColumn(
        "block_chance", F.expr(model.block_chance)
    )
    verdict = f"IF(coalesce(blocked, block_chance > {threshold}), '{BLOCK}', '{ALLOW}') AS verdict"
    return scored.selectExpr("page_id", "host", "path", "rule", verdict, "block_chance")


def with_features(parsed: DataFrame, model: UrlModel) -> DataFrame:
    """Add the `FEATURES` columns to the output of `apply_url_rules`."""
    df = parsed.withColumn("fold", _fold_id())
    for kind, suffix in _SUFFIX_EXPRS.items():
        counts = model.suffixes.filter(F.col("kind") == kind).drop("kind")
        joined = lookup_join(
            df.withColumn("suffix", F.expr(suffix)), counts, ["suffix"], "left"
        )
        url_count, blocked_count = (
            F.expr(f"coalesce({name}[fold], 0)") for name in ("seen", "blocks")
        )
        rate = (blocked_count + _PRIOR_URLS * model.block_rate) / (
            url_count + _PRIOR_URLS
        )
        df = joined.select(
            *df.columns,
            F.log1p(url_count).alias(f"{kind}_seen"),
            rate.alias(f"{kind}_block_rate"),
        )
    return df.selectExpr(
        "*",
        *(
            f"coalesce(double({sql}), 0) AS {name}"
            for name, sql in _LEXICAL_FEATURES.items()
        ),
    )


def _parse_urls(df: DataFrame) -> DataFrame:
    host, path, query = (
        F.regexp_extract("url", _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    parts = {
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }
    return df.withColumn("url", F.expr("coalesce(url, '')")).withColumns(parts)


def _outcome_if_matched(rule: UrlRule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    outcome = F.struct(
        F.lit(rule.host + rule.path).alias("rule"),
        F.lit(rule.verdict == BLOCK).alias("blocked"),
    )
    return F.when(host_matches & F.col("path").startswith(rule.path), outcome)


def _fold_id() -> Column:
    return F.expr(f"pmod(hash(url), {_NUM_FOLDS})")


def _out_of_fold_suffix_counts(labelled: DataFrame) -> DataFrame:
    """For each suffix and fold, count all URLs (`seen`) and blocked URLs (`blocks`) in the other folds."""
    stack_args = ", ".join(
        f"'{kind}', {suffix}" for kind, suffix in _SUFFIX_EXPRS.items()
    )
    df = labelled.withColumn("fold", _fold_id())
    df = df.selectExpr(
        "blocked",
        "fold",
        f"stack({len(_SUFFIX_EXPRS)}, {stack_args}) AS (kind, suffix)",
    )
    return df.groupBy("kind", "suffix").agg(
        F.array(
            *(F.expr(f"count_if(fold != {fold})") for fold in range(_NUM_FOLDS))
        ).alias("seen"),
        F.array(
            *(
                F.expr(f"count_if(fold != {fold} AND blocked)")
                for fold in range(_NUM_FOLDS)
            )
        ).alias("blocks"),
    )


def _tree_to_sql(debug_lines: Iterator[str]) -> str:
    """Consume the next subtree from a tree's `toDebugString` lines and convert it to SQL."""
    line = next(debug_lines).strip()
    split = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
    if not split:
        return f"{float(line.removeprefix('Predict:'))}D"
    left_sql = _tree_to_sql(debug_lines)
    next(debug_lines)
    return f"IF({FEATURES[int(split[1])]} <= {split[2]}D, {left_sql}, {_tree_to_sql(debug_lines)})"
