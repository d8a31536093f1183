"""Fuzzy line deduplication across a corpus, using only DataFrame operations.

1. Normalise each line to lowercase words without punctuation, and merge exact duplicates.
2. Compute a SimHash for each distinct line and split it into blocks. Lines that share a block are candidates. This only
   finds lines with nearly the same words, and at least four of them, so lines are also hashed into character n-gram
   LSH tables. Lines that share an LSH bucket are candidates too, unless their sketches fail the Hamming filter.
3. Link candidates whose edit similarity meets the threshold.
4. Keep the first occurrence in each connected component, ordered by (doc_id, line number).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopperlens.llm.components import connected_components
from shopperlens.llm.edit_similarity import (
    is_edit_similar,
    passes_length_filter,
    within_distance,
)
from shopperlens.llm.frames import (
    Materializer,
    let,
    deduplicate_by_id,
    checkpoint_and_release,
    unique_column_name,
    working_tables,
)
from shopperlens.llm.gram_tables import (
    passes_hamming_filter,
    is_first_shared_bucket,
    assign_lsh_buckets,
    sample_ngrams,
    build_sketch,
    bucket_ngram_width,
)
from shopperlens.llm.simhash import (
    SimHash,
    compute_fingerprints,
    has_word,
    normalised_text,
)
from shopperlens.operators.execution import setting

# The n-gram tables are shuffled in batches, so that only one batch is on disk at a time.
_TABLE_BATCHES = 4
# A line up to this length is smaller than its n-gram sample, so its full text is shuffled and verified in the bucket.
_MAX_SHORT_TEXT_LENGTH = 64
# The driver tracks every task and file, so intermediate tables are coalesced according to the line count.
_LINES_PER_FILE = 25_000
_FILTER_FEATURES = ("length", "sketch", "short_text", "sample")


def remove_repeated_lines(
    documents: DataFrame,
    percent: int = 80,
    simhash: SimHash = SimHash(),
    count_as: str = "lines_removed",
    tile_lines: int = 512,
) -> DataFrame:
    """Remove duplicate and near-duplicate lines from `text`, and store the number removed in the `count_as` column.

    Candidates are linked if their edit similarity is at least `percent`. Edit similarity is one minus the Levenshtein
    distance of the normalised lines divided by the longer line's length. Large buckets are compared in tiles of about
    `tile_lines` by `tile_lines` lines, which does not affect the result.

    Lines are split on "\\n" and may have any length. Blank and punctuation-only lines are kept, a null text stays null,
    and a text with all its lines removed becomes empty. Rows are deduplicated by `doc_id`, keeping the smallest text,
    and rows with a null `doc_id` are dropped. Other columns pass through; an existing `count_as` column is overwritten.
    """
    if (
        documents.groupBy("doc_id")
        .count()
        .filter("count > 1 OR doc_id IS NULL")
        .count()
    ):
        documents = deduplicate_by_id(documents, "doc_id", "text")
    with working_tables(documents.sparkSession, "lines") as materialize:
        lines = materialize(_distinct_lines(documents))
        num_files = max(
            lines.count() // _LINES_PER_FILE,
            2 * documents.sparkSession.sparkContext.defaultParallelism,
        )
        component_mappings = _cluster_lines(
            lines,
            percent,
            simhash,
            tile_lines,
            lambda df: materialize(df.coalesce(num_files)),
        )
        first_occurrences = reduce(
            _first_line_per_component, component_mappings, lines.select("id", "line")
        )
        retained_lines = first_occurrences.groupBy("line.doc_id").agg(
            F.collect_list("line.number")
        )
        return _filter_document_lines(
            documents,
            checkpoint_and_release(retained_lines.coalesce(num_files)),
            count_as,
        )


def _distinct_lines(documents: DataFrame) -> DataFrame:
    """Return each distinct normalised `text` with its `id`, first occurrence (`line`), `length` and `short_text`."""
    lines = documents.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (number, raw)"
    )
    lines = lines.filter(has_word(F.col("raw"))).select(
        "doc_id", "number", normalised_text(F.col("raw")).alias("text")
    )
    distinct = lines.groupBy("text").agg(F.expr("min(struct(doc_id, number)) AS line"))
    with_length = distinct.selectExpr(
        "*", "monotonically_increasing_id() AS id", "length(text) AS length"
    )
    return with_length.selectExpr(
        "*", f"IF(length <= {_MAX_SHORT_TEXT_LENGTH}, text, NULL) AS short_text"
    )


def _cluster_lines(
    lines: DataFrame,
    percent: int,
    simhash: SimHash,
    tile_lines: int,
    materialize: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Cluster lines in two passes and return the (node, component) mapping from each.

    The first pass builds components by comparing each line with the leaders of its buckets. The second merges those
    components, comparing only pairs that could still connect two of them. The result is the same as comparing all
    candidate pairs, regardless of which lines are leaders.
    """
    texts = lines.select("id", "text")
    samples = materialize(
        sample_ngrams(lines.drop("line"), percent).withColumn(
            "sketch", build_sketch("sample")
        )
    )
    members = _bucket_members(texts, samples, simhash, materialize)
    features = _build_filter_features(lines, samples)

    leader_features = features.selectExpr(
        "id AS other", "width", *_alias_as_other(*_FILTER_FEATURES)
    )
    pairs = (
        members.selectExpr("id", "leader AS other", "width")
        .distinct()
        .join(features.hint("merge"), ["id", "width"])
    )
    candidates = (
        pairs.join(leader_features.hint("merge"), ["other", "width"])
        .filter(_passes_prefilter(percent))
        .select("id", "other")
    )
    groups = connected_components(
        materialize(_verify_pairs(materialize(candidates.distinct()), texts, percent))
    )

    unresolved_members = materialize(
        _multi_component_members(members, features, groups, tile_lines)
    )
    return groups, connected_components(
        _find_component_links(unresolved_members, texts, percent, materialize)
    )


def _bucket_members(
    texts: DataFrame, samples: DataFrame, simhash: SimHash, materialize: Materializer
) -> DataFrame:
    """Return (bucket, id, leader, width) for every bucket member except the leader, which has the smallest id.

    SimHash buckets have a width of 0.
    """

    def assign_leaders(bucketed: DataFrame, width: Column) -> DataFrame:
        # Most buckets hold one line, so map-side aggregation saves nothing. A window reads the shuffle only once.
        bucketed = bucketed.withColumn(
            "leader", F.min("id").over(Window.partitionBy("bucket"))
        )
        return materialize(
            bucketed.filter("id != leader").select(
                "bucket", "id", "leader", width.alias("width")
            )
        )

    fingerprints = compute_fingerprints(
        texts.toDF("doc_id", "text"), simhash, normalised=True
    )
    blocks = fingerprints.select(
        F.col("line.doc_id").alias("id"), F.explode(simhash.buckets()).alias("bucket")
    ).dropna()
    batches = (
        assign_lsh_buckets(samples, batch, _TABLE_BATCHES)
        for batch in range(_TABLE_BATCHES)
    )
    return reduce(
        DataFrame.unionByName,
        (assign_leaders(batch, bucket_ngram_width("bucket")) for batch in batches),
        assign_leaders(blocks, F.lit(0)),
    )


def _build_filter_features(lines: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the compact features used to prefilter candidate pairs, one row per (id, width)."""
    ngram_features = samples.drop("tables").withColumn(
        "sample", F.expr("IF(short_text IS NULL, sample, NULL)")
    )
    return ngram_features.unionByName(
        lines.selectExpr("id", "0 AS width", "length", "short_text"),
        allowMissingColumns=True,
    )


def _alias_as_other(*names: str) -> list[str]:
    return [f"{name} AS other_{name}" for name in names]


def _passes_prefilter(percent: int) -> Column:
    """Check a pair against the length and Hamming filters. For two short lines, also verify the edit distance."""
    lengths_compatible = passes_length_filter(
        F.col("length"), F.col("other_length"), percent
    )
    short_texts_match = within_distance(
        F.col("short_text"), F.col("other_short_text"), percent
    )
    return (
        lengths_compatible
        & passes_hamming_filter("sketch", "other_sketch")
        & F.coalesce(short_texts_match, F.lit(True))
    )


def _multi_component_members(
    members: DataFrame, features: DataFrame, groups: DataFrame, tile_lines: int
) -> DataFrame:
    """Return the members of multi-component buckets, with filter features and tile grid size (`rows`, `columns`)."""
    with_components = _with_component(members.drop("leader"), groups).repartition(
        "bucket"
    )
    with_counts = with_components.withColumn(
        "size", F.count("*").over(Window.partitionBy("bucket", "component"))
    )
    bucket_window = Window.partitionBy("bucket")
    with_counts = with_counts.withColumns(
        {
            "total": F.count("*").over(bucket_window),
            "most": F.max(F.struct("size", "component")).over(bucket_window),
        }
    )
    unresolved_members = with_counts.filter("size < total").selectExpr(
        *("bucket", "id", "width", "component", "most.component AS largest"),
        f"ceil(total / {tile_lines}) AS rows",
        f"ceil((total - most.size) / {tile_lines}) AS columns",
    )
    return unresolved_members.join(features.hint("merge"), ["id", "width"]).drop(
        "width"
    )


def _find_component_links(
    members: DataFrame, texts: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    """Return the component pairs linked in any bucket. A bucket's largest component is never joined with itself.

    Candidate pairs are never materialised. The text of each line with a candidate in a tile is shuffled to that tile
    once, and pairs are verified in the join. Long lines that collide in several tables are verified only in the first.
    """

    def assign_tiles(
        lines: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        """Hash each line to one row or column of its bucket's tile grid and replicate it to every tile there."""
        tile_indices = F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        return lines.withColumn(
            hash_axis, F.pmod(F.xxhash64("id"), hash_axis)
        ).withColumn(replicate_axis, tile_indices)

    tile_keys = ["bucket", "rows", "columns"]
    lines = assign_tiles(members, "rows", "columns")
    minority_lines = assign_tiles(
        members.filter("component != largest"), "columns", "rows"
    )
    minority_lines = minority_lines.selectExpr(
        "id AS other",
        "component AS outside",
        *_alias_as_other(*tile_keys, *_FILTER_FEATURES),
    )
    candidate_conditions = [
        *(F.expr(f"{key} = other_{key}") for key in tile_keys),
        F.expr("component = largest OR component < outside"),
        _passes_prefilter(percent),
        is_first_shared_bucket("bucket", "sample", "other_sample"),
    ]
    minority_lines = materialize(
        minority_lines.join(lines.hint("merge"), candidate_conditions, "left_semi")
    )
    lines = materialize(
        lines.join(minority_lines.hint("merge"), candidate_conditions, "left_semi")
    )

    lines, minority_lines = _with_text(lines, texts, "id", "text"), _with_text(
        minority_lines, texts, "other", "other_text"
    )
    link_conditions = [
        *candidate_conditions,
        is_edit_similar(F.col("text"), F.col("other_text"), percent),
    ]
    links = lines.join(minority_lines.hint("merge"), link_conditions)
    # Tiles are small but CPU-intensive, so AQE partition coalescing would concentrate the comparisons in a few tasks.
    with setting(
        links.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        return materialize(links.select("component", "outside").distinct())


def _verify_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    text_pairs = _with_text(
        _with_text(pairs, texts, "id", "text"), texts, "other", "other_text"
    )
    return text_pairs.filter(
        is_edit_similar(F.col("text"), F.col("other_text"), percent)
    ).select(*pairs.columns)


def _with_text(
    lines: DataFrame, texts: DataFrame, id_column: str, output_column: str
) -> DataFrame:
    """Join each line to its text. The column is aliased after the join so that two joins reuse one `texts` shuffle."""
    joined = lines.alias("lines").join(
        texts.alias("texts").hint("merge"), F.expr(f"lines.{id_column} = texts.id")
    )
    return joined.select("lines.*", F.col("texts.text").alias(output_column))


def _with_component(lines: DataFrame, groups: DataFrame) -> DataFrame:
    joined = lines.join(
        groups.withColumnRenamed("node", "id").hint("shuffle_hash"), "id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "id"))


def _first_line_per_component(lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one (id, line) row per component, containing the component id and its earliest line."""
    return (
        _with_component(lines, groups)
        .groupBy(F.col("component").alias("id"))
        .agg(F.expr("min(line) AS line"))
    )


def _filter_document_lines(
    documents: DataFrame, retained_lines: DataFrame, count_as: str
) -> DataFrame:
    """Remove every line that contains a word, unless `retained_lines` lists its number for that document."""
    indices_column = unique_column_name(documents, "numbers")

    def get_complement_indices(lines: Column) -> Column:
        return F.array_except(
            F.sequence(F.lit(0), F.array_size(lines) - 1),
            F.coalesce(indices_column, F.array()),
        )

    def get_indices_to_remove(lines: Column) -> Column:
        return F.filter(get_complement_indices(lines), lambda i: has_word(lines[i]))

    def join_remaining_lines(lines: Column) -> Column:
        return F.array_join(
            F.transform(get_complement_indices(lines), lambda i: lines[i]), "\n"
        )

    joined = documents.join(
        retained_lines.toDF("doc_id", indices_column).hint("shuffle_hash"),
        "doc_id",
        "left",
    )
    # Emit the indices to remove through a generator (explode) so that a downstream filter does not recompute them.
    joined = joined.withColumn(
        indices_column,
        F.explode(F.array(let(F.split("text", "\n"), get_indices_to_remove))),
    )
    removed_count = F.coalesce(F.array_size(indices_column), F.lit(0)).cast("long")
    text = F.when(removed_count == 0, F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )
    return joined.withColumns({"text": text, count_as: removed_count}).drop(
        indices_column
    )
