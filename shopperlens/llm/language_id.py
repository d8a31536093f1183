"""Word-level language identification for mixed-language text, using a conditional random field (CRF).

Each word is scored on hashed affixes, character n-grams and lexicon membership. Learned transitions use neighbouring
words to resolve ambiguity. Labels are only available per document, so training sequences concatenate passages from
different documents to simulate code-switching.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopperlens.errors import DataCheckError
from shopperlens.llm import arrays
from shopperlens.llm.crf import forward_backward
from shopperlens.operators.execution import run_concurrently

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_FEATURE_BITS = 16
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_PASSAGE_CHARS = 160
_PASSAGES_PER_SEQUENCE = 3
_PASSAGES_PER_UPDATE = 240
_EPOCHS, _MIN_UPDATES = 3, 40
_WEIGHT_RATE = 0.1
_TRANSITION_RATE = 0.6
_DECAY = 1e-3
# A task holds one score per word and language, so the chunk size shrinks as the number of languages grows.
_CHUNK_BYTES_TIMES_LANGUAGES = 16 * 2**20

_PREDICTION_DDL = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, last_word: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF feature weights per language and transition weights per language pair. Size does not grow with the corpus."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature indices) for each feature type."""
        padded_text = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
        offsets = arrays.sizes_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4")[
            : offsets[-1]
        ].astype(np.uint64)
        word_indices = arrays.parent_indices(offsets)
        sizes = np.diff(offsets)
        rolling_hashes = np.zeros_like(code_points)
        for width in range(1, _MAX_AFFIX_LENGTH + 2):
            last_chars = code_points[width - 1 :]
            rolling_hashes = (
                rolling_hashes[: len(last_chars)] + last_chars
            ) * arrays.HASH_MULTIPLIER
            if width <= _MAX_NGRAM_LENGTH:
                starts = np.flatnonzero(
                    word_indices[: len(last_chars)] == word_indices[width - 1 :]
                )
            else:
                # Each word is padded with spaces, so its first and last n-grams are its prefix and suffix.
                starts = np.concatenate(
                    [offsets[:-1][sizes >= width], offsets[1:][sizes >= width] - width]
                )
            yield word_indices[starts], _feature_indices(rolling_hashes[starts])
        lexicon_indices = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        yield np.flatnonzero(lexicon_indices >= 0), self.lexicon_features[
            lexicon_indices[lexicon_indices >= 0]
        ]

    def posteriors(self, words: arrays.EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word language probabilities and expected transition counts."""
        scores = np.zeros((len(words.distinct), len(self.languages)), np.float32)
        for word_indices, features in self.features(words.distinct):
            for language, weights in enumerate(self.weights):
                scores[:, language] += np.bincount(
                    word_indices, weights[features], len(scores)
                )
        return forward_backward(scores[words.codes], words.offsets, self.transitions)


def fit_language_model(
    labelled: DataFrame, passages_per_language: int = 1000, lexicon_size: int = 500
) -> LanguageModel:
    """Fit a model on (text, lang) rows, ignoring those with a null language or no letters.

    Each language's lexicon is its `lexicon_size` most frequent words, counted over all its documents. The weights are
    fitted on one passage from each of at most `passages_per_language` distinct texts, sampled by hash.
    """
    valid_df = labelled.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'").selectExpr(
        "string(lang) AS lang", "text"
    )
    text_counts = dict(
        valid_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise DataCheckError(f"The column lang has more than {MAX_LANGUAGES} values.")
    passages, lexicon_entries = run_concurrently(
        lambda: sorted(
            _sample_passages(valid_df, text_counts, passages_per_language).collect()
        ),
        lambda: _build_lexicon(valid_df, lexicon_size).collect(),
    )
    languages = sorted({passage.lang for passage in passages})
    initial_model = LanguageModel(
        languages,
        pa.array([entry.word for entry in lexicon_entries], pa.string()),
        _feature_indices(
            arrays.hash_strings(
                pa.array([entry.langs for entry in lexicon_entries], pa.string())
            )
        ),
        np.zeros((len(languages), 2**_FEATURE_BITS)),
        np.zeros((len(languages), len(languages))),
    )
    labels = np.array([languages.index(passage.lang) for passage in passages])
    return (
        _train_model(
            initial_model, pa.array([passage.text for passage in passages]), labels
        )
        if passages
        else initial_model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone and return (doc_id, lang_pred, score, spans).

    `lang_pred` is the language with the largest expected share of the words, and `score` is that share. Ties are broken
    by sort order. `spans` lists the single-language runs by the zero-based positions of their first and last word,
    with the text split on ASCII whitespace.

    The result is "und", a score of 0 and no spans if the text is null or has no letters, or the model has no languages.
    Texts are not truncated, duplicate rows are preserved, and other columns are ignored. Empty input produces empty
    output.
    """
    return documents.select(
        "doc_id", predict_language(F.col("text"), model).alias("found")
    ).select("doc_id", "found.*")


def predict_language(text: Column, model: LanguageModel) -> Column:
    """Return the (lang_pred, score, spans) of `identify_languages` as a struct column, for filtering without a join."""
    if not model.languages:
        text = F.left(text, F.lit(0))
        model = replace(model, languages=[UNDETERMINED], transitions=np.zeros((1, 1)))
    chunk_bytes = _CHUNK_BYTES_TIMES_LANGUAGES // max(len(model.languages), 4)

    @F.arrow_udf(_PREDICTION_DDL)
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in arrays.rebatch_by_text_size(
            (pa.record_batch({"text": texts}) for texts in batches), chunk_bytes
        ):
            yield pa.record_batch(
                _predict_labels(model, chunk["text"])
            ).to_struct_array()

    return label(F.coalesce(text, F.lit("")))


def _extract_normalized_words(
    texts: pa.Array,
) -> tuple[arrays.EncodedWords, np.ndarray]:
    """Return the words that contain a letter, and their original positions within each text.

    Words are lowercased and stripped of everything except letters and combining marks.
    """
    words = arrays.split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\p{L}\p{M}]+", ""
    ).dictionary_encode()
    codes = normalized.indices.to_numpy()[words.codes]
    has_letter = pc.match_substring_regex(normalized.dictionary, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    valid_indices = np.flatnonzero(has_letter[codes])
    offsets = np.searchsorted(valid_indices, words.offsets)
    return (
        arrays.EncodedWords(normalized.dictionary, codes[valid_indices], offsets),
        valid_indices - words.offsets[arrays.parent_indices(offsets)],
    )


def _predict_labels(model: LanguageModel, texts: pa.Array) -> dict:
    words, positions = _extract_normalized_words(texts)
    probs, _ = model.posteriors(words)
    text_indices = arrays.parent_indices(words.offsets)
    lengths = np.diff(words.offsets)
    shares = np.stack(
        [np.bincount(text_indices, column, len(texts)) for column in probs.T]
    ) / np.maximum(lengths, 1)
    languages = pa.array([*model.languages, UNDETERMINED])

    word_labels = probs.argmax(axis=1)
    span_offsets = arrays.run_offsets(text_indices, word_labels)
    span_fields = [
        languages.take(word_labels[span_offsets[:-1]]),
        positions[span_offsets[:-1]],
        positions[span_offsets[1:] - 1],
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["lang", "first_word", "last_word"])
    return {
        "lang_pred": languages.take(
            np.where(lengths > 0, shares.argmax(axis=0), len(model.languages))
        ),
        "score": shares.max(axis=0).clip(0, 1),
        "spans": arrays.as_lists(spans, np.searchsorted(span_offsets, words.offsets)),
    }


def _feature_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)


def _limit_per_language(df: DataFrame, limit: int, *order_by) -> DataFrame:
    """Return the first `limit` rows per language.

    Spark applies this limit in every task before the shuffle, so a common language does not become a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _sample_passages(
    df: DataFrame, text_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` passages per language, from the texts with the lowest hashes.

    `text_counts` sets a per-language threshold that prefilters hashes far too high to be selected.
    """
    start = (
        f"int(1 + pmod(xxhash64(text), greatest(length(text) - {_PASSAGE_CHARS}, 1)))"
    )
    passage = f"substring(text, {start}, {_PASSAGE_CHARS}) AS text"
    hashed = df.selectExpr(
        "lang", f"(xxhash64(text) >>> 11) / {2**53} AS draw", passage
    )
    thresholds = (
        F.when(F.col("lang") == language, (2 * sample_size + 20) / count)
        for language, count in text_counts.items()
    )
    candidates = hashed.filter(
        F.col("draw") < F.coalesce(*thresholds, F.lit(1.0))
    ).distinct()
    return _limit_per_language(candidates, sample_size, "draw").select(
        "draw", "lang", "text"
    )


def _build_lexicon(df: DataFrame, size: int) -> DataFrame:
    """Return each language's most frequent words, with the `langs` whose lexicons contain each word."""
    counts = df.mapInArrow(_count_words, "lang string, word string, n long")
    totals = counts.groupBy("lang", "word").agg(F.expr("sum(n) AS n"))
    top_words = _limit_per_language(totals, size, F.desc("n"), "word")
    return top_words.groupBy("word").agg(
        F.expr("to_json(sort_array(collect_list(lang))) AS langs")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.rebatch_by_text_size(batches, _CHUNK_BYTES_TIMES_LANGUAGES):
        for language in chunk["lang"].unique():
            words, _ = _extract_normalized_words(
                chunk["text"].filter(pc.equal(chunk["lang"], language))
            )
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            columns = {
                "lang": pa.repeat(language, len(counts)),
                "word": words.distinct,
                "n": counts,
            }
            yield pa.record_batch(columns).filter(counts > 0)


def _train_model(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """Maximise the conditional likelihood of concatenated passages using AdaGrad with a small weight decay."""
    rng = np.random.default_rng(0)
    param_groups = [
        (model.weights, _WEIGHT_RATE),
        (model.transitions, _TRANSITION_RATE),
    ]
    squared_grad_sums = [np.ones_like(params) for params, _ in param_groups]
    for _ in range(max(_MIN_UPDATES, _EPOCHS * len(labels) // _PASSAGES_PER_UPDATE)):
        batch_indices = rng.integers(len(labels), size=_PASSAGES_PER_UPDATE)
        words, _ = _extract_normalized_words(passages.take(batch_indices))
        word_labels = np.repeat(labels[batch_indices], np.diff(words.offsets))
        sequences = words._replace(offsets=words.offsets[::_PASSAGES_PER_SEQUENCE])
        for (params, learning_rate), squared_grad_sum, gradient in zip(
            param_groups,
            squared_grad_sums,
            _compute_gradients(model, sequences, word_labels),
        ):
            squared_grad_sum += gradient**2
            params += (
                learning_rate * gradient / np.sqrt(squared_grad_sum) - _DECAY * params
            )
    return model


def _compute_gradients(
    model: LanguageModel, words: arrays.EncodedWords, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and transition gradients, computed as observed minus expected counts."""
    probs, expected = model.posteriors(words)
    word_indices, features = map(np.concatenate, zip(*model.features(words.distinct)))
    feature_gradients = np.empty_like(model.weights)
    for language, language_probs in enumerate(probs.T):
        errors = np.bincount(
            words.codes, (labels == language) - language_probs, len(words.distinct)
        )
        feature_gradients[language] = np.bincount(
            features, errors[word_indices], 2**_FEATURE_BITS
        )

    transition_starts = np.flatnonzero(
        np.diff(arrays.parent_indices(words.offsets)) == 0
    )
    observed = np.zeros_like(expected)
    np.add.at(observed, (labels[transition_starts], labels[transition_starts + 1]), 1)
    return feature_gradients, observed - expected
