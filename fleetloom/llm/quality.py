"""Quality filters that compare a document's character and word distributions with per-language reference profiles.

Profiles are built from the corpus itself, in a single pass over the documents that pass the base rules. Each holds
the median share of every character class, which is robust to junk documents, and the relative frequencies of the
words repeated in the most documents, which barely change even if one text is duplicated a million times.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetloom.llm import arrays, texts
from fleetloom.llm.frames import column, stage, unique_column_name, with_fields
from fleetloom.operators.keyed import join_summary
from fleetloom.workspace import collect_at_most

CHARACTER_CLASSES = (
    "white space",
    "letter",
    "capital",
    "digit",
    "prose punctuation",
    "other punctuation",
    "symbol",
)
PROSE_PUNCTUATION = ".,;:'\"()-?¿«»‘’“”„–—、。，"

MAX_LANGUAGES = 2000
"""The reference profiles are sent to every task, so exceeding this limit raises an error."""

_SHARE_STEPS = 1000
_REPEAT_WINDOW = 5
_COUNTS_SCHEMA = pa.schema(
    dict.fromkeys(("language", "word"), pa.string())
    | dict.fromkeys(("char_class", "share", "documents", "weight"), pa.int64())
)
_METRICS_SCHEMA = "n_words long, word_chars long, n_repeat_words long, char_distance double, word_distance double"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for a document's distance to the nearest reference profile.

    Distances are base-2 Jensen-Shannon distances, from 0 to 1. To allow for sampling noise in a text of n words, the
    threshold on the squared distance is max_distance ** 2 + allowance / n. Each distance check is skipped for texts
    with fewer words than its `*_guard_words` setting.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    char_guard_words: int = 20
    max_char_distance: float = 0.15
    char_allowance: float = 3.5
    word_guard_words: int = 50
    max_word_distance: float = 0.25
    word_allowance: float = 5.0

    def base_failed(
        self, n_words: Column | np.ndarray, n_repeat_words: Column | np.ndarray
    ) -> Column | np.ndarray:
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


class ReferenceProfile(NamedTuple):
    """Expected distributions for one language. The last `word_shares` entry covers words not in `common_words`."""

    char_shares: np.ndarray
    common_words: list[str]
    word_shares: np.ndarray


def build_reference_profiles(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    n_common_words: int = 32,
    min_documents: int = 10,
    text_column: str = "text",
    language_column: str = "lang",
) -> dict[str | None, ReferenceProfile]:
    """Build a profile for each language, including null, in which at least `min_documents` pass the base rules."""
    labelled = documents.select(
        column(language_column).cast("string"), texts.sanitize_text(text_column)
    )
    counts = labelled.toDF("language", "text").mapInArrow(
        partial(_count_reference_stats, rules), from_arrow_schema(_COUNTS_SCHEMA)
    )
    sums = (F.sum(name).alias(name) for name in ("documents", "weight"))
    counts = stage(
        counts.groupBy("language", "word", "char_class", "share").agg(*sums),
        "language-tallies",
    )

    def median_share(class_index: int) -> Column:
        return F.percentile(
            F.when(F.col("char_class") == class_index, F.col("share")),
            0.5,
            F.col("documents"),
        )

    n_classes = len(CHARACTER_CLASSES)
    profiles = counts.where("share IS NOT NULL").groupBy("language")
    median_shares = F.array(*map(median_share, range(n_classes))).alias("medians")
    profiles = profiles.agg(F.sum("documents").alias("n"), median_shares)
    profiles = profiles.where(F.col("n") >= min_documents * n_classes).drop("n")
    medians = dict(collect_at_most(profiles, MAX_LANGUAGES, "languages"))

    words = counts.where("word IS NOT NULL")
    rank = F.row_number().over(
        Window.partitionBy("language").orderBy(F.desc("documents"), "word")
    )
    top_words = (
        words.where("word != '' AND documents > 1")
        .withColumn("place", rank)
        .where(F.col("place") <= n_common_words)
    )
    totals = words.groupBy("language").agg(F.sum("weight").alias("total"))
    common_words = defaultdict(list)
    for row in (
        join_summary(
            top_words, join_summary(totals, profiles, ["language"]), ["language"]
        )
        .sort("word")
        .collect()
    ):
        common_words[row.language].append((row.word, row.weight / row.total))

    def build_profile(language: str | None) -> ReferenceProfile:
        char_shares = np.array(medians[language]) + 1e-9
        common_shares = [share for _, share in common_words[language]]
        word_shares = np.array([*common_shares, max(0.0, 1 - sum(common_shares))])
        return ReferenceProfile(
            char_shares / char_shares.sum(),
            [word for word, _ in common_words[language]],
            word_shares,
        )

    return {language: build_profile(language) for language in medians}


def assess_quality(
    documents: DataFrame,
    references: Mapping[str | None, ReferenceProfile] | None = None,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Add quality metrics and flags to `documents`. If `references` is omitted, they are built from `documents`.

    n_words, word_chars   number of words (delimited by ASCII whitespace) and their total characters
    n_symbols             number of characters in the set #*$%&|<>
    n_dup_lines           number of non-blank lines that duplicate an earlier line
    n_repeat_words        number of words covered by a 5-gram that occurs more than once in the text
    char_distance, word_distance   distance to the nearest profile; null below `*_guard_words` or with no profiles
    base_failed           too few words, or too many repeated words
    kept                  passes both the base rules and the distance thresholds

    Distances use the nearest profile, so a wrong or null language label is harmless. Documents whose non-null language
    has no profile are checked against the base rules only. Null or blank texts have no words and fail, and long texts
    are not truncated. All rows are returned, including duplicates, and empty input returns an empty result.
    """
    if references is None:
        references = build_reference_profiles(
            documents, rules, text_column=text_column, language_column=language_column
        )
    text = texts.sanitize_text(text_column)
    language = column(language_column).cast("string")
    metrics_column = unique_column_name(documents, "measures")
    kernel = partial(_compute_metrics, list(references.values()), rules)
    scored = documents.withColumn(
        metrics_column, texts.apply_text_kernel(kernel, _METRICS_SCHEMA, text)
    )
    metrics = F.col(metrics_column)

    def exceeds_threshold(name: str, max_distance: float, allowance: float) -> Column:
        return F.coalesce(
            (metrics[name] ** 2 - max_distance**2) * metrics["n_words"] > allowance,
            F.lit(False),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(texts.WORD))
    base_failed = rules.base_failed(metrics["n_words"], metrics["n_repeat_words"])
    check_distances = language.isNull() | language.isin(
        [name for name in references if name is not None]
    )
    is_char_outlier = exceeds_threshold(
        "char_distance", rules.max_char_distance, rules.char_allowance
    )
    is_word_outlier = exceeds_threshold(
        "word_distance", rules.max_word_distance, rules.word_allowance
    )
    outputs = F.struct(
        *(metrics[name].alias(name) for name in ("n_words", "word_chars")),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines)))
        .cast("long")
        .alias("n_dup_lines"),
        *(
            metrics[name].alias(name)
            for name in ("n_repeat_words", "char_distance", "word_distance")
        ),
        base_failed.alias("base_failed"),
        (~base_failed & ~(check_distances & (is_char_outlier | is_word_outlier))).alias(
            "kept"
        ),
    )
    return with_fields(scored, outputs).drop(metrics_column)


def filter_by_quality(documents: DataFrame, *args, **options) -> DataFrame:
    """Return the rows that pass `assess_quality`, unchanged."""
    row_column = unique_column_name(documents, "row")
    return (
        assess_quality(
            documents.withColumn(row_column, F.struct("*")), *args, **options
        )
        .where("kept")
        .select(f"{row_column}.*")
    )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return the base-2 Jensen-Shannon distance between each row of counts and the `reference` distribution."""
    shares = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)

    def entropy(p: np.ndarray) -> np.ndarray:
        return -(p * np.log2(np.where(p > 0, p, 1))).sum(axis=-1)

    return np.sqrt(
        np.clip(
            entropy((shares + reference) / 2)
            - (entropy(shares) + entropy(reference)) / 2,
            0,
            1,
        )
    )


def _character_class(character: str) -> int:
    category = unicodedata.category(character)
    if character in " \t\n\x0b\x0c\r":
        name = "white space"
    elif character in PROSE_PUNCTUATION or category == "Zs":
        name = "prose punctuation"
    elif category in ("Lu", "Lt"):
        name = "capital"
    else:
        name = {
            "L": "letter",
            "M": "letter",
            "N": "digit",
            "P": "other punctuation",
        }.get(category[0], "symbol")
    return CHARACTER_CLASSES.index(name)


def _class_histograms(portion: pa.Array) -> np.ndarray:
    code_points, offsets = texts.code_points(portion)
    classes = texts.map_characters(code_points, _character_class)
    return arrays.row_histograms(
        arrays.row_numbers(offsets), classes, len(portion), len(CHARACTER_CLASSES)
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and trim prose punctuation, replacing non-alphabetic words with an empty string."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), PROSE_PUNCTUATION)
    return pc.if_else(pc.utf8_is_alpha(trimmed), trimmed, "")


def _count_reference_stats(
    rules: QualityRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, chunk in texts.chunks_by_label(batches):
        words = texts.split_words(chunk)
        is_valid = ~rules.base_failed(words.counts, _count_repeated_words(words)) & (
            words.counts > 0
        )
        for columns in (
            _count_words(words, texts.training_weights(chunk) * is_valid),
            _count_class_shares(chunk, is_valid),
        ):
            n_rows = len(columns["documents"])
            null_columns = {
                field.name: pa.nulls(n_rows, field.type) for field in _COUNTS_SCHEMA
            }
            yield pa.record_batch(
                null_columns | columns | {"language": pa.repeat(language, n_rows)},
                _COUNTS_SCHEMA,
            )


def _count_words(words: texts.TokenizedTexts, weights: np.ndarray) -> dict:
    """Return each word's weighted count (`weight`) and the number of positive-weight `documents` that repeat it."""
    terms = _normalize_words(words.vocabulary).dictionary_encode()
    codes = terms.indices.to_numpy()[words.codes]
    rows = arrays.row_numbers(words.bounds)
    n_terms = len(terms.dictionary)
    occurrences = np.sort((rows * n_terms + codes)[weights[rows] > 0])
    is_repeat = np.append(False, occurrences[1:] == occurrences[:-1])
    return {
        "word": terms.dictionary.cast(pa.string()),
        "documents": np.bincount(
            occurrences[1:][is_repeat[1:] & ~is_repeat[:-1]] % n_terms,
            minlength=n_terms,
        ),
        "weight": np.bincount(codes, weights[rows], n_terms).astype(np.int64),
    }


def _count_class_shares(portion: pa.Array, is_valid: np.ndarray) -> dict:
    """Count the valid documents by character class and quantized share."""
    class_counts = _class_histograms(portion)[is_valid]
    bins = np.rint(
        class_counts * _SHARE_STEPS / class_counts.sum(axis=1, keepdims=True)
    ).astype(np.int64)
    keys, doc_counts = np.unique(
        bins + np.arange(class_counts.shape[1]) * (_SHARE_STEPS + 1), return_counts=True
    )
    return {
        "char_class": keys // (_SHARE_STEPS + 1),
        "share": keys % (_SHARE_STEPS + 1),
        "documents": doc_counts,
    }


def _count_repeated_words(words: texts.TokenizedTexts) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    counts = np.zeros(len(words.counts), np.int64)
    for row, hashes in enumerate(texts.window_hashes(words, _REPEAT_WINDOW)):
        sorted_hashes = np.sort(hashes)
        if len(
            duplicates := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        ):
            starts = np.flatnonzero(np.isin(hashes, duplicates))
            counts[row] = (
                _REPEAT_WINDOW + np.minimum(np.diff(starts), _REPEAT_WINDOW).sum()
            )
    return counts


def _compute_metrics(
    references: list[ReferenceProfile], rules: QualityRules, portion: pa.Array
) -> pa.Array:
    words = texts.split_words(portion)
    class_counts = _class_histograms(portion)
    terms = _normalize_words(words.vocabulary)
    rows = arrays.row_numbers(words.bounds)
    char_distance = word_distance = np.full(len(portion), np.nan)
    for char_shares, common_words, word_shares in references:
        bins = (
            pc.index_in(terms, pa.array(common_words, terms.type))
            .fill_null(len(common_words))
            .to_numpy()
        )
        histograms = arrays.row_histograms(
            rows, bins[words.codes], len(portion), len(word_shares)
        )
        char_distance = np.fmin(
            char_distance, jensen_shannon_distance(class_counts, char_shares)
        )
        word_distance = np.fmin(
            word_distance, jensen_shannon_distance(histograms, word_shares)
        )
    return arrays.struct_array(
        n_words=words.counts,
        word_chars=class_counts.sum(axis=1)
        - class_counts[:, CHARACTER_CLASSES.index("white space")],
        n_repeat_words=_count_repeated_words(words),
        char_distance=pa.array(
            char_distance,
            mask=np.isnan(char_distance) | (words.counts < rules.char_guard_words),
        ),
        word_distance=pa.array(
            word_distance,
            mask=np.isnan(word_distance) | (words.counts < rules.word_guard_words),
        ),
    )
