"""Language identification using one Bloom filter of character n-grams per language.

The filters are bit-sliced: each slot holds one bit per language, so ANDing an n-gram's slots gives a bitmask of the
languages that contain it. The predicted language is the one that matches the most n-grams in the text, after
correcting for its filter's expected false positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.llm import arrays, texts
from fleetloom.llm.frames import column, stage, with_fields
from fleetloom.operators.keyed import join_summary

UNDETERMINED = "und"

MAX_MODEL_BYTES = 128 << 20
"""Model size limit. The model is collected and broadcast, so exceeding this raises an error."""

_PROBES = 3
_SLOTS_PER_GRAM = 8
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """Bit-sliced Bloom filters: `masks[slot]` has one bit per language, in descending order of training data size."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    longest_gram: int

    def containing(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a bitmask for each n-gram of the languages whose filter contains it."""
        return np.bitwise_and.reduce(
            [
                self.masks.take(slots, axis=0)
                for slots in _slots(ngrams, len(self.masks))
            ]
        )


def train_language_model(
    documents: DataFrame,
    *,
    longest_gram: int = 4,
    min_share: float = 2e-5,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on all documents that have a language label and at least one letter.

    N-grams are extracted from runs of letters, lowercased and padded with a space on each side. Each filter keeps the
    n-grams with a relative frequency of at least `min_share` in its language. This excludes noise from quotations and
    mislabelled texts and caps the filter at 1 / min_share entries regardless of corpus size. Empty input produces a
    model with no languages.
    """
    labelled = documents.select(
        column(language_column).cast("string"), texts.sanitize_text(text_column)
    )
    labelled = labelled.toDF("language", "text").where("language IS NOT NULL")
    counts = labelled.mapInArrow(
        partial(_count_grams, longest_gram), "language string, gram long, n long"
    )
    counts = stage(
        counts.groupBy("language", "gram").agg(F.sum("n").alias("n")), "language-grams"
    )
    totals = counts.groupBy("language").agg(F.sum("n").alias("total"))
    n_slots = 1 << math.ceil(math.log2(_SLOTS_PER_GRAM / min_share))
    if totals.count() * n_slots // 8 > MAX_MODEL_BYTES:
        raise ValueError(
            "There are too many languages for filters of this size; raise min_share."
        )

    def build_filter(table: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[
            np.concatenate(_slots(table["gram"].to_numpy().view(np.uint64), n_slots))
        ] = True
        return table.select(["language", "total"])[:1].append_column(
            "bits", [[np.packbits(bits).tobytes()]]
        )

    frequent = join_summary(counts, totals, ["language"]).where(
        F.col("n") >= min_share * F.col("total")
    )
    filters = frequent.groupBy("language").applyInArrow(
        build_filter, "language string, total long, bits binary"
    )
    filters = sorted(filters.collect(), key=lambda row: (-row.total, row.language))
    masks = np.zeros((n_slots, (len(filters) + 7) // 8), np.uint8)
    fp_rates = np.zeros(len(filters))
    for lang_idx, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[:, lang_idx // 8] |= bits << lang_idx % 8
        fp_rates[lang_idx] = bits.mean() ** _PROBES
    return LanguageModel(
        [row.language for row in filters], masks, fp_rates, longest_gram
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add lang_pred and score, the estimated fraction of the text's n-grams found in the predicted language.

    Prediction uses the full text and no other column. If the text is null or has no letters, or the model has no
    languages, the result is `und` with score 0. Ties go to the language with more training data. All rows are
    preserved, including duplicates, and empty input produces an empty result. No shuffle is required.
    """
    text = texts.sanitize_text(text_column)
    return_schema = "lang_pred string, score double"
    return with_fields(
        documents,
        texts.apply_text_kernel(partial(_predict, model), return_schema, text),
    )


def _slots(ngrams: np.ndarray, n_slots: int) -> list[np.ndarray]:
    step = ngrams >> np.uint64(32) | np.uint64(1)
    return [
        ((ngrams + np.uint64(probe) * step) & np.uint64(n_slots - 1)).view(np.int64)
        for probe in range(_PROBES)
    ]


def _word_grams(
    vocabulary: pa.Array, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram hashes and their source word indices for each n-gram length."""
    space = pa.scalar(" ", vocabulary.type)
    code_points, offsets = texts.code_points(
        pc.binary_join_element_wise(space, space, pc.utf8_lower(vocabulary))
    )
    code_points = texts.map_characters(
        code_points, lambda ch: ord(ch) if ch.isalpha() else _SPACE
    ).view(np.uint64)
    word_ids = arrays.row_numbers(offsets)
    is_letter = code_points != _SPACE
    hashes = arrays.mix_hashes(code_points)
    has_letter = is_letter
    is_contiguous = np.ones(len(code_points), bool)
    for length in range(1, longest + 1):
        starts = np.flatnonzero(has_letter & is_contiguous)
        yield hashes[starts], word_ids[starts]
        hashes = arrays.mix_hashes(hashes[:-1] + code_points[length:])
        has_letter = has_letter[:-1] | is_letter[length:]
        is_contiguous = is_contiguous[:-1] & (
            is_letter[length - 1 : -1] | (length == 1)
        )


def _count_grams(
    longest: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for language, chunk in texts.chunks_by_label(batches):
        words = texts.split_words(chunk)
        word_counts = np.bincount(
            words.codes, np.repeat(texts.training_weights(chunk), words.counts)
        )
        for ngrams, word_ids in _word_grams(words.vocabulary, longest):
            encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
            n = np.bincount(encoded.indices.to_numpy(), word_counts[word_ids]).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(n)),
                    "gram": encoded.dictionary,
                    "n": n,
                }
            )


def _predict(model: LanguageModel, portion: pa.Array) -> pa.Array:
    """Predict each text's language by looking up each distinct word once and summing its counts per text."""
    words = texts.split_words(portion)
    ngrams, word_ids = map(
        np.concatenate, zip(*_word_grams(words.vocabulary, model.longest_gram))
    )
    masks = model.containing(ngrams)

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return arrays.row_sums(
            np.bincount(indices, minlength=len(words.vocabulary))[words.codes],
            words.bounds,
        )

    ngram_counts = count_per_text(word_ids)
    best_lang = np.full(len(portion), len(model.languages))
    best_score = np.full(len(portion), -1.0)
    for lang_idx, fp_rate in enumerate(model.false_positive_rates):
        hits = count_per_text(
            word_ids[(masks[:, lang_idx // 8] >> lang_idx % 8 & 1).view(bool)]
        )
        # Round to whole n-grams so that small differences in filter fill ratio do not break real ties.
        corrected_hits = np.rint(
            np.maximum(hits - fp_rate * ngram_counts, 0) / (1 - fp_rate)
        )
        score = corrected_hits / np.maximum(ngram_counts, 1)
        is_better = (score > best_score) & (ngram_counts > 0)
        best_lang[is_better], best_score[is_better] = lang_idx, score[is_better]
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())
    return arrays.struct_array(
        lang_pred=labels.take(best_lang), score=np.maximum(best_score, 0)
    )
