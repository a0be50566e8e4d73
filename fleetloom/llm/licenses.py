"""Detect license names and notices in text by n-gram diagonal voting, using only built-in Spark functions.

Each word n-gram is hashed and joined to an index of template n-grams. A match votes for a diagonal: its position in
the text minus its position in the template. An exact copy puts all its votes on one diagonal, while insertions and
deletions shift later votes to a nearby one, so nearby diagonals are merged before the span is verified.
Only the matches are shuffled, never the texts.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetloom.functions.columns import evaluate_once
from fleetloom.llm.frames import column
from fleetloom.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from fleetloom.llm.texts import row_key, sanitize_text

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
"""Matches a run of ASCII letters, ASCII digits and non-ASCII characters."""

# The templates are broadcast, so exceeding these limits raises an error.
MAX_TEMPLATE_WORDS = 20_000
MAX_INDEX_WORDS = 1_000_000

_FIRST_SYMBOL = 0x1000
_UNKNOWN_WORD_SYMBOL = "?"


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    gram_words: int = 3,
    max_drift: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per template match, with id, template, label, first_word, last_word and similarity.

    Word positions are zero-based, and matching is case-insensitive for ASCII letters. Similarity is
    1 - word edit distance / max(span length, template length), where a word outside every matching n-gram counts as
    an edit. Up to `max_drift` consecutive words, capped at a fifth of the template, may be inserted or deleted.

    Null and empty texts produce no spans, and long texts are not truncated. Spans from duplicate rows are
    deduplicated; ids may be null or non-unique. Other columns are ignored, and empty input returns an empty result.
    """
    spans = _match_spans(
        documents, templates, gram_words, max_drift, id_column, text_column
    )
    return spans.select(F.col("row.id").alias(id_column), *spans.drop("row").columns)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_templates: Sequence[LicenseTemplate] = BASE_PHRASES,
    *,
    gram_words: int = 3,
    max_drift: int = 8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Aggregate the `find_license_spans` matches into one row per input row, including duplicates.

    Returns the id, n_words and a summary of the `base_templates` matches: n_base (span count), first_word and
    last_word (minimum and maximum start position, or null) and base_labels. `labels` and `score` (highest similarity,
    or 0) cover all templates. Labels are distinct, sorted and comma-separated, or an empty string if nothing matches.
    """
    spans = _match_spans(
        documents,
        [*base_templates, *templates],
        gram_words,
        max_drift,
        id_column,
        text_column,
    )
    is_base = F.col("template").isin([template.name for template in base_templates])
    span_summary = spans.groupBy("row").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_base, F.col("first_word"))).alias("last_word"),
        F.collect_set(F.when(is_base, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = F.regexp_count(
        F.coalesce(column(text_column), F.lit("")), F.lit(WORD)
    ).cast("long")
    word_counts = documents.select(
        row_key(id_column, text_column).alias("row"), n_words.alias("n_words")
    )
    return word_counts.join(span_summary.hint("rebalance"), "row", "left").select(
        F.col("row.id").alias(id_column),
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *(
            F.concat_ws(",", F.sort_array(name)).alias(name)
            for name in ("base_labels", "labels")
        ),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def _match_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    gram_words: int,
    max_drift: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    templates = list(dict.fromkeys(templates))
    lengths = [len(re.findall(WORD, template.text)) for template in templates]
    if (
        not lengths
        or min(lengths) < 1
        or max(lengths) > MAX_TEMPLATE_WORDS
        or sum(lengths) > MAX_INDEX_WORDS
    ):
        raise ValueError(
            f"Templates need 1 to {MAX_TEMPLATE_WORDS:,} words each and {MAX_INDEX_WORDS:,} at most."
        )
    # A template shorter than `gram_words` is indexed as a single n-gram of its own length.
    widths = sorted({min(length, gram_words) for length in lengths})
    templates_df = _template_table(documents.sparkSession, templates)

    index = _explode_ngrams(templates_df, ["number", "symbols"], widths)
    index = index.where(
        F.col("width") == F.least(F.length("symbols"), F.lit(gram_words))
    ).select(
        "hash",
        "number",
        F.col("place").alias("template_place"),
        F.substring("symbols", F.col("place") + 1, F.col("width")).alias("gram"),
        F.least(F.lit(max_drift), F.floor(F.length("symbols") / 5)).alias("drift"),
        _gram_text(widths).alias("template_words"),
    )
    tokenized = documents.select(
        row_key(id_column, text_column).alias("row"),
        _split_words(sanitize_text(text_column)).alias("words"),
    )
    matches = _explode_ngrams(tokenized, ["row"], widths).join(
        F.broadcast(index), "hash"
    )
    matches = matches.where(_gram_text(widths) == F.col("template_words"))
    return _verify_spans(
        _merge_diagonals(matches).join(
            F.broadcast(templates_df.drop("words")), "number"
        )
    )


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )


def _template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Build a DataFrame of numbered templates with their words and `symbols`, a one-character-per-word encoding."""
    fields = [
        F.lit([getattr(template, name) for template in templates]).alias(name)
        for name in LicenseTemplate._fields
    ]
    numbered = spark.range(1, numPartitions=1).select(
        F.posexplode(F.arrays_zip(*fields)).alias("number", "given")
    )
    tokenized = evaluate_once(
        numbered.select("number", "given.*"), words=_split_words(F.col("text"))
    )

    def encode_word(word: Column) -> Column:
        return F.decode(
            F.unhex(F.hex(F.array_position("words", word) + _FIRST_SYMBOL)), "UTF-16BE"
        )

    return evaluate_once(
        tokenized.drop("text"),
        symbols=F.array_join(F.transform("words", encode_word), ""),
    )


def _explode_ngrams(
    tokenized: DataFrame, keep_columns: Sequence[str], widths: Sequence[int]
) -> DataFrame:
    """Explode `words` into one row per n-gram, with its position (`place`), `width` and `hash`."""
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(f"word{offset}")
        for offset in range(max(widths))
    ]
    word_windows = tokenized.select(
        *keep_columns, F.posexplode(F.arrays_zip(*shifted)).alias("place", "run")
    )

    def hash_ngram(width: int) -> Column:
        words = [F.col(f"run.word{offset}") for offset in range(width)]
        return F.struct(
            F.lit(width).alias("width"),
            F.when(words[-1].isNotNull(), F.xxhash64(*words)).alias("hash"),
        )

    return word_windows.select("*", F.inline(F.array(*map(hash_ngram, widths)))).where(
        "hash IS NOT NULL"
    )


def _gram_text(widths: Sequence[int]) -> Column:
    words = [
        F.when(F.col("width") > offset, F.col(f"run.word{offset}"))
        for offset in range(max(widths))
    ]
    return F.concat_ws(" ", *words)


def _merge_diagonals(matches: DataFrame) -> DataFrame:
    """Merge adjacent diagonals at most `drift` apart into bands and collect each band's votes in text order."""
    diagonal = (F.col("place") - F.col("template_place")).alias("diagonal")
    diagonals = matches.groupBy("row", "number", "drift", diagonal)
    diagonals = diagonals.agg(F.collect_set(F.struct("place", "gram")).alias("votes"))
    window = Window.partitionBy("row", "number").orderBy("diagonal")
    is_new_band = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift"), F.lit(True)
    )
    banded = diagonals.withColumn("apart", is_new_band).withColumn(
        "band", F.count_if("apart").over(window)
    )
    votes = F.sort_array(F.collect_set("vote")).alias("votes")
    return (
        banded.withColumn("vote", F.explode("votes"))
        .groupBy("row", "number", "band")
        .agg(votes)
    )


def _verify_spans(bands: DataFrame) -> DataFrame:
    """Encode each band's span with its template's symbols and filter by Levenshtein similarity."""

    def pad_to_next_vote(vote: Column, index: Column) -> Column:
        distance = F.get("votes", index + 1)["place"] - vote["place"]
        return F.rpad(
            vote["gram"],
            F.coalesce(distance, F.length(vote["gram"])),
            F.lit(_UNKNOWN_WORD_SYMBOL),
        )

    encoded = evaluate_once(
        bands, span=F.array_join(F.transform("votes", pad_to_next_vote), "")
    )
    max_length = F.greatest(F.length("span"), F.length("symbols"))
    scored = evaluate_once(
        encoded, similarity=(max_length - F.levenshtein("span", "symbols")) / max_length
    )
    first_word = F.col("votes")[0]["place"].cast("long")
    return scored.where("similarity >= min_similarity").select(
        "row",
        F.col("name").alias("template"),
        "label",
        first_word.alias("first_word"),
        (first_word + F.length("span") - 1).alias("last_word"),
        "similarity",
    )
