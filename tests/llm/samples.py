"""Small test corpora. All texts, including the garbled ones, are synthetic."""

import base64
import os
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetloom.llm.pieces import SPLIT_PATTERN

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  It's   they'LL 'd\t\n\n we've 12,345.6 !!  ",
    "Émile été naïve  ß    \n x\u0085 \x1c \x00 İ K",
    "日本語のテキスト。 привет мир 🙂🙂 é",
    "before  <|endoftext|> after<|endoftext|>\n\n<|endoftext|>",
]

# Names that the operators use for their output and temporary columns.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "ROW",
    "size",
    "target",
    "copies",
    "plan",
    "measured",
    "measures",
    "fields",
    "kept",
    "n_words",
    "ids",
    "score",
    "lines",
    "cut",
    "place",
    "gone",
    "n_lines",
    "token",
    "block",
    "count",
    "a.b `c`",
)


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    return spark.createDataFrame(
        [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def generate_text(
    rng: random.Random,
    n_words: int,
    letters: str = "etaoinshr",
    fillers: str = "the of and to in",
) -> str:
    """Generate sentences of random words, mixing in the stop words from `fillers` at a realistic frequency."""
    words = [
        (
            rng.choice(fillers.split())
            if rng.random() < 0.35
            else "".join(rng.choices(letters, k=rng.randint(3, 8)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
