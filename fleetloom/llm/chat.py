"""Render chat logs as training text using only built-in Spark functions.

A service that logs the full history on every request produces many snapshots of a conversation, each a prefix of the
next. Snapshots are detected with a rolling hash over turn prefixes, and only maximal conversations are rendered.

The input columns are conv_id, turn (numeric), role and text; others are ignored. Turns are ordered by turn number
(nulls last), then by role and the MD5 of their text. Duplicate rows count once. Null text is treated as empty, a null
role becomes `unknown`, and rows with a null conv_id form one conversation. Empty input produces an empty result.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetloom.llm.frames import stage
from fleetloom.llm.texts import sanitize_text

TURNS_PER_PART = 4096

# Two independent 64-bit hashes identify a prefix.
_HASHES = ("low", "high")


class ChatTemplate(NamedTuple):
    """Delimiters inserted before a turn's role, between the role and the text, and after the text."""

    before_role: str
    before_text: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return (conv_id, n_turns, n_copies) for conversations that are not a prefix of a longer one.

    Conversations are compared by the role and text of each turn, not by turn number. Each group of n_copies
    identical conversations is deduplicated to the one with the smallest id.
    """
    maximal = _filter_maximal(_prefix_hashes(_normalize_turns(turns, TURNS_PER_PART)))
    return maximal.select(
        "conversation.conv_id", F.col("place").alias("n_turns"), "n_copies"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    trained_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the `maximal_conversations` as (conv_id, part, n_turns, n_copies, text, trained_spans).

    trained_spans holds the zero-based, end-exclusive character offsets of each message from `trained_roles`,
    including its closing delimiter. Messages are neither truncated nor escaped. Spans are computed from lengths, so
    they remain correct even if a message contains a delimiter.

    A conversation with at most `part_turns` turns is emitted as part 0. Longer conversations are split into parts
    of roughly that many turns to bound row and task size.
    """
    normalized = _normalize_turns(turns, part_turns)
    prefixes = _prefix_hashes(normalized)
    parts = prefixes.groupBy("block").agg(
        F.floor((F.min("place") - 1) / part_turns).alias("part")
    )
    part_key = F.struct(
        "block.conversation", F.coalesce("part", F.lit(0)).alias("part")
    ).alias("piece")
    selected = (
        parts.select(part_key)
        .distinct()
        .withColumn("conversation", F.col("piece.conversation"))
    )
    selected = stage(
        selected.join(_filter_maximal(prefixes), "conversation").select(
            "piece", "n_copies"
        ),
        "maximal-chats",
    )
    joined = normalized.join(
        stage(parts.where("part > 0"), "later-parts"), "block", "left"
    )
    deduped = (
        joined.select(part_key, "turn", "role", "text")
        .join(selected, "piece")
        .repartition("piece")
        .distinct()
    )

    header = F.concat(F.lit(template.before_role), "role", F.lit(template.before_text))
    body = F.concat("text", F.lit(template.after_text))
    running_window = (
        Window.partitionBy("piece")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    formatted = deduped.withColumns(
        {
            "digest": _digest(),
            "rendered": F.concat(header, body),
            "body": F.length(body),
        }
    )
    formatted = formatted.withColumn(
        "end", F.sum(F.length("rendered")).over(running_window)
    )
    span = F.when(
        F.col("role").isin(list(trained_roles)),
        F.struct(F.expr("end - body").alias("start"), "end"),
    )
    rendered = formatted.groupBy("piece", "n_copies").agg(
        F.count("*").alias("n_turns"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", "rendered")))["rendered"], ""
        ).alias("text"),
        F.sort_array(F.collect_list(span)).alias("trained_spans"),
    )
    return rendered.select(
        "piece.conversation.conv_id",
        "piece.part",
        "n_turns",
        "n_copies",
        "text",
        "trained_spans",
    )


def _normalize_turns(turns: DataFrame, turns_per_block: int) -> DataFrame:
    """Normalize turns to (block, turn, role, text). Keys are wrapped in structs to make joins null-safe."""
    block_index = F.floor(F.col("turn") / turns_per_block).alias("stretch")
    return turns.select(
        F.struct(F.struct("conv_id").alias("conversation"), block_index).alias("block"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        sanitize_text("text").alias("text"),
    )


def _digest() -> Column:
    return F.unhex(F.md5("text"))


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_last(), F.col("role"), F.col("digest")]


def _with_running_aggregate(
    turns: DataFrame,
    agg_fn: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    **exprs: Column,
) -> DataFrame:
    """Add a running `agg_fn` of `exprs` per conversation, passing only one row per block between tasks."""
    within_block = (
        Window.partitionBy("block")
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    across_blocks = Window.partitionBy("block.conversation").orderBy(
        F.col("block.stretch").asc_nulls_last()
    )
    preceding = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    totals = turns.groupBy("block").agg(
        *(agg_fn(expr).alias(name) for name, expr in exprs.items())
    )
    offsets = F.struct(
        *(
            F.coalesce(agg_fn(F.col(name)).over(preceding), F.lit(0)).alias(name)
            for name in exprs
        )
    )
    running = {
        name: combine(F.col("carried")[name], agg_fn(expr).over(within_block))
        for name, expr in exprs.items()
    }
    return (
        turns.join(totals.select("block", offsets.alias("carried")), "block")
        .withColumns(running)
        .drop("carried")
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return each distinct turn's 1-based position and its exclusive (`before`) and inclusive (`through`) prefix hash.

    A prefix hash is the XOR of its turn hashes, each of which includes the turn's position.
    """
    digests = stage(
        turns.select("block", "turn", "role", _digest().alias("digest")).distinct(),
        "turn-digests",
    )
    numbered = _with_running_aggregate(
        digests, F.sum, lambda acc, x: acc + x, place=F.lit(1)
    )
    turn_hashes = {
        name: F.xxhash64(F.lit(name), "place", "role", "digest") for name in _HASHES
    }
    hashed = _with_running_aggregate(
        numbered, F.bit_xor, lambda acc, x: acc.bitwiseXOR(x), **turn_hashes
    )
    previous_hash = F.struct(
        *(F.col(name).bitwiseXOR(turn_hashes[name]).alias(name) for name in _HASHES)
    )
    prefixes = hashed.select(
        "block",
        "place",
        previous_hash.alias("before"),
        F.struct(*_HASHES).alias("through"),
    )
    return stage(prefixes, "turn-prefixes")


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    """Deduplicate conversations and drop those that are a prefix of a longer one.

    Both sides of the anti-join are distinct by hash, so a common prefix or conversation contributes only one row.
    """
    conversations = prefixes.groupBy("block.conversation")
    conversations = conversations.agg(
        F.max("place").alias("place"), F.max_by("through", "place").alias("hash")
    )
    deduped = conversations.groupBy("hash").agg(
        F.min("conversation").alias("conversation"),
        F.max("place").alias("place"),
        F.count("*").alias("n_copies"),
    )
    proper_prefixes = (
        prefixes.where("place > 1").select(F.col("before").alias("hash")).distinct()
    )
    return deduped.join(proper_prefixes, "hash", "left_anti")
