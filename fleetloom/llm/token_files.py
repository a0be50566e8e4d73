"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their corpus frequency rank, so that the most frequent take one byte, and encoded with
`stream_vbyte`. Each file is little-endian and self-contained:

    MAGIC, u32 number of ranks, u32 number of documents
    u32 token id of each rank
    one INDEX_ENTRY for each document
    the control bytes of all documents, then their data bytes

Each document is padded to a multiple of four tokens, so it can be decoded independently. `manifest`, a Parquet table
in the same folder, lists the files in order. Each task attempt uses unique file names and Spark commits the manifest,
so readers never see output from a failed attempt or an incomplete job.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetloom import files
from fleetloom.llm import arrays, stream_vbyte
from fleetloom.llm.frames import column, stage
from fleetloom.llm.pieces import PieceCache, build_safe_split_table
from fleetloom.llm.texts import apply_text_kernel, text_chunk_slices, sanitize_text
from fleetloom.operators.ranges import quantile_boundaries, range_index
from fleetloom.session import shuffle_partitions
from fleetloom.sources.log_paths import resolve_uri

MAGIC = b"RANKSVB1"
INDEX_ENTRY = np.dtype(
    [("id", "<i8"), ("has_id", "<u4"), ("n_tokens", "<u4"), ("data_bytes", "<u8")]
)

_MANIFEST = (
    "file string, part int, tokens_before_in_part long, n_documents long, n_tokens long"
)
_PORTION_TOKENS = 1 << 20
_PIECES_PER_CALL = 64


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    special_as_text: bool = False,
    file_bytes: int = 32 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize `documents`, append `eos_id` to each, and write them to a new `folder` in ascending id order.

    `tokenizer_path` is a JSON file from the tokenizers library. Automatic special tokens, truncation and padding are
    disabled. A special token that appears literally in a text is encoded as its id, unless `special_as_text` is set.
    `file_bytes` is the approximate maximum file size; documents are never split across files. Returns the manifest.

    A null or empty text is encoded as just `eos_id`. Every row is written: null ids sort first, and duplicate ids are
    ordered deterministically. Other columns are ignored, and empty input produces an empty manifest. `folder` must be
    on a file system that PyArrow supports.
    """
    spark = documents.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(folder)
    tokenizer = Tokenizer.from_str(
        files.read_text(spark, files.require_path(spark, tokenizer_path))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    n_ids = max(eos_id, *tokenizer.get_vocab().values()) + 1
    id_type = np.dtype("<u2" if n_ids <= 1 << 16 else "<u4")

    encoder = _document_encoder(tokenizer, eos_id, id_type, special_as_text)
    ids = apply_text_kernel(encoder, "binary", sanitize_text(text_column))
    row_id = F.monotonically_increasing_id().alias("row")
    tokenized = stage(
        documents.select(
            column(id_column).cast("long").alias("id"), ids.alias("ids"), row_id
        ),
        "token-ids",
    )
    frequencies = _count_ids(tokenized, n_ids, id_type)
    id_of_rank = np.argsort(-frequencies, kind="stable")[
        : np.count_nonzero(frequencies)
    ].astype("<u4")

    n_partitions = max(
        shuffle_partitions(spark), int(frequencies.sum()) * 2 // file_bytes
    )
    sort_keys = ["id", F.xxhash64("control", "data"), "row"]
    compressed = _compress_ids(tokenized, id_of_rank, n_ids, id_type)
    # repartitionByRange would compress every document again to sample its boundaries. The ids alone are enough
    # to partition on unless many are duplicates.
    range_key = F.coalesce("id", F.lit(-(2**63)))
    if (
        len(boundaries := quantile_boundaries(tokenized, range_key, n_partitions))
        == n_partitions - 1
    ):
        partitioned = compressed.repartitionById(
            n_partitions, range_index(range_key, boundaries)
        )
    else:
        partitioned = compressed.repartitionByRange(n_partitions, *sort_keys)
    ordered = partitioned.sortWithinPartitions(*sort_keys)
    write = partial(
        _write_part,
        files.qualify_path(spark, files.make_folder(spark, folder)),
        id_of_rank,
        file_bytes,
    )
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(
        write, _MANIFEST
    ).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per token file: file, start (its token offset in the corpus), n_documents and n_tokens."""
    manifest = spark.read.schema(_MANIFEST).parquet(
        files.require_path(spark, f"{folder}/manifest")
    )
    totals = manifest.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    # The unpartitioned window sees only one row per writer task.
    offsets = totals.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias(
            "before"
        ),
    )
    start = (F.col("before") + F.col("tokens_before_in_part")).alias("start")
    return manifest.join(offsets, "part").select(
        "file", start, "n_documents", "n_tokens"
    )


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document: doc_id, start (its token offset in the corpus), n_tokens and ids.

    `ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    """
    manifest = (
        read_manifest(spark, folder)
        .select("file", "start")
        .repartition(shuffle_partitions(spark))
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.mapInArrow(
        partial(_read_files, files.qualify_path(spark, folder), packed), schema
    )


def _document_encoder(
    tokenizer: Tokenizer, eos_id: int, id_type: np.dtype, special_as_text: bool
) -> Callable[[pa.Array], pa.Array]:
    """Build a function that encodes each text as packed token ids ending in `eos_id`."""

    def encode_pieces(pieces: list[str]) -> Iterator[list[int]]:
        tokenizer.encode_special_tokens = special_as_text
        for batch in batched(pieces, _PIECES_PER_CALL):
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    config = json.loads(tokenizer.to_str())
    split_table = _split_table_for(config)
    cache = PieceCache(
        encode_pieces, split_table, _token_bytes(config) if split_table.any() else None
    )

    def encode(texts: pa.Array) -> pa.Array:
        # A task has one core, but tokenizers would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids, bounds = cache(texts)
        return arrays.binary_array(
            np.insert(ids.astype(id_type), bounds[1:], eos_id),
            bounds + np.arange(len(bounds)),
        )

    return encode


def _split_table_for(config: dict) -> np.ndarray:
    """Return where texts can safely be split before tokenization. Only plain byte-level BPE allows any splits."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    return (
        build_safe_split_table(
            (token["content"].encode() for token in added_tokens),
            _merged_tokens(config["model"]),
        )
        & is_splittable
    )


def _is_byte_level_bpe(model: dict) -> bool:
    """Return whether the model is BPE with a token for every byte and no subword prefix or end-of-word suffix."""
    return (
        model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
    )


def _merged_tokens(model: dict) -> list[bytes] | None:
    """Return the vocabulary as raw bytes, or None unless the model forms tokens solely by byte-level BPE merges."""
    if not _is_byte_level_bpe(model) or model.get("ignore_merges"):
        return None
    # ByteLevel maps printable bytes to themselves and the rest to consecutive code points starting at U+0100.
    alphabet = set(ByteLevel.alphabet())
    unprintable = dict(
        enumerate((value for value in range(256) if chr(value) not in alphabet), 0x100)
    )
    return [
        token.translate(unprintable).encode("latin-1")
        for token in model["vocab"]
        if alphabet.issuperset(token)
    ]


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None unless the tokenizer is byte-level and lossless."""
    model = config["model"]
    added_tokens = [(token["content"], token["id"]) for token in config["added_tokens"]]
    if not (
        _is_byte_level_bpe(model)
        and all(content.isascii() for content, _ in added_tokens)
    ):
        return None
    tokens, ids = zip(*model["vocab"].items(), *added_tokens)
    lengths = np.zeros(max(ids) + 1, np.int32)
    lengths[list(ids)] = list(map(len, tokens))
    return lengths


def _iter_token_chunks(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[tuple]:
    """Yield small chunks of tokenized rows as (rows, flattened token ids, row offsets)."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["ids"]):
            packed, bounds = arrays.flatten_bytes(batch[chunk]["ids"])
            yield batch[chunk], packed.view(id_type), bounds // id_type.itemsize


def _count_ids(tokenized: DataFrame, n_ids: int, id_type: np.dtype) -> np.ndarray:
    """Count each token id in the corpus. Vocabulary size bounds both the per-task shuffle and the collected result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for _, ids, _ in _iter_token_chunks(batches, id_type):
            counts += np.bincount(ids, minlength=n_ids)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokenized.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    frequencies = np.zeros(n_ids, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _compress_ids(
    tokenized: DataFrame, id_of_rank: np.ndarray, n_ids: int, id_type: np.dtype
) -> DataFrame:
    """Encode each document as Stream VByte control and data bytes. Runs before the sort to reduce shuffle size."""
    rank_of_id = np.zeros(n_ids, np.uint32)
    rank_of_id[id_of_rank] = np.arange(len(id_of_rank))

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, ids, bounds in _iter_token_chunks(batches, id_type):
            n_tokens = np.diff(bounds)
            control, data = stream_vbyte.encode(
                np.insert(rank_of_id[ids], np.repeat(bounds[1:], -n_tokens % 4), 0)
            )
            control_offsets = arrays.bounds_of((n_tokens + 3) // 4)
            data = arrays.binary_array(
                data,
                arrays.bounds_of(stream_vbyte.DATA_BYTES[control])[control_offsets],
            )
            encoded = {
                "n_tokens": n_tokens,
                "control": arrays.binary_array(control, control_offsets),
                "data": data,
            }
            yield pa.record_batch({"id": rows["id"], "row": rows["row"]} | encoded)

    return tokenized.mapInArrow(
        compress_partition,
        "id long, row long, n_tokens long, control binary, data binary",
    )


def _group_into_files(
    batches: Iterator[pa.RecordBatch], file_bytes: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        for chunk in arrays.chunk_slices(
            pc.binary_length(batch["data"]).to_numpy(), file_bytes // 16 + 1
        ):
            buffer.append(batch[chunk])
            if sum(rows.nbytes for rows in buffer) >= file_bytes:
                yield pa.Table.from_batches(buffer)
                buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_part(
    uri: str, id_of_rank: np.ndarray, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition of documents and yield a manifest row for each file."""
    filesystem, folder = resolve_uri(uri)
    attempt_id, token_offset = uuid.uuid4().hex, 0
    for file_number, rows in enumerate(_group_into_files(batches, file_bytes)):
        fields = (
            rows["id"].fill_null(0),
            rows["id"].is_valid(),
            rows["n_tokens"],
            pc.binary_length(rows["data"]),
        )
        index = np.rec.fromarrays([field.to_numpy() for field in fields], INDEX_ENTRY)
        partition_id = rows["part"][0].as_py()
        n_tokens = int(index["n_tokens"].sum())
        name = f"tokens-{partition_id:07d}-{file_number:05d}-{attempt_id}.svb"
        with filesystem.open_output_stream(f"{folder}/{name}") as file:
            file.write(MAGIC + np.array([len(id_of_rank), len(index)], "<u4").tobytes())
            file.write(id_of_rank.tobytes() + index.tobytes())
            for chunk in rows["control"].chunks + rows["data"].chunks:
                file.write(arrays.flatten_bytes(chunk)[0])
        counts = {
            "tokens_before_in_part": [token_offset],
            "n_documents": [len(index)],
            "n_tokens": [n_tokens],
        }
        yield pa.record_batch(
            {"file": [name], "part": rows["part"].chunk(0)[:1]} | counts
        )
        token_offset += n_tokens


def _read_files(
    uri: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_uri(uri)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_stream(f"{folder}/{entry['file']}") as file:
            yield from _decode_file(file.read(), entry["file"], entry["start"], packed)


def _decode_file(
    content: bytes, name: str, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    if not content.startswith(MAGIC):
        raise ValueError(f"{name} is not a token file.")
    reader = pa.BufferReader(content)
    reader.seek(len(MAGIC))

    def read_array(count: int, dtype: np.dtype | str) -> np.ndarray:
        n_bytes = int(count) * np.dtype(dtype).itemsize
        if reader.tell() + n_bytes > len(content):
            raise ValueError(f"{name} is cut short.")
        return np.frombuffer(reader.read_buffer(n_bytes), dtype)

    n_ranks, n_documents = read_array(2, "<u4")
    id_of_rank = read_array(n_ranks, "<i4")
    index = read_array(n_documents, INDEX_ENTRY)
    n_tokens = index["n_tokens"].astype(np.int64)
    starts, control_offsets, data_offsets = map(
        arrays.bounds_of, (n_tokens, (n_tokens + 3) // 4, index["data_bytes"])
    )
    control = read_array(control_offsets[-1], "u1")
    data = read_array(data_offsets[-1], "u1")
    build_array = arrays.binary_array if packed else arrays.list_array
    for chunk in arrays.chunk_slices(n_tokens, _PORTION_TOKENS):
        first = chunk.start
        end = chunk.stop
        counts = n_tokens[chunk]
        ranks = stream_vbyte.decode(
            control[control_offsets[first] : control_offsets[end]],
            data[data_offsets[first] : data_offsets[end]],
        )
        is_token = np.repeat(
            np.tile([True, False], len(counts)),
            np.column_stack([counts, -counts % 4]).ravel(),
        )
        ids = build_array(id_of_rank[ranks[is_token]], arrays.bounds_of(counts))
        doc_ids = pa.array(index["id"][chunk], mask=index["has_id"][chunk] == 0)
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start + starts[chunk],
                "n_tokens": counts,
                "ids": ids,
            }
        )
