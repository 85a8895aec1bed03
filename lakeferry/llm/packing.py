"""Pack tokenized documents into fixed-capacity training sequences.

Documents are tokenized once and split into chunks no longer than a sequence. Only the chunk length histogram is
collected to the driver. The packing patterns computed from it are joined back on chunk length and rank within that
length. Until then, token ids are stored and shuffled in the narrowest integer type that fits the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lakeferry.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    segment_ids,
)
from lakeferry.llm.documents import ROW_KEY, row_key, sanitize_text
from lakeferry.llm.pack_patterns import SLOT_COLUMNS, shortest_pack_first, slots
from lakeferry.llm.tasks import map_texts
from lakeferry.llm.tokens import get_max_token_id, make_broadcast_encoder
from lakeferry.operators.skew import lookup_join
from lakeferry.operators.timelines import with_running_aggregates
from lakeferry.sources.literals import local_rows
from lakeferry.workspace import materialize

ID_BYTES = 4

# Chunks of the same length are ranked across this many buckets, so a skewed length is not sorted by a single task.
RANK_GROUPS = 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.005,
) -> DataFrame:
    """Return one row per document piece with its position in a sequence. Every token belongs to exactly one piece.

    Each document is tokenized and terminated with ``end_id``, giving ``doc_tokens`` tokens. A piece holds ``length``
    tokens from index ``start``, stored in ``ids`` as little-endian unsigned 32-bit integers, and is placed at
    ``offset`` in ``sequence_id``. A sequence has ``sequence_length`` contiguous tokens. Documents are split every
    ``capacity`` tokens, and elsewhere only if the overall padding fraction would otherwise exceed ``max_padding``.

    A null or empty text yields only ``end_id``. Every row is packed, including duplicates and rows with a null id.
    The result does not depend on row order or partitioning.
    """
    if capacity < 1 or not 0 <= max_padding < 1:
        raise ValueError(
            "The capacity must be positive, and the padding a share below 1"
        )
    id_width = np.min_scalar_type(
        max(get_max_token_id(tokenizer_path), end_id)
    ).itemsize
    chunks = materialize(
        _tokenize_and_chunk(docs, tokenizer_path, end_id, capacity, id_width)
    )
    histogram = dict(chunks.groupBy("chunk_length").count().collect())
    patterns = shortest_pack_first(histogram, capacity, max_padding)
    slots_df = local_rows(docs.sparkSession, list(slots(patterns)), SLOT_COLUMNS)

    bucket = pmod(xxhash64(ROW_KEY, "start"), lit(RANK_GROUPS))
    ranked = with_running_aggregates(
        chunks.withColumn("rank", lit(1)),
        ["chunk_length"],
        [ROW_KEY, "start"],
        bucket,
        sums=["rank"],
    )
    rank_in_slot = col("rank") - 1 - col("first_rank")
    joined = lookup_join(ranked, slots_df, ["chunk_length"], weigh=chunks)
    pieces = joined.filter(
        (rank_in_slot >= 0) & (rank_in_slot < col("sequences"))
    ).select(
        f"{ROW_KEY}.doc_id",
        (col("start") + col("skip")).alias("start"),
        "length",
        col("ids")
        .substr(col("skip") * id_width + 1, col("length") * id_width)
        .alias("ids"),
        "doc_tokens",
        (col("first_sequence") + rank_in_slot).alias("sequence_id"),
        "offset",
        "sequence_length",
    )
    return pieces if id_width == ID_BYTES else _widen_token_ids(pieces, id_width)


def padded_length(length: Column, capacity: int) -> Column:
    """Return the length after padding: ``capacity``, unless ``length`` is a power of two and can be batched as is."""
    return when(bit_count(length) == 1, length).otherwise(capacity)


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``pack_documents`` sequence, with its padded ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    tokens = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    size_bytes = padded_length(col("sequence_length"), capacity) * ID_BYTES
    padded = rpad(
        tokens, size_bytes.cast("int"), lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return pieces.groupBy("sequence_id", "sequence_length").agg(
        padded.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_width: int
) -> DataFrame:
    encode = make_broadcast_encoder(docs.sparkSession, tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id).astype(f"<u{id_width}", copy=False)
        doc_tokens = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_tokens // capacity))
        doc_idx = segment_ids(chunk_offsets)
        starts = (
            lengths_to_offsets(doc_tokens)[doc_idx]
            + (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * capacity
        )
        return [
            doc_tokens,
            pa.ListArray.from_arrays(
                chunk_offsets, to_binary_array(ids, np.append(starts, len(ids)))
            ),
        ]

    encoded = map_texts(
        docs.select(row_key(docs), sanitize_text()),
        chunk_batch,
        "doc_tokens long, chunks array<binary>",
    )
    return encoded.select(
        ROW_KEY, "doc_tokens", posexplode("chunks").alias("number", "ids")
    ).select(
        ROW_KEY,
        "doc_tokens",
        (col("number").cast("long") * capacity).alias("start"),
        (octet_length("ids") / id_width).cast("long").alias("chunk_length"),
        "ids",
    )


def _widen_token_ids(pieces: DataFrame, id_width: int) -> DataFrame:
    """Convert ``ids`` from ``id_width`` bytes per token to 32-bit integers."""

    def widen_batch(batch: pa.RecordBatch) -> list:
        data, offsets = flatten_bytes(batch["text"])
        return [
            to_binary_array(
                data.view(f"<u{id_width}").astype("<u4"), offsets // id_width
            )
        ]

    return map_texts(
        pieces.withColumnRenamed("ids", "text"), widen_batch, "ids binary"
    ).select(pieces.columns)
