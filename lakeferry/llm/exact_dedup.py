"""Exact deduplication using content-defined chunking, built on DataFrame functions only.

Chunk boundaries depend on content, so a passage produces the same chunks regardless of its offset. Each distinct
chunk gets an ID that is verified against its bytes, and a text's manifest (``recipe``) is its list of chunk IDs. Two
texts are equal if and only if their manifests are. Chunk bytes are shuffled once, for that verification, after
map-side deduplication. All later stages shuffle only IDs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    decode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    sha2,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from lakeferry.llm.documents import ROW_KEY, row_sort_key, row_key, with_aggregates
from lakeferry.operators.skew import lookup_join
from lakeferry.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"

MIN_CHUNK_BYTES = 512
MAX_CHUNK_BYTES = 8192

# A chunk ends after four bytes with these remainders modulo 4, which matches about one position in 256.
ANCHOR_REMAINDERS = (0, 2, 1, 3)


def find_exact_duplicates(docs: DataFrame, *, fingerprint_bits: int = 64) -> DataFrame:
    """Return one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they match after removing spaces, tabs and line breaks; ``text_sha256`` is the digest of
    that normalized text. Null text is treated as empty. Each group keeps the text with the most code points, breaking
    ties by smallest ID, nulls last. Repeated rows collapse into one document with ``n_rows`` above 1, and all count
    towards ``group_size``. Lowering ``fingerprint_bits`` causes more hash collisions but never changes the result.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    normalized = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text
    ).cast("binary")
    texts = docs.select(
        row_key(docs), length(text).alias("n_chars"), normalized.alias("bare")
    )
    chunks = texts.withColumn("text_sha256", sha2("bare", 256)).select(
        ROW_KEY,
        "n_chars",
        "text_sha256",
        posexplode(content_defined_chunks(col("bare"))).alias("place", "chunk"),
    )
    chunks = chunks.withColumn(
        "fingerprint", shiftrightunsigned(xxhash64("chunk"), 64 - fingerprint_bits)
    )
    manifests = materialize(
        _build_chunk_manifests(
            lookup_join(
                chunks,
                _resolve_hash_collisions(chunks),
                ["fingerprint", "chunk"],
                "left",
            )
        )
    )

    canonical_key = F.min(row_sort_key(-col("n_chars")))[ROW_KEY].alias("keeper")
    return with_aggregates(
        manifests, "recipe", canonical_key, F.sum("n_rows").alias("group_size")
    ).select(
        f"{ROW_KEY}.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col(ROW_KEY) == col("keeper")).alias("kept"),
        "text_sha256",
        "n_rows",
        ROW_KEY,
    )


def content_defined_chunks(content: Column) -> Column:
    """Split binary ``content`` into an array of chunks, one character per byte. Empty input gives one empty chunk."""
    anchor = "".join(
        "[" + "".join(rf"\x{byte:02x}" for byte in range(remainder, 256, 4)) + "]"
        for remainder in ANCHOR_REMAINDERS
    )
    min_prefix, max_prefix = (
        size - len(ANCHOR_REMAINDERS) for size in (MIN_CHUNK_BYTES, MAX_CHUNK_BYTES)
    )
    pattern = (
        rf"(?s).{{{min_prefix},{max_prefix}}}?{anchor}|.{{1,{MAX_CHUNK_BYTES}}}|\A\z"
    )
    return regexp_extract_all(decode(content, "ISO-8859-1"), lit(pattern), 0)


def _resolve_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Find distinct chunks that share a fingerprint and assign each its own ``variant`` number."""
    chunk_sets = chunks.groupBy("fingerprint").agg(
        collect_set("chunk").alias("contents")
    )
    variants = posexplode(sort_array("contents")).alias("variant", "chunk")
    return chunk_sets.filter(F.size("contents") > 1).select("fingerprint", variants)


def _build_chunk_manifests(chunks: DataFrame) -> DataFrame:
    chunk_id = struct(
        "fingerprint", coalesce("variant", lit(0)).alias("variant")
    ).alias("identifier")
    return chunks.groupBy(ROW_KEY, "n_chars", "text_sha256").agg(
        sort_array(collect_set(struct("place", chunk_id)))["identifier"].alias(
            "recipe"
        ),
        count_if(col("place") == 0).alias("n_rows"),
    )
