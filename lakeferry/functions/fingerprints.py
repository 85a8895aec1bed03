"""Row digests for any schema, and order-independent fingerprints for groups of rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    array_sort,
    col,
    concat_ws,
    count,
    element_at,
    lit,
    map_keys,
    md5,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from lakeferry.functions.values import ColumnOrName, as_column, quoted_name

HASH_FIELDS = ("high", "low")


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return a 128-bit digest of the given columns as a struct of two independent 64-bit hashes."""
    hash_inputs = [
        part
        for field in fields
        for part in _encode_for_hashing(col(quoted_name(field.name)), field.dataType)
    ]
    return struct(
        *(
            xxhash64(lit(hash_field), *hash_inputs).alias(hash_field)
            for hash_field in HASH_FIELDS
        )
    )


def fingerprint(digest: ColumnOrName) -> Column:
    """Aggregate ``row_digest`` values into a checksum that matches for groups with the same multiset of rows.

    Digests are summed rather than XORed so that duplicate rows do not cancel out. Sums allow map-side
    aggregation, so each group shuffles one small row per task regardless of its size.
    """
    sums = (
        F.sum(as_column(digest)[hash_field].cast("decimal(28, 0)"))
        for hash_field in HASH_FIELDS
    )
    return md5(concat_ws(":", count("*"), *sums))


def _encode_for_hashing(value: Column, data_type: DataType) -> list[Column]:
    """Encode ``value`` as hash inputs that make nulls and lengths explicit.

    Spark's hash functions skip nulls and flatten arrays. Without this encoding, (null, 'a') would collide
    with ('a', null), and a null array with an empty one.
    """
    if isinstance(data_type, StructType):
        encoded = [
            part
            for field in data_type
            for part in _encode_for_hashing(value[field.name], field.dataType)
        ]
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StringType
    ):
        # The two joined strings differ exactly at null elements. Unlike a higher-order function, this supports codegen.
        encoded = [value, array_join(value, ",", "0"), array_join(value, ",", "1")]
    elif isinstance(data_type, ArrayType):
        elements = transform(
            value,
            lambda item: struct(*_encode_for_hashing(item, data_type.elementType)),
        )
        encoded = [array_size(value), elements]
    elif isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        sorted_entries = transform(
            array_sort(map_keys(value)),
            lambda key: struct(key.alias("key"), element_at(value, key).alias("value")),
        )
        encoded = _encode_for_hashing(sorted_entries, ArrayType(entry_type))
    elif isinstance(data_type, VariantType):
        encoded = [to_json(value)]
    else:
        encoded = [value]
    return [value.isNull(), *encoded]
