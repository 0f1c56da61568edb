"""Joins that align feature blocks by row id and map arrays of codes to names."""

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from fitloom.operators.lookup import Lookup

# Lookup tables up to this size are inlined in the query plan to avoid a shuffle.
INLINE_DICTIONARY_BYTES = 256 * 1024

_BYTES_PER_BUCKET = 128


def align_blocks(blocks: Sequence[DataFrame], id_col: str) -> DataFrame:
    """Return one row per id found in any block, with every block's columns and ``n_blocks``.

    Ids must be unique within a block. A union and group-by shuffles each block once, whereas
    chained full outer joins would reshuffle the growing result for every block.
    """
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), blocks
    )
    agg_exprs = [
        first(name, ignorenulls=True).alias(name)
        for name in union_df.columns
        if name != id_col
    ]
    return union_df.groupBy(id_col).agg(
        *agg_exprs, count("*").cast("int").alias("n_blocks")
    )


def with_code_names(
    df: DataFrame, codes_col: str, mapping_df: DataFrame, output: str
) -> DataFrame:
    """Add the name of each code in the array column ``codes_col``, with null for unknown codes.

    ``mapping_df`` has two string columns: a unique code and its name.
    """
    lookup = Lookup.measure(
        mapping_df.toDF("_code", "_name").dropna(subset="_code"), ["_code"]
    )
    if lookup.is_small and lookup.n_bytes <= INLINE_DICTIONARY_BYTES:
        return df.withColumn(output, _lookup_inline(col(codes_col), lookup))
    bags = df.select(codes_col).distinct()
    entries = lookup.attach(
        bags.select(codes_col, posexplode(codes_col).alias("_place", "_code"))
    )
    names = sort_array(collect_list(struct("_place", "_name")))["_name"]
    bag_lookup = Lookup.store(
        entries.groupBy(codes_col).agg(names.alias(output)), [codes_col]
    )
    return bag_lookup.attach(df).withColumn(output, coalesce(output, codes_col))


def _lookup_inline(codes: Column, lookup: Lookup) -> Column:
    """Look up codes in small hash-bucketed map literals, since Spark scans maps linearly."""
    buckets: list[dict] = [{} for _ in range(lookup.n_bytes // _BYTES_PER_BUCKET + 1)]

    def get_bucket(code: Column) -> Column:
        return pmod(F.hash(code), lit(len(buckets)))

    for code, name, bucket in lookup.table.withColumn(
        "_at", get_bucket(col("_code"))
    ).collect():
        buckets[bucket][code] = name
    maps = from_json(lit(json.dumps(buckets)), "array<map<string,string>>")
    return transform(
        codes, lambda code: try_element_at(get(maps, get_bucket(code)), code)
    )
