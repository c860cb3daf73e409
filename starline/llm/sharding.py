"""Shards of bounded size by extendible hashing.

A directory is indexed by the first bits of each row's hash. It starts as one bucket;
buckets over the limit split on one more bit, the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starline.session import freeze

#: Bits by which the directory grows between two looks at the rows, and all that a hash has.
STEP = 8
HASH_BITS = 64


def _prefix(hashed: Column, bits: int) -> Column:
    """The first bits of a hash, as a text of zeros and ones."""
    return F.substring(F.lpad(F.bin(hashed), HASH_BITS, "0"), 1, bits) if bits else F.lit("")


def assign_shards(docs: DataFrame, max_bytes: int = 256 << 20, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_bytes, shard, shard_bytes) for every row: the shard is a hash prefix, as zeros and ones.

    No shard has texts of over ``max_bytes`` bytes in UTF-8, unless rows of one hash alone exceed
    it: a longer text, or copies of one id and text. Null texts have no bytes. Ids and texts both
    go into the hash, so that rows which only share an id part.
    """
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), F.xxhash64(F.col(f"`{id_column}`"), text).alias("hash"))
    rows = freeze(rows)
    # Sizes by prefix: of all rows for the first STEP bits, then only of those in buckets still too large.
    open_rows, directory = rows, None
    for known in range(0, HASH_BITS, STEP):
        deepest = known + STEP
        leaves = open_rows.groupBy(_prefix(F.col("hash"), deepest).alias("prefix")).agg(F.sum("n_bytes").alias("bytes"))
        depths = F.sequence(F.lit(known), F.lit(deepest))
        buckets = leaves.select(F.explode(depths).alias("bits"), "prefix", "bytes").groupBy("bits", F.expr("substring(prefix, 1, bits)").alias("shard")).agg(F.sum("bytes").alias("shard_bytes"))
        # A bucket stands if it fits and the one it was split from did not.
        parents = buckets.filter(F.col("shard_bytes") > max_bytes).select((F.col("bits") + 1).alias("bits"), F.col("shard").alias("parent"))
        split = buckets.join(parents, (buckets.bits == parents.bits) & (F.expr("substring(shard, 1, length(shard) - 1)") == F.col("parent")), "left_semi")
        reached = split if known else split.union(buckets.filter("bits = 0"))
        reached = freeze(reached)
        last = deepest >= HASH_BITS
        done = reached.filter((F.col("shard_bytes") <= max_bytes) | ((F.col("bits") == deepest) & F.lit(last)))
        directory = done if directory is None else directory.union(done)
        large = reached.filter((F.col("bits") == deepest) & (F.col("shard_bytes") > max_bytes)).select("shard")
        if last or large.isEmpty():
            break
        open_rows = open_rows.join(large, _prefix(F.col("hash"), deepest) == F.col("shard"), "left_semi")
    directory = freeze(directory.select("bits", "shard", "shard_bytes"))
    depths = [row.bits for row in directory.select("bits").distinct().collect()]  # 65 at most
    candidates = F.array(*(_prefix(F.col("hash"), bits) for bits in sorted(depths)))
    return rows.select("*", F.explode(candidates).alias("shard")).join(directory, "shard").select("id", "n_bytes", "shard", "shard_bytes")


def write_shards(docs: DataFrame, path: str, max_bytes: int = 256 << 20, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write documents as Parquet with one folder, of one file, for each shard. Ids must be unique and not null."""
    shards = assign_shards(docs, max_bytes, id_column, text_column).select(F.col("id").alias(id_column), "shard")
    docs.drop("shard").join(shards, id_column).withColumn("shard", F.concat(F.lit("s"), "shard")).repartition("shard").write.partitionBy("shard").parquet(path)
