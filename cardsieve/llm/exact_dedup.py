"""Exact deduplication using Grace hashing (Kitsuregawa, Tanaka and Moto-oka, 1983).

Records are partitioned into buckets by content hash. A bucket within the size limit is deduplicated with an
open-addressing hash table that compares full contents, so collisions cannot cause false matches. Oversized
buckets are spilled to the shared folder and recursively repartitioned with a new hash until every bucket fits.

Rehashing cannot separate duplicates of the same text. Each oversized bucket is therefore split into salted
sub-buckets that are deduplicated before spilling, and only one record per text and sub-bucket is repartitioned.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, spark_partition_id, xxhash64

from cardsieve.llm.text import ascii_lower, column, to_valid_utf8
from cardsieve.operators.lookups import Sized
from cardsieve.session import materialize_with_metrics, get_shuffle_partitions, store

# Bucket capacity is the average bytes per task or this minimum, whichever is larger, capped by ``bucket_bytes``.
MIN_BUCKET_BYTES = 256 << 10
# Ratio of bucket capacity to average bucket size, so that random variation rarely causes an overflow.
HEADROOM = 8
# This many records always fit, regardless of size, so even groups of huge duplicates shrink and the recursion ends.
MIN_BUCKET_RECORDS = 4
_RECORD_OVERHEAD_BYTES = 64


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fold_case: bool = True,
    bucket_bytes: int = 32 << 20,
) -> DataFrame:
    """Return the integer id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    Texts are compared exactly, after lowercasing A-Z if ``fold_case`` is set; null is treated as empty.
    The digest is computed on the normalised text. Exactly one row per duplicate group is ``kept``: the one with
    the largest id, even if that row is repeated. Repeated rows count towards ``group_size``. Null ids rank last.

    ``bucket_bytes`` is the approximate limit on text a task holds at once. It does not affect the result.
    """
    text = to_valid_utf8(text_column)
    records_df = docs.select(
        column(id_column).cast("bigint").alias("id"),
        (ascii_lower(text) if fold_case else text).cast("binary").alias("content"),
        lit(1).cast("bigint").alias("weight"),
        lit(None).cast("string").alias("stands_for"),
    )
    resolved_df = _resolve_duplicates(records_df, bucket_bytes, level=0)
    return resolved_df.select(
        col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def find_first_occurrences(contents: pa.Array, digests: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each value in ``contents``.

    Uses vectorised linear probing on a hash table with a load factor of at most 0.5. Equal values have equal
    digests and so follow the same probe sequence, and the lowest index claims the slot.
    """
    n_slots = 2 * len(contents) + 1
    empty_marker = len(contents)
    table = np.full(n_slots, empty_marker)
    first_indices = np.empty(len(contents), np.int64)
    # The bucket was chosen by the digest modulo the bucket count, so use the upper 32 bits for the slot.
    pending = np.arange(len(contents))
    slots = (digests >> 32) % n_slots
    while len(pending):
        is_empty = table[slots] == empty_marker
        np.minimum.at(table, slots[is_empty], pending[is_empty])
        stored_indices = table[slots]
        is_match = stored_indices == pending
        candidates = np.flatnonzero(
            ~is_match & (digests[stored_indices] == digests[pending])
        )
        is_match[candidates] = pc.equal(
            contents.take(stored_indices[candidates]),
            contents.take(pending[candidates]),
        )
        first_indices[pending[is_match]] = stored_indices[is_match]
        pending = pending[~is_match]
        slots = (slots[~is_match] + 1) % n_slots
    return first_indices


def _resolve_duplicates(
    records_df: DataFrame, bucket_bytes: int, level: int
) -> DataFrame:
    """Resolve duplicates recursively. A record's ``weight`` is the size of its previous-level group, ``stands_for``."""
    bucketed_df, n_tasks, has_overflow = _assign_buckets(
        records_df, bucket_bytes, level
    )
    schema = (
        "id bigint, stands_for string, keep_id bigint, group_size bigint, kept boolean, text_sha256 string,"
        " open_group string, content binary"
    )
    matched_df = (
        bucketed_df.repartition(n_tasks, "bucket", "piece")
        .groupBy("bucket", "piece")
        .applyInArrow(_group_bucket_duplicates, schema)
    )
    if not has_overflow:
        return matched_df.drop("open_group", "content")

    spilled_df = store(matched_df, "dedup-spill")
    representatives_df = spilled_df.filter(
        "open_group IS NOT NULL AND kept"
    ).selectExpr("id", "content", "group_size AS weight", "open_group AS stands_for")
    group_results_df = _resolve_duplicates(
        representatives_df, bucket_bytes, level + 1
    ).selectExpr(
        "stands_for AS open_group", "keep_id", "group_size", "kept AS group_kept"
    )
    # Each unresolved group is confined to one sub-bucket, so the join key is not skewed.
    overflow_df = spilled_df.select(
        "id", "stands_for", "kept", "text_sha256", "open_group"
    ).join(group_results_df, "open_group")
    resolved_df = spilled_df.filter("open_group IS NULL").drop("open_group", "content")
    return resolved_df.unionByName(
        overflow_df.withColumn("kept", expr("kept AND group_kept")).select(
            resolved_df.columns
        )
    )


def _assign_buckets(
    records_df: DataFrame, bucket_bytes: int, level: int
) -> tuple[DataFrame, int, bool]:
    """Return the records with ``bucket`` and salt ``piece``, the task count, and whether any bucket is oversized."""
    hashed_df = records_df.withColumn("digest", xxhash64(lit(level), "content"))
    sizes_df, metrics = materialize_with_metrics(
        hashed_df.selectExpr(
            "digest", f"octet_length(content) + {_RECORD_OVERHEAD_BYTES}L AS n_bytes"
        ),
        total="coalesce(sum(n_bytes), 1)",
    )
    total_bytes = metrics["total"]
    n_tasks = max(
        get_shuffle_partitions(records_df.sparkSession),
        total_bytes // (HEADROOM * max(bucket_bytes, MIN_BUCKET_BYTES)),
    )
    capacity = min(bucket_bytes, max(MIN_BUCKET_BYTES, total_bytes // n_tasks))
    bucket = pmod("digest", lit(math.ceil(HEADROOM * total_bytes / capacity))).alias(
        "bucket"
    )

    n_salts_sql = f"least(ceil(sum(n_bytes) / {capacity}), ceil(count(*) / {MIN_BUCKET_RECORDS})) AS n_pieces"
    oversized_buckets = Sized.of(
        sizes_df.groupBy(bucket).agg(expr(n_salts_sql)).filter("n_pieces > 1")
    )
    # Duplicate rows differ only by source partition, so include it in the salt. It is stable across task retries.
    salt = expr(
        f"pmod(xxhash64({level}, id, stands_for, origin), coalesce(n_pieces, 1))"
    )
    bucketed_df = hashed_df.select("*", bucket, spark_partition_id().alias("origin"))
    salted_df = (
        bucketed_df.join(oversized_buckets.join_side, "bucket", "left")
        .withColumn("piece", salt)
        .drop("origin")
    )
    return salted_df, n_tasks, oversized_buckets.measured["n_rows"] > 0


def _group_bucket_duplicates(bucket: pa.Table) -> pa.Table:
    """Group duplicates within a bucket or sub-bucket. Sub-bucket groups are left for the next level to resolve."""
    bucket = bucket.sort_by([("id", "descending"), ("stands_for", "ascending")])
    contents = bucket["content"].combine_chunks()
    first_indices = find_first_occurrences(contents, bucket["digest"].to_numpy())
    unique_indices, group_ids = np.unique(first_indices, return_inverse=True)
    is_first = first_indices == np.arange(len(first_indices))
    digests = pa.array(
        [
            hashlib.sha256(contents[index].as_buffer()).hexdigest()
            for index in unique_indices
        ]
    )

    is_sub_bucket = bucket["n_pieces"][0].is_valid
    key_prefix = f"{bucket['bucket'][0]}/{bucket['piece'][0]}"
    group_keys = pa.array(
        [
            f"{key_prefix}/{index}" if is_sub_bucket else None
            for index in unique_indices
        ],
        pa.string(),
    )
    return pa.table(
        {
            "id": bucket["id"],
            "stands_for": bucket["stands_for"],
            "keep_id": bucket["id"].take(first_indices),
            "group_size": np.bincount(group_ids, bucket["weight"].to_numpy()).astype(
                np.int64
            )[group_ids],
            "kept": is_first,
            "text_sha256": digests.take(group_ids),
            "open_group": group_keys.take(group_ids),
            "content": contents.take(
                pa.array(first_indices, mask=~(is_first & is_sub_bucket))
            ),
        }
    )
