"""Allow or block URLs using host and path rules stored in a memory-mapped, sorted array of digests.

Pages are never shuffled, and even millions of rules use no private worker memory. Each URL costs one lookup
for its host and each parent domain; path lookups are only needed for domains that have rules.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, regexp_extract, when, xxhash64

from cardsieve.errors import DataError
from cardsieve.llm.batches import byte_view, with_kernel_columns
from cardsieve.llm.mapped import MappedArrays
from cardsieve.llm.text import ascii_lower, to_valid_utf8
from cardsieve.operators.lookups import Sized

ALLOW, BLOCK = "allow", "block"
# The index is sorted and written in shards of about this size.
SHARD_BYTES = 64 << 20
# Must match the seed of Spark's xxhash64.
_SEED = 42
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Separates host and path in a rule key; it cannot occur in either part of a URL.
_KEY_SEPARATOR = "#"
_MASK_BITS = 64


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host (after the first '://', up to '/', '?' or '#') and path (up to '?' or '#')."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)), regexp_extract(
        url, _HOST_AND_PATH_PATTERN, 2
    )


class DigestArray:
    """A string-to-integer map, stored as arrays sorted by the keys' 64-bit digests."""

    def __init__(
        self,
        digests: np.ndarray,
        values: np.ndarray,
        key_bytes: np.ndarray,
        key_bounds: np.ndarray,
    ):
        self.digests, self.values = digests, values
        self.keys = pa.LargeStringArray.from_buffers(
            len(digests), pa.py_buffer(key_bounds), pa.py_buffer(key_bytes)
        )

    def find(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return each key's value, or 0 if it is missing. Stored keys are compared to resolve hash collisions."""
        values = np.zeros(len(keys), np.int64)
        positions, ends = (
            np.searchsorted(self.digests, digests, side) for side in ("left", "right")
        )
        while len(pending := np.flatnonzero(positions < ends)):
            is_match = pc.equal(
                self.keys.take(positions[pending]), keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            values[pending[is_match]] = self.values[positions[pending[is_match]]]
            positions[pending] += 1
        return values


@dataclass(frozen=True)
class UrlFilter:
    """A compiled index of URL rules.

    The index has two kinds of entries. A rule entry is 1 for allow or 2 for block. A host entry is a bitmask
    of its rules' path lengths, modulo 64, which determines the path prefixes to look up.
    """

    shards: list[MappedArrays]
    longest_key: int

    @classmethod
    def compile(cls, rules: DataFrame, max_bytes: int = 16 << 30) -> "UrlFilter":
        """Build an index from ``(host, path, verdict)`` rules. ``max_bytes`` limits its disk usage per executor.

        A null or empty path matches every path, and a rule without a host matches nothing. Duplicate rules are
        merged, with 'block' taking precedence. A verdict other than 'allow' or 'block' raises ``DataError``.
        """
        verdict_code = (
            when(col("verdict") == ALLOW, 1)
            .when(col("verdict") == BLOCK, 2)
            .cast("bigint")
        )
        host = ascii_lower(to_valid_utf8("host"))
        path = to_valid_utf8("path")
        rules = rules.select(
            host.alias("host"), path.alias("path"), verdict_code.alias("value")
        ).filter("host != ''")
        if not rules.filter("value IS NULL").isEmpty():
            raise DataError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'")

        verdicts = rules.groupBy(
            concat_ws(_KEY_SEPARATOR, "host", "path").alias("key")
        ).agg(expr("max(value) AS value"))
        length_masks = rules.groupBy("host").agg(
            expr(f"bit_or(shiftleft(1L, length(path) % {_MASK_BITS}))")
        )
        entries = Sized.of(
            verdicts.union(length_masks).withColumn("digest", xxhash64("key")),
            longest="max(length(key))",
        )
        n_bytes = entries.measured["n_bytes"]
        if n_bytes > max_bytes:
            raise DataError(
                f"The rules take {n_bytes:,} bytes on every executor, but max_bytes is {max_bytes:,}"
            )
        n_shards = max(1, math.ceil(n_bytes / SHARD_BYTES))
        shards = [
            _publish(entries.frame.filter(f"pmod(digest, {n_shards}) = {n}"))
            for n in range(n_shards)
        ]
        return cls(shards, entries.measured["longest"] or 0)

    def judge(
        self, pages: DataFrame, url_column: str = "url", default: str = ALLOW
    ) -> DataFrame:
        """Add ``host``, ``path``, the applied ``rule`` (its host and path, or null) and ``verdict`` to every row.

        A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest match
        applies, with ties broken by the longer host. If no rule matches, the verdict is ``default``.
        A URL that is null or lacks '://' has an empty host and path.
        """
        if default not in (ALLOW, BLOCK):
            raise ValueError(f"The default verdict must be '{ALLOW}' or '{BLOCK}'")

        def create_kernel():
            return partial(
                _match_url_rules,
                [DigestArray(**shard.open()) for shard in self.shards],
                self.longest_key,
                default,
            )

        host, path = extract_host_and_path(to_valid_utf8(url_column))
        parsed_df = pages.withColumns({"host": host, "path": path})
        return with_kernel_columns(
            parsed_df,
            create_kernel,
            [col("path"), col("host")],
            "rule string, verdict string",
        )


def _publish(entries: DataFrame) -> MappedArrays:
    table = entries.toArrow().sort_by("digest")
    arrays = {
        "digests": table["digest"].to_numpy(),
        "values": table["value"].to_numpy(),
    }
    arrays["key_bytes"], arrays["key_bounds"] = byte_view(table["key"].combine_chunks())
    return MappedArrays.publish(entries.sparkSession, "url-rules", **arrays)


def _match_url_rules(
    shards: Sequence[DigestArray],
    longest: int,
    default: str,
    paths: pa.Array,
    hosts: pa.Array,
) -> tuple:
    paths = paths.to_pylist()
    domains = [
        (row, domain)
        for row, host in enumerate(hosts.to_pylist())
        for domain in _get_candidate_domains(host, longest)
    ]
    candidates = [
        (row, domain, paths[row][:length])
        for (row, domain), length_mask in zip(
            domains,
            _lookup_in_shards(shards, [domain for _, domain in domains]),
            strict=True,
        )
        if length_mask
        for length in range(min(len(paths[row]), longest) + 1)
        if length_mask >> length % _MASK_BITS & 1
    ]
    verdict_codes = _lookup_in_shards(
        shards, [domain + _KEY_SEPARATOR + prefix for _, domain, prefix in candidates]
    )
    matches = [
        (len(domain) + len(prefix), len(domain), row, domain + prefix, verdict_code)
        for (row, domain, prefix), verdict_code in zip(
            candidates, verdict_codes, strict=True
        )
        if verdict_code
    ]
    rules = [None] * len(paths)
    verdicts = [default] * len(paths)
    for _, _, row, rule, verdict_code in sorted(matches):
        rules[row], verdicts[row] = rule, (ALLOW, BLOCK)[verdict_code - 1]
    return rules, verdicts


def _get_candidate_domains(host: str, longest: int) -> list[str]:
    """Return the host and its parent domains, skipping any that are too long to have a rule."""
    labels = host[-longest - 1 :].split(".")
    return [
        ".".join(labels[start:]) for start in range(len(host) > longest, len(labels))
    ]


def _lookup_in_shards(shards: Sequence[DigestArray], keys: list[str]) -> list[int]:
    digests = np.array(
        [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
    ).view(np.int64)
    key_array = pa.array(keys, pa.large_string())
    values = np.zeros(len(keys), np.int64)
    shard_ids = digests % len(shards)
    for shard_id, shard in enumerate(shards):
        indices = np.flatnonzero(shard_ids == shard_id)
        values[indices] = shard.find(key_array.take(indices), digests[indices])
    return values.tolist()
