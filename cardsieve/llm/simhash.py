"""Near-duplicate detection using SimHash (Charikar, 2002) and a range join on per-segment bit counts.

Each fingerprint is split into segments, whose popcounts define a point on an integer grid. Flipping one bit
moves the point one step, so the Manhattan distance between two points is a lower bound on the Hamming distance
between their fingerprints. Each point probes the cells within half the maximum distance. Every near-duplicate
pair therefore shares a probed cell, and Hamming distance is computed only for pairs that share one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cardsieve.llm.batches import (
    split_words,
    make_temp_column_name,
    with_kernel_columns,
)
from cardsieve.llm.text import column, document_key, to_valid_utf8
from cardsieve.operators.components import connected_components, merge_roots
from cardsieve.operators.lookups import Sized, join_high_cardinality_groups
from cardsieve.session import materialize, materialize_with_count

BITS = 64
SHINGLE_SEED = 42
# Batch size for hashing a text's shingles.
SHINGLES_AT_ONCE = 50_000
# Up to this many points, the false-positive candidates with 16 segments cost less than the extra probes with 32.
COARSE_GRID_POINTS = 50_000_000
# A cell containing more points than this may cause skew in its neighboring cells.
CROWDED_HOME = 32
# Points that probe a skewed cell are split into blocks of about this size. Each pair of blocks forms a tile.
BLOCK_POINTS = 1024


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings: ``shingle_words`` is the shingle size, ``max_distance`` the inclusive Hamming threshold.

    ``segments`` only affects performance. At distance 2, each point probes ``2 * segments + 1`` cells. About one
    in 10^6 unrelated pairs becomes a candidate with 16 segments, and one in 10^10 with 32. By default, 16 or 32
    is chosen based on the number of distinct fingerprints.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int | None = None

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or self.segments not in (None, 2, 4, 8, 16, 32)
        ):
            raise ValueError(
                "SimHash needs a word per shingle, a distance from 0 and 2, 4, 8, 16 or 32 segments"
            )


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column: the bitwise strict majority of the XXH64 hashes of each text's shingles.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. A text with
    fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> tuple[list[int]]:
        words, offsets = split_words(pc.ascii_lower(texts))
        words = words.cast(pa.large_binary())
        return (
            [
                _compute_simhash(words[start:end], shingle_words)
                for start, end in zip(offsets, offsets[1:])
            ],
        )

    return with_kernel_columns(
        docs,
        lambda: compute_fingerprints,
        [to_valid_utf8(text_column)],
        "fingerprint bigint",
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts without words are matched like any other, and duplicate rows get identical results. Rows with null ids
    still connect other rows. ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _materialize_fingerprints(docs, settings, id_column, text_column)
    grouped = join_high_cardinality_groups(
        fingerprints,
        _select_canonical_documents(fingerprints, settings).drop("holds_keeper"),
        ["fingerprint"],
        "size",
    )
    return grouped.select("document.id", "fingerprint", "keeper.id").toDF(
        id_column, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each connected component, preserving all columns.

    Ties are broken by the hash of the text, then by a hash of the remaining columns.
    """
    key = make_temp_column_name()
    rank_column = make_temp_column_name()
    fingerprints = _materialize_fingerprints(docs, settings, id_column, text_column)
    canonical_keys = (
        _select_canonical_documents(fingerprints, settings)
        .filter("holds_keeper")
        .select(col("keeper").alias(key))
    )
    keyed = docs.withColumn(key, document_key(id_column, text_column))
    if fingerprints.groupBy("document").count().filter("count > 1").count():
        # Each task deduplicates locally before the shuffle, so heavily duplicated rows do not skew the join.
        other_columns = struct(
            *(column(name) for name in docs.columns if name != text_column)
        )
        dedup_window = Window.partitionBy(key).orderBy(
            xxhash64(other_columns.cast("string"))
        )
        keyed = keyed.withColumn(rank_column, row_number().over(dedup_window)).filter(
            col(rank_column) == 1
        )
    # The keys are much smaller than the texts, so use a shuffle hash join to avoid sorting the texts.
    return keyed.join(canonical_keys.hint("shuffle_hash"), key, "left_semi").drop(
        key, rank_column
    )


def link_fingerprints(
    distinct: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``(a, b)`` between near-duplicate values of the ``fingerprint`` column, which must be unique.

    Each tile emits only a spanning forest, which yields the same connected components as all matching pairs.
    """
    segments = settings.segments or (
        16 if distinct.count() <= COARSE_GRID_POINTS else 32
    )
    grid = _BitCountGrid(segments, settings.max_distance)
    points = distinct.select("fingerprint", grid.home(col("fingerprint")).alias("home"))
    dense_cells = points.groupBy("home").count().filter(col("count") > CROWDED_HOME)
    skewed_cells = (
        grid.visit(dense_cells)
        .groupBy("cell")
        .agg(expr(f"ceil(sum(count) / {BLOCK_POINTS}) AS n_blocks"))
    )
    skewed_cells = Sized.of(skewed_cells.filter("n_blocks > 1"))

    probes = grid.visit(points).join(skewed_cells.join_side, "cell", "left")
    salted = probes.withColumn("block", expr("pmod(xxhash64(fingerprint), n_blocks)"))
    tiles = "transform(sequence(0, n_blocks - 1), other -> xxhash64(cell, least(block, other), greatest(block, other)))"
    tiled = salted.selectExpr(
        f"explode(if(n_blocks IS NULL, array(cell), {tiles})) AS tile", "fingerprint"
    )
    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile")
    return sorted_tiles.mapInArrow(grid.link_tiles, "a bigint, b bigint").distinct()


@dataclass(frozen=True)
class _BitCountGrid:
    """Grid of per-segment bit counts. A cell id encodes its coordinates as digits in base ``width + 1``.

    Stepping past the grid boundary carries into the next digit, which is safe because it only adds candidates.
    """

    segments: int
    max_distance: int

    @property
    def width(self) -> int:
        return BITS // self.segments

    def home(self, fingerprint: Column) -> Column:
        """Return the id of the cell that contains the fingerprint."""
        cell = lit(0).cast("bigint")
        for shift in range(0, BITS, self.width):
            segment = shiftrightunsigned(fingerprint, shift).bitwiseAND(
                (1 << self.width) - 1
            )
            cell = cell * (self.width + 1) + bit_count(segment)
        return cell

    def visit(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``cell`` within ``ceil(max_distance / 2)`` steps of its ``home`` cell."""
        steps = [
            sign * (self.width + 1) ** axis
            for axis in range(self.segments)
            for sign in (-1, 1)
        ]
        offsets = {0}
        for _ in range((self.max_distance + 1) // 2):
            offsets |= {offset + step for offset in offsets for step in steps}
        exploded = df.withColumn(
            "move", explode(lit(np.array(sorted(offsets), np.int64)))
        )
        return exploded.withColumn("cell", col("home") + col("move"))

    def link_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-tile edges from batches sorted by tile. The last tile is buffered, as it may span batches."""
        tiles = fingerprints = np.empty(0, np.int64)
        for batch in batches:
            tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
            fingerprints = np.concatenate(
                [fingerprints, batch["fingerprint"].to_numpy()]
            )
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            yield self._link(tiles[:last_tile_start], fingerprints[:last_tile_start])
            tiles = tiles[last_tile_start:]
            fingerprints = fingerprints[last_tile_start:]
        yield self._link(tiles, fingerprints)

    def _link(self, tiles: np.ndarray, fingerprints: np.ndarray) -> pa.RecordBatch:
        has_candidates = np.isin(tiles, tiles[1:][tiles[1:] == tiles[:-1]])
        tiles, (values, vertices) = tiles[has_candidates], np.unique(
            fingerprints[has_candidates], return_inverse=True
        )
        bits = values.view(np.uint64)
        shifts = np.arange(0, BITS, self.width, dtype=np.uint64)
        points = np.bitwise_count(
            bits[:, None] >> shifts & (1 << self.width) - 1
        ).astype(np.int8)

        roots = np.arange(len(values))
        rows = np.arange(len(tiles))
        lag = 1
        while len(rows := rows[rows + lag < len(tiles)]):
            rows = rows[tiles[rows] == tiles[rows + lag]]
            a, b = vertices[rows], vertices[rows + lag]
            in_range = np.abs(points[a] - points[b]).sum(axis=1) <= self.max_distance
            a, b = a[in_range], b[in_range]
            is_match = np.bitwise_count(bits[a] ^ bits[b]) <= self.max_distance
            roots = merge_roots(roots, a[is_match], b[is_match])
            lag = lag + 1
        is_non_root = roots != np.arange(len(values))
        return pa.record_batch(
            {"a": values[roots[is_non_root]], "b": values[is_non_root]}
        )


def _materialize_fingerprints(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Materialize ``(document, fingerprint)`` for each row, where ``document`` is its ``document_key``."""
    inputs = docs.select(
        document_key(id_column, text_column).alias("document"),
        column(text_column).alias("text"),
    )
    return materialize(
        with_fingerprints(inputs, "text", settings.shingle_words).drop("text")
    )


def _select_canonical_documents(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``(fingerprint, size, keeper, holds_keeper)``; ``keeper`` is the component's canonical document key."""
    # Deduplicate fingerprints first, so any number of identical documents becomes a single point.
    sort_key = struct(col("document.id").isNull().alias("unnamed"), "document")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("size")
        )
    )
    edges, n_edges = materialize_with_count(
        link_fingerprints(distinct, settings).withColumn("graph", lit(0))
    )
    components = connected_components(edges, n_edges).selectExpr(
        "id AS fingerprint", "component"
    )

    members = materialize(distinct.join(components, "fingerprint"))
    component_stats = members.groupBy("component").agg(
        F.min("first").alias("lead"), count("*").alias("n_points")
    )
    canonical_keys = join_high_cardinality_groups(
        members, component_stats, ["component"], "n_points"
    ).select("fingerprint", "lead")
    return distinct.join(canonical_keys, "fingerprint", "left").selectExpr(
        "fingerprint",
        "size",
        "coalesce(lead, first).document AS keeper",
        "coalesce(lead, first) = first AS holds_keeper",
    )


def _compute_simhash(words: pa.Array, shingle_words: int) -> int:
    if not len(words):
        return 0
    shingle_size = min(shingle_words, len(words))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, n_shingles, SHINGLES_AT_ONCE):
        batch_words = (
            words[start : start + SHINGLES_AT_ONCE + shingle_size - 1]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        shingles = map(
            b" ".join, zip(*(batch_words[offset:] for offset in range(shingle_size)))
        )
        hashes = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SHINGLE_SEED)))
        bit_counts += (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(np.packbits(2 * bit_counts > n_shingles), signed=True)
