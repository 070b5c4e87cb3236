"""Exact-size random splits and samples.

Each row gets a random key hashed from its id. The key at the target rank is found with histogram passes
and then used as a filter threshold, so the rows themselves are never sorted or shuffled.
"""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cardsieve.functions.draws import SEED, random_key
from cardsieve.functions.values import quoted
from cardsieve.operators.lookups import join_groups
from cardsieve.operators.numbering import with_preceding_total
from cardsieve.operators.selection import select_ranks
from cardsieve.session import materialize, materialize_with_metrics

TEST_FRACTION = Fraction(1, 5)
# Statistics for up to this many classes are computed on the driver, in fewer passes. Beyond that they stay distributed.
MAX_COLLECTED_CLASSES = 16


def count_by_class(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Return the row count, ``n_rows``, for each non-null label."""
    return (
        df.filter(f"{quoted(label_col)} IS NOT NULL")
        .groupBy(label_col)
        .agg(expr("count(*) AS n_rows"))
    )


def collect_class_counts(
    df: DataFrame, label_col: str = "label"
) -> dict[int, int] | None:
    """Collect ``count_by_class`` as a dict, or return None if there are over ``MAX_COLLECTED_CLASSES`` classes."""
    counts = count_by_class(df, label_col).take(MAX_COLLECTED_CLASSES + 1)
    return dict(sorted(counts)) if len(counts) <= MAX_COLLECTED_CLASSES else None


def allocate_train_quotas(
    counts: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate training rows to classes by the largest remainder method, breaking ties by lowest label."""
    total = sum(counts.values())
    if total == 0:
        return dict.fromkeys(counts, 0)
    n_train = total - math.ceil(total * test_fraction)
    quotas = {label: n_train * count // total for label, count in counts.items()}
    by_remainder = sorted(
        counts, key=lambda label: (-(n_train * counts[label] % total), label)
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def class_lookup_sql(label_col: str, values_by_label: Mapping[int, int]) -> str:
    """Return a SQL expression that maps an integer label to a bigint, or to null for unknown labels."""
    if not values_by_label:
        return "bigint(NULL)"
    entries = ", ".join(
        f"{int(label)}L, {value}L" for label, value in values_by_label.items()
    )
    return f"try_element_at(map({entries}), bigint({quoted(label_col)}))"


def stratified_split(
    df: DataFrame,
    quotas: Mapping[int, int],
    id_col: str = "row_id",
    label_col: str = "label",
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: 'train' for a uniform sample of exactly ``quotas[label]`` rows per class, otherwise 'test'.

    Rows with a null label are dropped.
    """
    key = _split_key(id_col, seed)
    labelled_df = df.filter(f"{quoted(label_col)} IS NOT NULL")
    keys_df = labelled_df.selectExpr(
        quoted(label_col), f"{key} AS value", "1L AS weight"
    )
    cutoff_stats = select_ranks(
        keys_df, [label_col], lambda group, n: [quotas[group[0]] - 1]
    )
    cutoffs = {
        group[0]: cutoff
        for group, stats in cutoff_stats.items()
        for cutoff in stats.values.values()
    }
    return labelled_df.selectExpr(
        "*",
        f"if({key} <= {class_lookup_sql(label_col, cutoffs)}, 'train', 'test') AS split",
    )


def split_by_label(
    df: DataFrame, test_fraction: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split`` sized by ``allocate_train_quotas``, and ``label_test_rows``, for any class count."""
    counts = collect_class_counts(df)
    if counts is not None:
        quotas = allocate_train_quotas(counts, test_fraction)
        test_count_sql = class_lookup_sql(
            "label", {label: counts[label] - quotas[label] for label in counts}
        )
        return stratified_split(df, quotas, seed=seed).withColumn(
            "label_test_rows", expr(test_count_sql)
        )

    key = _split_key("row_id", seed)
    labelled_df = df.filter("label IS NOT NULL")
    quotas_df = with_preceding_total(
        _build_quota_table(count_by_class(df), test_fraction),
        ["label"],
        "n_rows",
        "start",
    )
    keys_df = labelled_df.selectExpr("label", f"{key} AS _cutoff", "1L AS one")
    ranked_df = with_preceding_total(keys_df, ["label", "_cutoff"], "one", "place")
    last_train_df = quotas_df.selectExpr("*", "start + quota - 1 AS place").join(
        ranked_df, ["label", "place"], "left"
    )
    cutoffs_df = last_train_df.selectExpr(
        "label", "n_rows AS _size", "_cutoff", "n_rows - quota AS label_test_rows"
    )
    return join_groups(labelled_df, cutoffs_df, ["label"], "_size").selectExpr(
        *map(quoted, df.columns),
        f"if({key} <= _cutoff, 'train', 'test') AS split",
        "label_test_rows",
    )


def _split_key(id_col: str, seed: int) -> str:
    return random_key(f"bigint({quoted(id_col)})", "split", seed)


def _build_quota_table(counts_df: DataFrame, test_fraction: Fraction) -> DataFrame:
    """Return ``(label, n_rows, quota)``, the distributed equivalent of ``allocate_train_quotas``."""
    counts_df, metrics = materialize_with_metrics(counts_df, total="sum(n_rows)")
    n = metrics["total"]
    n_train = n - math.ceil(n * test_fraction)
    scaled = f"CAST(n_rows AS decimal(19, 0)) * {n_train}"
    quotas_df = counts_df.selectExpr(
        "*",
        f"{scaled} DIV {n} AS whole",
        f"-bigint({scaled} % {n}) AS turn",
        "1L AS one",
    )
    n_unallocated = n_train - quotas_df.agg(F.sum("whole")).first()[0]
    ranked_df = with_preceding_total(quotas_df, ["turn", "label"], "one", "place")
    return materialize(
        ranked_df.selectExpr(
            "label", "n_rows", f"whole + int(place < {n_unallocated}) AS quota"
        )
    )


def with_nested_sample_flags(
    df: DataFrame,
    sample_sizes: Mapping[str, int],
    id_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a boolean column per entry in ``sample_sizes`` that flags a uniform sample of exactly that many rows.

    All rows are flagged if the input has fewer. Smaller samples are subsets of larger ones.
    """
    key = random_key(f"bigint({quoted(id_col)})", "sample", seed)
    # Use a generator for the constant group key; a literal key would be optimised into a nested-loop join.
    keys_df = df.selectExpr(
        f"posexplode(array({key})) AS (pool, value)", "1L AS weight"
    )
    cutoff_stats = select_ranks(
        keys_df, ["pool"], lambda group, n: sample_sizes.values()
    )
    cutoffs = cutoff_stats[(0,)].values if cutoff_stats else {}
    return df.withColumns(
        {
            name: expr(f"{key} < {cutoffs[size]}L" if size in cutoffs else "true")
            for name, size in sample_sizes.items()
        }
    )


def subset_by_ids(
    df: DataFrame, ids_df: DataFrame, id_col: str = "row_id"
) -> DataFrame:
    """Return the rows whose id is in ``ids_df``. The ids are deduplicated first to avoid join skew."""
    return df.join(ids_df.select(id_col).distinct(), id_col, "left_semi")
