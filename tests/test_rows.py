"""Test row deduplication, ID assignment, splitting, sampling and merging."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from cardsieve.operators.duplicates import deduplicate
from cardsieve.operators.sampling import (
    with_nested_sample_flags,
    stratified_split,
    allocate_train_quotas,
)
from cardsieve.plans.cleaning import clean_table
from cardsieve.plans.preparation import split_table
from cardsieve.queries import deliveries as queries


def test_deduplicate_preserves_signed_zeros_of_first_occurrence(spark):
    rows = [
        (4, 0.0, 0.0, None),
        (2, -0.0, 0.0, math.nan),
        (5, 1.0, -0.0, None),
        (3, 1.0, 0.0, None),
    ]
    deduped_df = deduplicate(
        spark.createDataFrame(rows, "row_id long, a double, b double, c double")
    )
    assert (
        repr(sorted(map(tuple, deduped_df.collect())))
        == "[(2, -0.0, 0.0, None), (3, 1.0, 0.0, None)]"
    )


def test_deduplicates_wide_table_with_string_column(spark):
    zero_columns = (f"double('-0.0') AS x{i}" for i in range(70))
    df = spark.range(6).selectExpr(
        "id AS row_id", "string(id % 2) AS `a.b`", *zero_columns
    )
    assert repr(sorted(deduplicate(df).collect())) == repr(df.take(2))


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(-3, 9), st.integers(1, 10**13), min_size=1))
def test_train_quotas_are_proportional_and_sum_to_train_size(counts):
    total = sum(counts.values())
    quotas = allocate_train_quotas(counts)
    assert sum(quotas.values()) == total * 4 // 5
    assert all(
        abs(quotas[label] * total - total * 4 // 5 * count) < total
        for label, count in counts.items()
    )


def test_train_quotas_break_ties_by_lowest_label():
    assert allocate_train_quotas({1: 2, 0: 2}) == {0: 2, 1: 1}


def test_samples_are_exact_nested_and_uniform(spark):
    sizes = {
        "large": 5000,
        "small": 500,
        "everything": 20_000,
        "more": 30_000,
        "nothing": 0,
    }
    sample_flags = with_nested_sample_flags(spark.range(20_000), sizes, "id").toPandas()
    assert sample_flags[list(sizes)].sum().tolist() == [5000, 500, 20_000, 20_000, 0]
    assert sample_flags.large[sample_flags.small].all()
    for name in ("large", "small"):
        bin_fractions = (
            np.bincount(sample_flags.id[sample_flags[name]] // 2000) / sizes[name]
        )
        assert np.abs(bin_fractions - 0.1).max() < 5 * math.sqrt(0.09 / sizes[name])
