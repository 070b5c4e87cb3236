"""Small test tables with assorted data quality issues. All data, including the corrupted CSV text, is synthetic."""

import numpy as np
import pyarrow as pa

from cardsieve.schema import CSV_COLUMN_NAMES, FEATURES, FEATURES_AND_LABEL, N_FEATURES

NAN, INF = float("nan"), float("inf")
_VECTOR_TYPE = pa.list_(pa.float64())


def transactions(n_rows: int = 400, seed: int = 1) -> pa.Table:
    """Build transactions with rare but learnable fraud, missing and invalid values, and a heavily duplicated row."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n_rows):
        label = int(i % 11 == 0)
        row = dict(zip(FEATURES, rng.standard_t(5, N_FEATURES) + 0.4 * label))
        row |= {
            "time_s": float(rng.integers(0, 172_800)),
            "v2": -row["v1"] + rng.normal(0, 0.3),
            "v28": row["v27"] + rng.normal(0, 0.45),
            "amount": round(rng.lognormal(3, 1), 1),
        }
        rows.append(
            {
                "merchant_id": 7 if i % 3 else int(rng.integers(100, 140)),
                **row,
                "label": label,
            }
        )

    overrides = [
        {"amount": None},
        {"amount": NAN},
        {"amount": -500.0, "time_s": -1.0},
        {"amount": -INF},
        {"v3": INF},
        {"v4": -0.0, "time_s": -0.0},
        {"v4": 0.0, "time_s": 0.0},
        {"time_s": NAN, "merchant_id": None},
        {"label": None},
        {"label": 2},
        {"label": 1, "amount": None},
        {"label": 1, "amount": 1e6},
        dict.fromkeys(FEATURES_AND_LABEL),
    ]
    rows += (
        [rows[1] | override for override in overrides]
        + [rows[2]] * (n_rows // 3)
        + rows[:12]
    )
    rows += [
        rows[3] | {"merchant_id": 200 + i, "v5": rows[3]["v5"] + i % 2 / 8}
        for i in range(8)
    ]
    rows += [rows[11] | {"merchant_id": 300 + i} for i in range(6)]
    rows_with_ids = [{"row_id": 3 * i - 20, **row} for i, row in enumerate(rows)]
    table = pa.Table.from_pylist([rows_with_ids[i] for i in rng.permutation(len(rows))])
    return table.set_column(
        table.num_columns - 1, "label", table["label"].cast(pa.int32())
    )


def make_vectors(seed: int = 3) -> np.ndarray:
    """Generate two blobs, tight clusters, an evenly spaced chain, a shared border point, ties and many duplicates."""
    rng = np.random.default_rng(seed)
    basis = np.eye(N_FEATURES)
    blobs = (
        rng.normal(0, 0.5, (90, N_FEATURES)) + rng.choice([-7, 7], (90, 1)) * basis[0]
    )
    clusters = [
        rng.normal(0, 3, N_FEATURES) + rng.normal(0, stddev, (size, N_FEATURES))
        for size, stddev in ((25, 0.2), (16, 0.05), (4, 0.1))
    ]
    chain = 12 * basis[2] + np.arange(-10, 10)[:, None] * basis[1]
    shared_border = (
        -12 * basis[2]
        + np.array([0, 0.25, 0.5, 0.75, 1, 3, 5, 5.25, 5.5, 5.75, 6])[:, None]
        * basis[3]
    )
    star = 15 * basis[4] + np.vstack([0 * basis[0], 2 * basis[5:9], -2 * basis[5:9]])
    duplicates = np.tile(blobs[0], (80, 1))
    # Multiples of 1/1024 make every squared distance exact, so floating-point rounding cannot break ties.
    return rng.permutation(
        np.round(
            np.vstack([blobs, *clusters, chain, shared_border, star, duplicates]) * 1024
        )
        / 1024
    )


def points() -> pa.Table:
    """Build points from ``make_vectors`` with non-consecutive IDs, followed by rows with invalid vectors."""
    valid = make_vectors().tolist()
    invalid = [
        None,
        [],
        valid[0][:-1],
        valid[0] * 2,
        *([value, *valid[0][1:]] for value in (None, NAN, INF, -INF)),
    ]
    n_rows = len(valid) + len(invalid)
    labels = [
        None if i % 41 == 5 else 2 if i in (1, 2) else int(i % 9 == 0)
        for i in range(n_rows)
    ]
    return pa.table(
        {
            "point_id": [2**53 + 1 + 2 * i for i in range(n_rows)],
            "features": pa.array(valid + invalid, _VECTOR_TYPE),
            "label": pa.array(labels, pa.int32()),
        }
    )


def segments() -> pa.Table:
    """Build clustering runs with imbalanced and singleton clusters, noise, nulls, duplicates and unknown IDs."""
    rows = []
    for i, point in enumerate(points().to_pylist()):
        x0 = np.nan_to_num((point["features"] or [0])[0] or 0, posinf=0, neginf=0)
        clusters = {
            "coarse": int(x0 > 0),
            "fine": (
                None
                if i % 50 == 7
                else -1 if i % 6 == 0 else 900 + i if i % 40 == 1 else int(x0) + 50
            ),
            "watchlist": 5 if i % 30 else i % 4,
            "trial": -(i % 2),
            "aborted": -1,
            "Coarse": None,
        }
        rows += [(point["point_id"], run, cluster) for run, cluster in clusters.items()]
    rows += [rows[6]] * 300 + rows[:30] + [(-5, "coarse", 9)]
    ids, runs, clusters = zip(*rows)
    return pa.table(
        {
            "point_id": ids,
            "run_name": runs,
            "cluster_no": pa.array(clusters, pa.int32()),
        }
    )


def codebooks() -> pa.Table:
    """Build a two-unit codebook and a 2x3 grid with two identical units and one that is never the best match."""
    weights = np.round(np.random.default_rng(4).normal(0, 1, (8, N_FEATURES)) * 64) / 64
    weights[4], weights[7] = weights[3], 500
    weights[5, 0] = -7
    positions = [("pair", i, 0, i) for i in range(2)] + [
        ("sheet", i, i // 3, i % 3) for i in range(6)
    ]
    names, units, xs, ys = zip(*positions)
    columns = {
        "codebook_name": names,
        "unit_no": units,
        "grid_x": pa.array(xs, pa.int32()),
    }
    return pa.table(
        {**columns, "grid_y": pa.array(ys, pa.int32()), "weights": weights.tolist()}
    )[::-1]


def models() -> pa.Table:
    """Build a model with small weights, a sparse model, and one whose scores overflow the exponential."""
    centers = [86_400.0, *[0.0] * 28, 20.0]
    scales = [86_400.0, *[1.5] * 28, 30.0]
    weights = {
        "mild": [0.3] * N_FEATURES,
        "it's \\ lean": [0.0, 2.0] + [0.0] * 28,
        "steep": [400.0] * N_FEATURES,
    }
    return pa.Table.from_pylist(
        [
            {
                "model_name": name,
                "intercept": -2.0,
                "centers": centers,
                "scales": scales,
                "weights": values,
            }
            for name, values in weights.items()
        ]
    )


def make_scores() -> pa.Table:
    """Build scores (distinct, heavily tied, single-class or all invalid per scorer), plus duplicates and unknown IDs."""
    rng = np.random.default_rng(5)
    rows = []
    for row in transactions().select(["row_id", "label"]).to_pylist():
        score = rng.beta(1 + 3 * (row["label"] == 1), 3)
        rows += [
            (row["row_id"], "incumbent", score),
            (row["row_id"], "rulebook", round(score * 4) / 4),
        ]
        if row["label"] == 0 and score < 0.1:
            rows.append((row["row_id"], "pilot", score))
    rows += [
        (-20, "challenger", NAN),
        (-17, "challenger", None),
        (-14, "challenger", INF),
        (-99, "pilot", 0.9),
    ]
    return pa.table(
        dict(
            zip(
                ("row_id", "scorer", "score"), zip(*rows, *[rows[0]] * 300, *rows[-40:])
            )
        )
    )


def make_attributes() -> pa.Table:
    """Build categories that differ only in case, spaces or Unicode composition, or in UTF-8 vs. UTF-16 sort order."""
    channels = ["web", "web", "web", "Web", " web", "", None]
    categories = ["café", "café", "a.b, `c`", "Ａ", "\U0001f4b3", None]
    rows = [
        {
            "row_id": i,
            "channel": channels[i % 7],
            "card_product": None if i % 2 else "web",
            "installments": i % 12,
            "merchant_category": categories[i % 6],
            "statement_text": "x" * 5000 if i == 3 else f"shop {i % 20}",
        }
        for i in range(90)
    ]
    return pa.Table.from_pylist(rows + rows[:9])


def make_csv_record(columns=FEATURES_AND_LABEL, **overrides) -> str:
    """Build a CSV line from valid defaults and the given field overrides."""
    defaults = {name: f"0.{i}5" for i, name in enumerate(FEATURES)} | {"label": "0"}
    return ",".join(str((defaults | overrides)[name]) for name in columns)


def make_csv_header(columns=FEATURES_AND_LABEL, quote: str = "") -> str:
    """Build the schema's CSV header in the given column order."""
    return ",".join(f"{quote}{CSV_COLUMN_NAMES[name]}{quote}" for name in columns)
