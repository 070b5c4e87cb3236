"""Fixtures for the sample documents and for lowering batch sizes so that short texts are chunked like long ones."""

import pyarrow.parquet as pq
import pytest

from cardsieve.llm import batches, bpe, byte_grams, simhash


@pytest.fixture(scope="session")
def documents(data_dir) -> dict[int, dict]:
    """Return the sample documents keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 700)
    monkeypatch.setattr(bpe, "ENCODED_BYTES", 4000)
    monkeypatch.setattr(byte_grams, "WINDOW_BYTES", 501)
    monkeypatch.setattr(byte_grams, "POOLED_BYTES", 3000)
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 37)
