"""Recall of near vectors, over random vectors with planted pairs at the least cosine that links."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from martcheck.llm import vectors


@pytest.mark.parametrize("lines, groups", [row[1:] for row in vectors.KEY_LINES])
def test_planted_pairs_are_found_with_keys_of_any_length(spark, monkeypatch, lines, groups):
    monkeypatch.setattr(vectors, "KEY_LINES", [(float("inf"), lines, groups)])
    draw, size, pairs = np.random.default_rng(lines), 48, 400
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    first = unit(draw.standard_normal((pairs, size)))
    aside = draw.standard_normal((pairs, size))
    aside = unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    near, far = (c * first + np.sqrt(1 - c * c) * aside for c in (0.9501, 0.9499))
    # The last quarter of the pairs lies just below the limit.
    second = np.where(np.arange(pairs)[:, None] < 300, near, far)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, second]))]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    linked = {r["vec_id"]: r["component_id"] for r in found if r["n_links"]}
    assert linked == {i + at: i for i in range(300) for at in (0, pairs)}


def test_pairs_that_share_a_single_crowded_key_are_found(spark, monkeypatch):
    def one_key(lines, groups):
        def run(batches):
            for batch in batches:
                yield pd.DataFrame({"id": batch["id"], "keys": [[7]] * len(batch)})
        return run

    monkeypatch.setattr(vectors, "_keys", one_key)
    monkeypatch.setattr(vectors.linked_pairs, "__defaults__", (16,))
    first = np.random.default_rng(1).standard_normal((60, 48))
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([first, first + 0.01]))]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["component_id"], r["n_links"]) for r in found} == {i: (i % 60, 1) for i in range(120)}
