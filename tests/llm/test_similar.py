"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from hearth.llm import similar

SHAPE = "vec_id long, embedding array<float>, label int, n_links string"


def all_pairs(rows, cosine):
    def usable(row):
        return row[1] and row[2] is not None and all(v is not None and np.isfinite(v) for v in row[1]) and any(row[1])

    good = [i for i, row in enumerate(rows) if usable(row)]
    unit = {i: np.array(rows[i][1], np.float32).astype(float) for i in good}
    unit = {i: x / np.linalg.norm(x) for i, x in unit.items()}
    links = {i: [j for j in good if i != j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= cosine] for i in good}
    result = []
    for i, row in enumerate(rows):
        seen, edge = {i}, [i]
        while edge:
            edge = [k for j in edge for k in links.get(j, []) if k not in seen and not seen.add(k)]
        least = min(rows[j][0] for j in seen)
        result.append((row[0], len(links.get(i, [])), least, row[0] == least))
    return result


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 24))
    near = [c + rng.normal(size=24) * noise for c in centres for noise in (0, 0.05, 0.1, 0.2, 0.25, 0.3)]
    crowd = [centres[0] + rng.normal(size=24) * 0.15 for _ in range(150)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*near, *near[:60], *crowd, *rng.normal(size=(200, 24))])]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, near[0].tolist()[:20], [1e30] * 24, [1e-30] * 24, [2.0] * 24]
    rows += [(900 + i, v, 0) for i, v in enumerate(odd)] + [(950, near[0].tolist(), None), (951, near[0].tolist(), 7)]
    return rows + rows[3:6]


@pytest.mark.parametrize("block, bucket", [(similar.BLOCK, similar.BUCKET), (20, 4)])
def test_links_equal_all_pairs(spark, monkeypatch, rows, block, bucket):
    """With more hashes or fewer, in blocks or whole buckets: nearly all links, and no wrong one."""
    monkeypatch.setattr(similar, "BUCKET", bucket)
    table = spark.createDataFrame([(*row, "x") for row in rows], SHAPE).repartition(3)
    found = sorted(map(tuple, similar.link_similar(table, block=block).collect()))
    want = sorted(all_pairs(rows, 0.93))
    assert [f[0] for f in found] == [w[0] for w in want]
    assert all(f[1] <= w[1] for f, w in zip(found, want))
    assert sum(f[1] for f in found) >= 0.995 * sum(w[1] for w in want)
    assert sum(f[2:] == w[2:] for f, w in zip(found, want)) >= 0.995 * len(want)


def test_no_vectors(spark):
    assert similar.link_similar(spark.createDataFrame([], SHAPE)).count() == 0
