"""Vector codes against plain integer arithmetic, on made-up vectors."""

import hashlib
import math

import numpy as np
import pytest

from bankflow.llm import vector_codes as vc

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize("size", [10, 1 << 20, 1 << 30])
def test_products_of_limbs_are_exact(size):
    rng = np.random.default_rng(3)
    x, y = rng.integers(-size, size + 1, (20, 5)), rng.integers(-size, size + 1, (9, 5))
    x[0], y[0] = -size, size
    wanted = [[sum(int(a) * int(b) for a, b in zip(u, v, strict=True)) for v in y] for u in x]
    wrapped = [[(w + 2**63) % 2**64 - 2**63 for w in row] for row in wanted]
    assert vc.exact_dots(x, y).tolist() == wrapped


def plainly(rows, entries=256):
    """Codes, errors and codebooks by loops over Python integers."""
    kept = sorted((i, [math.floor(1024 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 4
    cut = [[v[p * width : (p + 1) * width] for p in range(4)] for _, v, _ in kept]
    books = [[parts[p] for parts in cut[:entries]] for p in range(4)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))

    for _ in range(4):
        for p in range(4):
            members = {}
            for parts in cut:
                members.setdefault(nearest(parts[p], books[p])[1], []).append(parts[p])
            books[p] = [[sum(c) // len(c) for c in zip(*members[i], strict=True)] if i in members else e for i, e in enumerate(books[p])]
    found, by_label = {}, {}
    for (i, _, label), parts in zip(kept, cut, strict=True):
        best = [nearest(parts[p], books[p]) for p in range(4)]
        found[i] = ("".join(f"{e:02x}" for _, e in best), sum(d for d, _ in best))
        by_label[label] = by_label.get(label, 0) + found[i][1]
    numbers = ",".join(str(c) for book in books for entry in book for c in entry)
    checksum = hashlib.sha256(numbers.encode()).hexdigest()
    return {i: (i, *found[i], by_label[label], checksum) for i, _, label in kept}


@pytest.mark.parametrize("n", [600, 40])
def test_embeddings_equal_plain_integers(spark, tmp_path, n):
    rng = np.random.default_rng(n)
    values = rng.normal(scale=0.3, size=(n, 8)).astype(np.float32).tolist()
    values[5:9] = [values[4]] * 4
    rows = [(3 * i, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(values)]
    odd = [None, [], [NAN] * 8, [1.0] * 7 + [INF], [None] + [1.0] * 7]
    rows += [(3 * i + 1, v, 1) for i, v in enumerate(odd)] + [(7_000, [0.0] * 8, 9)]
    spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = vc.compress_embeddings(spark, str(tmp_path))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r.vec_id: tuple(r) for r in found.collect()} == plainly(rows)


def test_odd_tables(spark):
    schema = "vec_id bigint, embedding array<double>, label string, code int"
    empty = vc.scaled_vectors(spark.createDataFrame([], schema))
    assert vc.encode_vectors(empty, vc.fit_codebooks(empty)).count() == 0
    # Lengths that differ and don't split in four are filled up with zeros; ids repeat; one component is too large.
    rows = [(1, [1.0, 2.0, 3.0], "a", 1), (1, [1.0, 2.0, 3.0], "a", 1), (None, [0.5], None, 2), (2, [1e9], "a", 3), (3, [-1.0] * 5, "b", 4)]
    kept = vc.scaled_vectors(spark.createDataFrame(rows, schema))
    books = vc.fit_codebooks(kept)
    coded = vc.encode_vectors(kept, books).collect()
    assert sorted((r.vec_id or 0, r.label, r.error) for r in coded) == [(0, None, 0), (1, "a", 0), (1, "a", 0), (3, "b", 0)]
    assert {r.vec_id: books.decode(r.code).tolist() for r in coded}[3] == [-1024] * 5 + [0] * 3
