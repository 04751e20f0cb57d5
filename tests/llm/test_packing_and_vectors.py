"""Packing against plain tokenization; vector codes and whitening against brute force."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peakline.llm import packing, vector_codes, whitening
from made_up import SCHEMA, prose

VECTORS = "vec_id long, embedding array<double>, label string"
ODD = [(None, [0.5] * 8, None), (900, None, "a"), (901, [0.1, None] * 4, "a"), (902, [math.nan] * 8, "a"), (903, [math.inf] * 8, None), (904, [0.25] * 5, "short"), (905, [], "short")]


def vectors(n: int) -> list[tuple]:
    rng = random.Random(n)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice(["a", "b", None])) for i in range(n)]
    return rows + [(500 + i, rows[0][1], "a") for i in range(n // 3)]


def whole(rows: list[tuple]) -> list[tuple]:
    """Rows whose vectors take part, as whole numbers, null keys first."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    return sorted(((i, [math.floor(1024 * x) for x in v] + [0] * (8 - len(v)), k) for i, v, k in kept), key=lambda r: (r[0] is not None, r[0] or 0))


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packed_pieces_are_the_documents_tokens(spark, docs, tokenizer):
    more = [(50, "It's 2 o'clock, isn't IT?\tYes\x0b\x0cno x ́y", "en", "s", 0), (51, prose(9, 900), "en", "s", 0)]
    rows = docs.unionByName(spark.createDataFrame(more, SCHEMA)).withColumn("length", F.lit("clash"))
    plain = Tokenizer.from_file(tokenizer)
    wanted = []
    for r in rows.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
        wanted += [(r.doc_id, at // 200, at, ids[at : at + 200]) for at in range(0, len(ids), 200)]
    found = packing.pack(rows, tokenizer, length=200).collect()
    assert sorted(map(repr, wanted)) == sorted(repr((r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist())) for r in found)
    sequences: dict[int, list] = {}
    for r in found:
        assert r.length == len(r.ids) // 4
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 200
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 200 + 1


def test_no_documents_give_no_pieces(no_docs, tokenizer):
    assert packing.pack(no_docs, tokenizer).isEmpty()


def test_a_long_text_is_tokenized_in_pieces_of_memory_and_words_may_be_forgotten(tokenizer, monkeypatch):
    import pyarrow as pa

    text = prose(1, 5000)
    with open(tokenizer, encoding="utf-8") as file:
        tokens = packing.WordTokens(file.read(), end=1)
    once, _ = tokens(pa.array([text]))
    monkeypatch.setattr(packing, "KNOWN_BYTES", 1000)
    again, at = tokens(pa.array(["", text, None]))
    assert at.tolist() == [0, 1, 1 + len(once), 2 + len(once)] and again[1:-1].tolist() == once.tolist()


def test_the_best_fit_is_taken_and_the_fullest_sequence_closes():
    open_ones = packing.OpenSequences(10, most=2)
    assert [open_ones.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert open_ones.place(3) == (1, 7)  # fills the second exactly, though the first has room too
    assert [open_ones.place(n) for n in (8, 9)] == [(2, 0), (3, 0)]  # the third, with 2 left, closes for the fourth
    assert open_ones.place(2) == (0, 6) and open_ones.place(2) == (0, 8)
    assert open_ones.place(10) == (4, 0) and open_ones.place(1) == (3, 9)


def test_codes_match_brute_force(spark):
    rows = [*vectors(60), *ODD]
    found, codebooks = vector_codes.compress(spark.createDataFrame(rows, VECTORS).repartition(3))
    kept = whole(rows)
    parts = np.array([r[1] for r in kept]).reshape(len(kept), 4, 2)
    books = parts[:256].transpose(1, 0, 2).copy()

    def nearest():
        far = ((parts.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=0)

    for _ in range(4):
        entry, _ = nearest()
        for p in range(4):
            for e in set(entry[p]):
                own = parts[entry[p] == e, p]
                books[p, e] = own.sum(axis=0) // len(own)
    entry, error = nearest()
    assert (books == codebooks).all()
    by_label = {label: sum(int(e) for e, r in zip(error, kept, strict=True) if r[2] == label) for label in {r[2] for r in kept}}
    wanted = [(i, label, entry[:, at].tolist(), int(error[at]), by_label[label]) for at, (i, _, label) in enumerate(kept)]
    assert sorted(map(repr, wanted)) == sorted(repr((r.vec_id, r.label, r.code, r.error, r.label_error)) for r in found.collect())


def test_no_entry_left_out_by_a_cell_is_nearer():
    rng = np.random.Generator(np.random.PCG64(4))
    entries, parts = rng.integers(-300, 300, (40, 3)), rng.integers(-300, 300, (3000, 3))
    entries[7] = entries[3]
    far = ((parts[:, None] - entries) ** 2).sum(axis=2)
    search = vector_codes.NearestEntries(entries)
    for _ in range(2):  # the second time from the remembered cells
        entry, distance = search(parts)
        assert (entry == far.argmin(axis=1)).all() and (distance == far.min(axis=1)).all()
    assert search.possible.mean() < 0.3


def test_whitened_vectors_match_a_dense_decomposition(spark):
    rows = [*vectors(60), *ODD]
    found = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(3), 5).collect()
    x = np.array([r[1] for r in whole(rows)])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    wanted = centred @ axes[:, :-6:-1] / np.sqrt(values[:-6:-1])
    got = sorted(found, key=lambda r: (r.vec_id is not None, r.vec_id or 0))
    coordinates = np.array([r.whitened for r in got])
    assert np.abs(coordinates * np.sign((coordinates * wanted).sum(axis=0)) - wanted).max() < 1e-9
    assert [r.deviation for r in got] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert all(r.n == n and r.identity_error < 1e-9 for r in got)
    assert np.allclose(got[0].explained, values[:-6:-1] / values.sum())


@pytest.mark.parametrize("values", [[5, 3, 1, 0.5], [2, 2, 2, 1], [1, 1, 1, 1], [7, 0, 0, 0], [3, 3 - 1e-13, 1, 0], [0, 0, 0, 0]])
def test_eigenvalues_are_counted_and_found(values):
    axes, _ = np.linalg.qr(np.random.Generator(np.random.PCG64(2)).standard_normal((4, 4)))
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    assert [whitening.count_above(matrix, s) for s in (0.7, 1.5, 6)] == [sum(v > s for v in values) for s in (0.7, 1.5, 6)]
    found, vectors_found = whitening.leading_eigenpairs(matrix, 3)
    assert np.allclose(found, [v for v in values[:3] if v], atol=1e-12)
    assert np.allclose(matrix @ vectors_found, vectors_found * found, atol=1e-12)
    assert np.allclose(vectors_found.T @ vectors_found, np.eye(len(found)), atol=1e-12)


def test_counts_hold_where_single_pivots_fail():
    assert whitening.count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1


def test_tables_without_or_with_equal_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert vector_codes.compress(none)[0].isEmpty() and whitening.whiten(none).isEmpty()
    same = spark.createDataFrame([(i, [0.5] * 8, None) for i in range(5)], VECTORS)
    assert {tuple(r.code) for r in vector_codes.compress(same)[0].collect()} == {(0, 0, 0, 0)}
    assert [r.whitened for r in whitening.whiten(same).collect()] == [[]] * 5
    huge = spark.createDataFrame([(1, [1e300, 0.0], "a"), (2, [0.0, -1e300], None)], VECTORS)
    assert vector_codes.compress(huge)[0].count() == 2 and len(whitening.whiten(huge).first().whitened) == 1
