"""Deduplication operators against brute force on small made-up documents."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa

from pyspark.sql import functions as F

from peakline.llm import line_chunks, near_copies, repeated_bytes
from peakline.llm.components import components
from made_up import prose


def _shingles(text: str | None) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (100, 102)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def test_near_copies_match_brute_force(docs):
    keyed = docs.where("doc_id is not null")
    rows = {r.doc_id: _shingles(r.text) for r in keyed.collect()}
    group = {i: i for i in rows}
    for _ in rows:
        for i, a in rows.items():
            for j, b in rows.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = near_copies.near_copies(docs.withColumn("component_id", F.lit("clash"))).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(rows[i]), group[i]) for i in rows}
    assert all(r.component_id is None for r in found if r.doc_id is None)


def test_one_near_copy_stays(docs):
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns
    ids = {r.doc_id for r in left.collect()}
    assert {5, 3, 4, 6, 7} <= ids and not {9, 12, 8, 23} & ids


def test_repeated_bytes_match_brute_force(docs):
    size = repeated_bytes.LENGTH
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    first: dict[bytes, int] = {}
    for key, data in rows:
        for i in range(len(data) - size + 1) if key is not None else ():
            first[data[i : i + size]] = min(first.get(data[i : i + size], key), key)
    wanted = []
    for key, data in rows:
        gone = [False] * len(data)
        for i in range(len(data) - size + 1) if key is not None else ():
            if first[data[i : i + size]] < key:
                gone[i : i + size] = [True] * size
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        wanted.append((key, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    found = repeated_bytes.drop_repeated_bytes(docs).collect()
    assert sorted(map(repr, wanted)) == sorted(repr((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))) for r in found)


def test_comparing_repeated_strings_takes_little_more_memory_than_they_do():
    n, size = 40_000, repeated_bytes.PLACES - 1 + repeated_bytes.LENGTH
    around = pa.array([f"{i % (n // 2):0{size}d}".encode() for i in range(n)], pa.binary())
    tracemalloc.start()
    found = repeated_bytes.repeats(around, np.full(n, repeated_bytes.PLACES - 1), np.arange(n))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (found[n // 2 :] == (1 << repeated_bytes.PLACES) - 1).all()
    assert peak < 8 * n * size


def _with_parts_elsewhere(i: int, n: int, change: int = 0) -> list[tuple]:
    """A passage that documents 2 and 5 of a group share, while its parts stand in all others."""
    passage = prose(10_000 + i, n).split()
    edited = [f"changed{j}" if change and j % change == i % change else word for j, word in enumerate(passage)]
    parts = [passage[: n * 2 // 3], passage[n // 3 :], passage, passage[: n * 2 // 3], passage[n // 3 :], edited]
    return [(100 * j + i, f"{prose(20_000 + 100 * j + i, 60)} {' '.join(part)} {prose(30_000 + 100 * j + i, 60)}") for j, part in enumerate(parts)]


def test_repeated_lines_go_and_the_rest_stays_as_it_was(spark):
    block = "\n".join(f"notice {i}" for i in range(40))
    rows = [(1, "first\n" + block + "\nlast"), (2, "other\nhead\n" + block), (3, None), (4, ""), (5, "a\n\nb\n"), (None, block), (6, "single")]
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for key, text in rows:
        if key != 2:
            assert found[key].text == text and found[key].n_removed == 0
    left = found[2].text.split("\n")
    assert found[2].n_lines == 42 and found[2].n_removed == 42 - len(left) > 20  # boundaries follow the content, not the position
    assert left[:2] == ["other", "head"]


def test_short_runs_of_lines_go_whatever_stands_around_them(spark):
    runs = [[f"run {i} line {j}" for j in range(2 + i % 4)] for i in range(40)]
    rows = [(1000 * copy + i, "\n".join([f"before {copy} {i}", *run, f"after {copy} {i}"])) for copy in (0, 1) for i, run in enumerate(runs)]
    rows.append((5000, "same\nsame\nsame\nsame"))
    found = {r.doc_id: r for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, run in enumerate(runs):
        assert found[i].n_removed == 0
        assert (found[1000 + i].text, found[1000 + i].n_removed) == (f"before 1 {i}\nafter 1 {i}", len(run))
    assert found[5000].text == "same\nsame"


def test_blank_lines_stay_and_rows_that_share_a_key_keep_their_own_lines(spark):
    rows = [(1, "one\n\n\ntwo"), (2, "three\n\n\ns"), (3, "a\n\nb\n \nc"), (4, "x\na\n\nb\n \nc\ny"), (5, "a\nb"), (6, "\n\n\n"),
            (9, "own 1\nown 2\nown 3"), (9, "a\n\nb\nleft")]
    found = sorted((r.doc_id, r.text) for r in line_chunks.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == sorted([*rows[:3], (4, "x\ny"), *rows[4:7], (9, "left")])
