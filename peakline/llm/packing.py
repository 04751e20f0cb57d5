"""Packing of tokenized documents into sequences of a fixed length.

Documents are placed as they arrive, each in the open sequence that it fills
best. A task keeps a fixed number of sequences open; their free spaces are the
bits of one integer, so the best fit is its lowest set bit from the needed length
on. When another sequence is needed and none may be opened, the fullest closes.

Reading, tokenizing and packing are one pass without a shuffle. Tasks pack on their
own, so each may leave one sequence partly empty; tiny partitions are joined first.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from peakline.llm.batches import chunks, texts

#: Sequences that a task keeps open.
OPEN = 1024
#: Least bytes of text in a task, so that its last sequences hardly count.
TASK_BYTES = 8 << 20
#: Bytes of words and tokens that a worker remembers, and words tokenized at a time.
KNOWN_BYTES, BATCH = 48 << 20, 4096


class OpenSequences:
    """The open sequences of a task; bit s of ``free`` is set while one of them has room for s tokens."""

    def __init__(self, length: int, most: int = OPEN):
        self.length, self.most = length, most
        self.free, self.open, self.begun = 0, 0, 0
        self.by_space: dict[int, list[int]] = defaultdict(list)

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        self.open -= 1
        if not self.by_space[space]:
            self.free ^= 1 << space
        return sequence

    def place(self, tokens: int) -> tuple[int, int]:
        """The sequence for a piece of so many tokens, and its place there."""
        fits = self.free >> tokens
        if fits:
            space = tokens + (fits & -fits).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.open == self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            sequence, space = self.begun, self.length
            self.begun += 1
        if left := space - tokens:
            self.by_space[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.length - space


class WordTokens:
    """Token ids of many texts at once, with each distinct word tokenized once.

    For tokenizers that drop white space and never join a letter with a full stop
    or comma after it: there a text's tokens are those of its words, one after the
    other. ``end`` follows each text.
    """

    def __init__(self, definition: str, end: int):
        self.tokenizer, self.end = Tokenizer.from_str(definition), end
        self._forget()

    def _forget(self) -> None:
        # The first "word" stands for the end of a text; white space is never a word.
        self.words, self.ids, self.at = pa.array(["\n"]), np.array([self.end], "<u4"), np.array([0, 1])

    def _places(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the table of known words, which takes up the new ones."""
        if self.words.nbytes + self.ids.nbytes > KNOWN_BYTES:
            self._forget()
        places = pc.index_in(words, self.words)
        new = words.filter(places.is_null())
        places = np.array(places.fill_null(-1), np.int64)
        places[places < 0] = np.arange(len(new)) + len(self.words)
        found = [np.zeros(0, "<u4")]
        for at in range(0, len(new), BATCH):
            found += [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch(new[at : at + BATCH].to_pylist(), add_special_tokens=False)]
        self.words = pa.concat_arrays([self.words, new])
        self.ids = np.concatenate([self.ids, *found])
        self.at = np.concatenate([self.at, self.at[-1] + np.cumsum([len(ids) for ids in found[1:]], dtype=np.int64)])
        return places

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text starts (one more entry for the end)."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(column.fill_null(""), r"([a-zA-Z])([.,;:!?])", r"\1 \2"))
        coded = split.flatten().dictionary_encode()
        stops = np.cumsum(np.asarray(split.value_lengths()).astype(np.int64))
        words = np.insert(self._places(coded.dictionary)[np.asarray(coded.indices)], stops, 0)
        size = (self.at[1:] - self.at[:-1])[words]
        at = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.arange(at[-1]) + np.repeat(self.at[words] - at[:-1], size)]
        return ids, at[np.concatenate([[0], stops + np.arange(1, len(stops) + 1)])]


@lru_cache(maxsize=1)
def word_tokens(definition: str, end: int) -> WordTokens:
    """Kept by a Python worker for its next tasks, as they meet the same words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    return WordTokens(definition, end)


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per piece of a document: key, piece, start, length, ids, sequence_id, offset.

    A document is its token ids and then the id ``end``; a null text is empty. Documents
    of more than ``length`` tokens are cut into pieces of that length and a rest.
    ``ids`` holds a piece's tokens as unsigned 32-bit integers, lowest byte first. The
    pieces of a sequence lie in it without gaps, from offset 0 on. Rows that share
    a key, also a null one, are packed one by one. ``tokenizer`` is the path of a
    tokenizer file that the driver can read; see ``WordTokens`` for the kinds that fit.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = texts(docs, key, text)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequences = word_tokens(definition.value, end), OpenSequences(length)
        task = TaskContext.get().partitionId() << 33
        for c in chunks(batches):
            ids, at = tokens(c.column("text"))
            pieces = -(-np.diff(at) // length)
            owner = np.repeat(np.arange(c.num_rows), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            low = at[owner] + piece * length
            size = np.minimum(at[owner + 1] - low, length)
            placed = np.empty((len(size), 2), np.int64)
            longest_first = np.argsort(-size, kind="stable")
            placed[longest_first] = np.array([sequences.place(n) for n in size[longest_first].tolist()]).reshape(-1, 2)
            ends = np.concatenate([[0], np.cumsum(size) * 4]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": c.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece.astype(np.int32)), "start": pa.array(piece * length),
                "length": pa.array(size), "ids": pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
                "sequence_id": pa.array(task + placed[:, 0]), "offset": pa.array(placed[:, 1]),
            })

    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = rows.coalesce(max(1, size // TASK_BYTES)).mapInArrow(packed, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    return found.withColumnRenamed("doc_id", key)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    found = pack(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return found.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
