"""Byte-level BPE of whole columns of text.

A tokenizer file in the JSON format of the ``tokenizers`` library gives the
vocabulary.  Text is cut into pieces of leading white space plus a word; no
merge crosses such a cut, so a piece always has the same ids.  Each distinct
piece of a slice is encoded once and its ids are put back by position.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from wellcast.llm.words import IS_SPACE, text_bytes

#: How byte-level BPE with this kind of file splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Last two UTF-8 bytes of the white-space characters outside ASCII.
WIDE_SPACES = {(0xC2, 0x85), (0xC2, 0xA0), (0x9A, 0x80), (0x80, 0xA8), (0x80, 0xA9), (0x80, 0xAF),
               (0x81, 0x9F), *((0x80, last) for last in range(0x80, 0x8B))}
WIDE_CODES = np.isin(np.arange(65536), [a << 8 | b for a, b in WIDE_SPACES])


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Bpe:
    """Encoder and id-to-piece table of one tokenizer file."""

    def __init__(self, content: str):
        import tiktoken

        spec = json.loads(content)
        letters = byte_letters()
        model, before = spec["model"], spec["pre_tokenizer"] or {}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in model["vocab"].items()}
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        in_order = all(ranks[bytes(letters[c] for c in a + b)] == 256 + i for i, (a, b) in enumerate(merges))
        if (spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space")
                or not before.get("use_regex", True) or not in_order):
            raise ValueError("only plain byte-level BPE files with ids in merge order are supported")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        size = max([*ranks.values(), *self.special.values()]) + 1
        pieces = [b""] * size
        for piece, i in ranks.items():
            pieces[i] = piece
        for piece, i in self.special.items():
            pieces[i] = piece.encode()
        self.pieces = pa.array(pieces, pa.large_binary())
        self.lengths = np.array([len(p) for p in pieces])

    def ids_of(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(self.encoding.encode(text, allowed_special="all"), np.int64)
        return np.array(self.encoding.encode_ordinary(text), np.int64)

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """The ids of each piece (an Arrow binary column), as if it stood alone.

        Pieces are encoded as one joined text for speed, and token lengths show
        where each one begins again.  Those that begin without white space get
        a line feed before them; those that end in white space would run into
        the next piece, so they are encoded by themselves.
        """
        data, offsets = binary_parts(pieces)
        first, last = data[offsets[:-1]], data[offsets[1:] - 1]
        before = data[np.maximum(offsets[1:] - 2, 0)].astype(np.int64)
        alone = IS_SPACE[last] | WIDE_CODES[before << 8 | last]
        inner, bare = IS_SPACE[first] & ~alone, ~IS_SPACE[first] & ~alone
        groups = [np.flatnonzero(g) for g in (inner, bare, alone)]
        body, at = binary_parts(pieces.take(pa.array(groups[0])))
        bare_pieces = pieces.take(pa.array(groups[1])).to_pylist()
        tail = np.cumsum([0, *(len(p) + 1 for p in bare_pieces)]) + len(body)
        ids = self.ids_of((body.tobytes() + b"".join(b"\n" + p for p in bare_pieces)).decode())
        places = np.append(0, np.cumsum(self.lengths[ids]))
        starts, stops = np.append(at[:-1], tail[:-1] + 1), np.append(at[1:], tail[1:])
        begins, ends, breaks = (np.searchsorted(places, x) for x in (starts, stops, tail[:-1]))
        if not (np.array_equal(places[begins], starts) and np.array_equal(places[ends], stops)):
            return pa.array([self.ids_of(p.decode()) for p in pieces.to_pylist()], pa.list_(pa.int32()))
        own = [self.ids_of(p.decode()) for p in pieces.take(pa.array(groups[2])).to_pylist()]
        together = np.concatenate([np.delete(ids, breaks), *own]).astype(np.int32)
        bounds = np.cumsum(np.concatenate([[0], ends - begins, [len(i) for i in own]])).astype(np.int32)
        back = np.empty(len(pieces), np.int64)
        back[np.concatenate(groups)] = np.arange(len(pieces))
        return pa.ListArray.from_arrays(bounds, together).take(pa.array(back))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's offset in them."""
        pieces, bounds = cut_pieces(texts)
        if not len(pieces):
            return np.zeros(0, np.int32), bounds
        coded = pieces.dictionary_encode()
        lists = self.encode_pieces(coded.dictionary).take(coded.indices)
        offsets = np.asarray(lists.offsets)
        return np.asarray(lists.flatten()), (offsets - offsets[0])[bounds].astype(np.int64)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts back from ids, by a join of ids to pieces in id order."""
        found = self.pieces.take(pa.array(ids))
        if not len(found):
            return [""] * (len(offsets) - 1)
        at = np.frombuffer(found.buffers()[1], np.int64, len(found) + 1)[offsets]
        data = memoryview(found.buffers()[2])
        return [str(data[a:b], "utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of an Arrow binary column without nulls."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before white space that follows a word; return the pieces and each text's first one."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_binary()), np.zeros(len(offsets), np.int64)
    space = IS_SPACE[data]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.flatnonzero(begins)
    wide = at[at > 1]
    wide = wide[data[wide - 1] > 127]
    begins[wide[WIDE_CODES[data[wide - 2].astype(np.int64) << 8 | data[wide - 1]]]] = False
    begins[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    at = np.flatnonzero(begins)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(at),
                                   [None, pa.py_buffer(np.append(at, len(data)).astype(np.int64)), pa.py_buffer(data)])
    return pieces, np.searchsorted(at, offsets)


@lru_cache(maxsize=2)
def from_content(content: str) -> Bpe:
    return Bpe(content)


class SharedBpe:
    """A tokenizer that tasks can use although only the driver reads its file (a few MB at most)."""

    def __init__(self, spark: SparkSession, path: str):
        self.content = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))

    def get(self) -> Bpe:
        return from_content(self.content.value)
