"""BPE encoding, token-id files and packing against the tokenizers library and exact round trips."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from wellcast.llm import encoding
from wellcast.llm.bpe import tokenizer_file
from wellcast.llm.encoding import decode_ids, encode_texts
from wellcast.llm.id_files import EliasFano, IdFile, read_id_files, write_id_files
from wellcast.llm.packing import packed_pieces, plan_packing, token_pieces

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "tail \n", "x<|endoftext|> y", "<|endoftext|>", "it's 12,5 % of été", "  wide　　 spaces  x",
    "中文没有空格" * 50, "same text", "same text", "long " * 30000, "tab\tand\r\nlines\n\n\n  end", "a\x1cb \x85 c", "🙂 🙂🙂",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, b"x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids binary").repartition(3).cache()


def expected(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("group_bytes", [encoding.GROUP_BYTES, 500])
def test_ids_equal_the_library_and_decode_to_the_text(docs, tokenizer, monkeypatch, group_bytes):
    monkeypatch.setattr(encoding, "GROUP_BYTES", group_bytes)
    found = {r["doc_id"]: r for r in decode_ids(encode_texts(docs, tokenizer_file()), tokenizer_file()).collect()}
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == expected(tokenizer, text)
        assert found[i]["decoded"] == (text or "")
    assert encode_texts(docs.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [0, 1, 2, 3], [7, 7, 1 << 40], list(range(0, 90000, 7)), [3] * 5000])
def test_elias_fano_returns_every_number(values):
    coded = EliasFano.of(np.array(values, np.uint64))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(0, len(values), 97)] == values[::97]


def test_id_files_hold_all_documents_in_order(docs, tokenizer, spark, tmp_path):
    files = write_id_files(docs, tokenizer_file(), end_id=0, folder=f"file://{tmp_path}/ids", file_ids=2000)
    starts = {r["file"]: r["start"] for r in files.collect()}
    at = 0
    for r in sorted(read_id_files(spark, f"file://{tmp_path}/ids").collect(), key=lambda r: r["doc_id"]):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == [*expected(tokenizer, TEXTS[r["doc_id"]]), 0]
        assert starts[r["file"]] + r["start_in_file"] == at
        at += len(ids)
    assert len(starts) > 1
    name = sorted(starts)[0]
    first = IdFile((tmp_path / "ids" / name).read_bytes())
    assert first.doc_id(0) == 0 and first.ids(0).tolist() == [0]


def test_pieces_fill_sequences_without_gaps(docs, tokenizer):
    pieces = token_pieces(docs, tokenizer_file(), 2, 64).collect()
    by_doc = defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == len(by_doc[p["doc_id"]]) and p["length"] == len(p["ids"]) // 4
        assert p["piece"] == 0 or p["length"] == 64
        by_doc[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert dict(by_doc) == {i: [*expected(tokenizer, t), 2] for i, t in enumerate(TEXTS)}
    packed = packed_pieces(docs, tokenizer_file(), capacity=64).collect()
    room = defaultdict(list)
    for p in packed:
        room[p["sequence_id"]].append((p["offset"], p["length"]))
    for places in room.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(packed) == len(pieces)
    assert packed_pieces(docs.limit(0), tokenizer_file()).count() == 0


@pytest.mark.parametrize("kind", ["even", "short", "one length"])
def test_packing_is_close_to_the_fewest_sequences(kind):
    lengths = {"even": np.random.default_rng(0).integers(1, 1025, 50000),
               "short": np.minimum(1024, np.random.default_rng(0).exponential(300, 50000).astype(int) + 1),
               "one length": np.full(5000, 512)}[kind]
    plan = plan_packing(np.bincount(lengths, minlength=1025), 1024)
    assert plan[:, 2].sum() == len(lengths)
    assert (plan[:, 3] + plan[:, 2]).max() <= 1.005 * -(-lengths.sum() // 1024)
