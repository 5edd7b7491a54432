"""Byte-level BPE against the reference encoder and as an exact round trip."""

import hashlib
import os
import random
from array import array

import pytest
import tiktoken

from logflow.llm import byte_bpe

RANK_FILE = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x",
    "It's the end, they'll say; I'd've 'RE 123 4567",
    "Straße ñandú élève 漢字かな 😀👩‍👩‍👧 \x00\x1c\x85 ",
    "a" * 5_000,
    "ab" * 3_000 + " " * 2_000,
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(RANK_FILE)


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_merge_as_one_by_one(ranks, plain):
    letters, rng = ["ab ", "aaab", "the tion", "éàß1 ", "\n \tx", "漢字。"], random.Random(5)
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.randint(0, 80))) for _ in range(3_000)]
    ids = byte_bpe.PieceEncoder(ranks).encode(texts)
    assert [array("I", x).tolist() for x in ids] == [plain.encode_ordinary(t) for t in texts]


def test_documents_round_trip(spark, plain):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (1, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = byte_bpe.encode_documents(docs, RANK_FILE).collect()
    assert len(found) == len(rows)
    for r in found:
        text = r.row.text or ""
        assert array("I", r.ids).tolist() == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


def test_digests_of_stored_documents(spark, sf_dir, plain):
    found = {r.doc_id: r for r in byte_bpe.token_digests(spark, sf_dir, RANK_FILE).collect()}
    for doc_id, text in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect():
        ids = array("I", plain.encode_ordinary(text or ""))
        r = found.pop(doc_id)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert not found


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(docs, RANK_FILE).count() == 0
