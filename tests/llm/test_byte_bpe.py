"""Byte-level BPE against the tiktoken library, for whole texts and after edits."""

import os
import random

import pytest
from pyspark.sql import functions as F

from clicklens.llm import byte_bpe

# Made up: empty and odd texts, special strings, rare white space, runs of one character.
ODD = ["", None, " a", "a  ", " ", "don't  stop\t\n it's I'll", "日本 語 é", "x<|endoftext|> y", "\x85 a \x1c b", "y" * 3000, "=" * 70 + "\n" * 9, "ab" * 500, "a b　c", "123 4567890", "\U0001f600\U0001f600 ok"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library(path):
    import tiktoken

    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_vocabulary(path).ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, data_root, path, library):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame(list(enumerate(ODD, -100)), "doc_id long, text string")).withColumn("ids", F.lit("clash"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = byte_bpe.encode_texts(docs, path)
    assert {r.doc_id: r.ids for r in found.collect()} == {i: library.encode_ordinary(t) for i, t in texts.items()}
    assert {r.doc_id: bytes(r.ids).decode() for r in byte_bpe.decode_ids(found, path).collect()} == texts
    assert byte_bpe.encode_texts(docs.limit(0), path).collect() == []
    assert byte_bpe.decode_ids(spark.createDataFrame([(1, None)], "n int, ids array<int>"), path).first().ids is None


def test_random_bytes_of_few_letters_equal_the_library(path, library):
    r, vocabulary = random.Random(1), byte_bpe.read_vocabulary(path)
    for letters in ("ab", "eatsnori", "e t", "'sldt ", " \n\t", "=-*", "0123", "éè日"):
        for _ in range(150):
            text = "".join(r.choice(letters) for _ in range(r.randrange(40)))
            assert vocabulary.encode([text]) == [library.encode_ordinary(text)]


def test_edited_texts_keep_exact_ids(path, library):
    r = random.Random(2)
    parts = ["the", " ", "  ", "\n", "'", "s", "'ll", "ll", " don", "é", "12", "!", "\t \n", "token", "日"]
    some = lambda n: "".join(r.choice(parts) for _ in range(r.randrange(n)))
    edited = byte_bpe.EditableText(byte_bpe.read_vocabulary(path), some(40))
    for turn in range(600):
        if turn % 3:
            start = r.randrange(len(edited.text) + 1)
            edited.replace(start, min(len(edited.text), start + r.randrange(6)), some(4))
        else:
            edited.append(some(3))
        assert edited.ids == library.encode_ordinary(edited.text)


def test_an_edit_encodes_only_what_it_touches(path, monkeypatch):
    vocabulary, seen = byte_bpe.read_vocabulary(path), []
    edited = byte_bpe.EditableText(vocabulary, "word " * 1000 + "x" * 5000)
    before = byte_bpe.Vocabulary.last_tokens

    def counted(self, data, known=None):
        seen.append(len(data) - len(known or []))
        return before(self, data, known)

    monkeypatch.setattr(byte_bpe.Vocabulary, "last_tokens", counted)
    edited.append("yz")
    edited.replace(2500, 2501, "b")
    assert sum(seen) < 30
