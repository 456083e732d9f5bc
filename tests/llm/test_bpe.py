"""Byte-level BPE against the library whose files it reads."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from contrail.llm import bpe


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def test_ids_and_round_trip(spark, ranks):
    r = random.Random(5)
    made = ["".join(r.choices("aaabcdeé  \n\t.,!'st12漢字İ́\U0001f600\x00", k=r.choice([1, 5, 40, 400]))) for _ in range(500)]
    texts = [None, "", " ", "same", "same", "<|endoftext|>", "It's 42 tests.\r\n\n  End", "a" * 3000, " " * 700 + "x", "ab" * 400, *made]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    coded = bpe.encode_documents(docs, ranks)
    coded = coded.withColumn("back", bpe.bpe_decode(F.col("ids"), ranks))
    plain = tiktoken.Encoding("plain", pat_str=bpe.PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    rows = coded.collect()
    assert len(rows) == len(texts)
    for doc, ids, decoded, back in rows:
        assert ids == plain.encode_ordinary(texts[doc] or "") and decoded == back == (texts[doc] or "").encode()
    assert coded.where("doc_id < 0").collect() == []


def test_long_words_are_merged_alike_by_matrix_and_heap(ranks):
    r, vocabulary = random.Random(6), bpe.BytePairs(bpe.read_ranks(ranks))
    for size in (2, 3, 50, bpe.WIDEST):
        words = ["".join(r.choices("aab.s", k=size)).encode() for _ in range(50)]
        for word, ids in zip(words, vocabulary._merge_rows(words)):
            assert ids == vocabulary._merge_long(word)
