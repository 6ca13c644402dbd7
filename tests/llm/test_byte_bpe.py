"""Byte-level BPE against the tiktoken library, and exact round trips."""

import tiktoken
from pyspark.sql import functions as F

from vectorloom.llm.byte_bpe import SPLIT_PATTERN, default_ranks_path, encode_documents, read_ranks, ByteBpe

# Made-up texts with odd white space, split characters and no spaces at all.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces   three ",
    "tabs\t\tand \n newlines\n\n  end \r\n",
    "it's we'll THEY'RE 12345 67,8",
    "naïve café – 東京タワー 👩‍👩‍👧 ü",
    " no break lines\x1c\x85",
    "x" * 3000,
    "word " * 5000,
    "日本語" * 4000,
    "<|endoftext|> is plain text",
]


def encoder():
    return tiktoken.Encoding("t", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(default_ranks_path()), special_tokens={})


def test_ids_offsets_and_bytes(spark):
    rows = [(i, text, "kept") for i, text in enumerate(TEXTS)] + [(3, "a", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_starts string")
    bpe = ByteBpe(spark, default_ranks_path())
    found = encode_documents(docs).withColumn("decoded", bpe.decode(F.col("token_ids"))).collect()
    assert len(found) == len(rows)
    plain = encoder()
    for row in found:
        text = TEXTS[row.doc_id] or ""
        assert row.token_ids == plain.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
        assert row.token_starts == (plain.decode_with_offsets(row.token_ids)[1] if text else [])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(docs).collect() == []
