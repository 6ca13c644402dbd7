"""Byte-level BPE: texts to token ids and back to the exact bytes.

The vocabulary is a rank file (one ``base64(token bytes) rank`` pair a line).
The ``tokenizers`` library encodes Arrow batches; it works on characters, so
every byte is mapped to a printable character and back. Rank files list no
merges: any two neighbours whose joint bytes are a token may merge, lowest
rank first, so all such pairs become the merge list.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encodings of words that a task keeps for the next texts (about 200 bytes each).
CACHED_WORDS = 200_000
#: Rows of an Arrow batch that are encoded together.
ROWS = 256
# Between a visible character and a single space before another one, the split
# pattern always ends a match. Texts are cut there, so each word is encoded once.
_CUT = re.compile(r"(?<=\S)(?= \S)")
_WIDE_SPACE = re.compile(r" \s|\s ")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def byte_characters() -> list[str]:
    """The printable character of each byte value: visible Latin-1 bytes stand for themselves, others follow from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in visible else chr(next(spare)) for b in range(256)]


def build_tokenizer(ranks: dict[bytes, int]):
    """A ``tokenizers`` BPE tokenizer that yields the ids of the rank table."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    letters = byte_characters()
    text = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [
        (text[token[:cut]], text[token[cut:]])
        for token in sorted(ranks, key=ranks.get)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    vocabulary = {text[token]: rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return tokenizer


def cut_words(text: str) -> list[str]:
    """A text in parts whose encodings, one after the other, are the text's encoding."""
    if _WIDE_SPACE.search(text):
        return _CUT.split(text)
    first, *rest = text.split(" ")
    parts = [" " + part for part in rest]
    return [first, *parts] if first else parts


class _WordEncoder:
    """Ids of words as int32 bytes, kept between texts up to a bound."""

    def __init__(self, definition: str, lengths: np.ndarray):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_str(definition)
        self.lengths = lengths
        self.known: dict[str, bytes] = {}

    def new_ids(self, words: set[str]) -> dict[str, bytes]:
        """Encode words: in one call where they can stand side by side, else one by one."""
        joined = [w for w in words if w[0] == " " and not w[-1].isspace()]
        others = list(words.difference(joined))
        coded = self.tokenizer.encode_batch_fast([*others, "".join(joined)], add_special_tokens=False)
        new = {word: np.array(found.ids, np.int32).tobytes() for word, found in zip(others, coded)}
        ids = np.array(coded[-1].ids, np.int32)
        ends = np.cumsum([len(w.encode()) for w in joined], dtype=np.int64)
        stops = (4 * np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 4).tolist()
        data = ids.tobytes()
        return new | {word: data[a:b] for word, a, b in zip(joined, [0, *stops], stops)}

    def encode(self, texts: list[str | None]) -> pa.Array:
        parts = [cut_words(text) if text else [] for text in texts]
        known = self.known
        words = set().union(*parts)
        if new := words.difference(known):
            found = self.new_ids(new)
            if len(known) + len(found) <= CACHED_WORDS:
                known.update(found)  # a corpus shows its common words first
            else:
                known = found | {word: known[word] for word in words.difference(new)}
        coded = [b"".join(map(known.__getitem__, words)) for words in parts]
        offsets = np.cumsum([0, *(len(c) // 4 for c in coded)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(coded), np.int32)))


def token_starts(texts: list[str | None], ids: pa.Array, lengths: np.ndarray) -> pa.Array:
    """The character at which each token of the texts begins; ``lengths``: bytes of each token of the vocabulary."""
    found = []
    for text, row in zip(texts, ids):
        data = np.frombuffer((text or "").encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1  # of each byte
        size = lengths[row.values.to_numpy()]
        found.append(character[np.cumsum(size) - size])
    return pa.array(found, pa.list_(pa.int32()))


class ByteBpe:
    """Encoder and decoder of one rank file, usable as column functions.

    ``control`` strings get the ids behind the vocabulary. No text is ever
    encoded to them; decoding writes them out.
    """

    def __init__(self, spark: SparkSession, ranks_path: str, control: tuple[str, ...] = ()):
        ranks = read_ranks(ranks_path)
        table = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            table[rank] = token
        self.control = {sign: len(table) + at for at, sign in enumerate(control)}
        table += [sign.encode() for sign in control]
        # Both are as large as the vocabulary, whatever the corpus.
        self._definition = spark.sparkContext.broadcast(build_tokenizer(ranks).to_str())
        self._table = spark.sparkContext.broadcast(table)

    def encode(self, text: Column) -> Column:
        """The ``array<int>`` of a text's token ids; a NULL or empty text has none."""
        definition, table = self._definition, self._table

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # One for each task: an idle Python worker keeps no memory.
            encoder = _WordEncoder(definition.value, np.array([len(token) for token in table.value]))
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    yield encoder.encode(batch.slice(at, ROWS).to_pylist())
            pa.default_memory_pool().release_unused()

        return encode(text)

    def fixed_ids(self, text: str) -> list[int]:
        """Ids of one short text, on the driver."""
        return _WordEncoder(self._definition.value, np.zeros(0)).tokenizer.encode(text, add_special_tokens=False).ids

    def encode_with_starts(self, text: Column) -> Column:
        """Token ids, and the character of the text at which each token begins; tokens that split one character share it.

        One function yields both, as two in a row would keep two Python workers a core.
        """
        definition, table = self._definition, self._table

        @F.arrow_udf("struct<ids: array<int>, starts: array<int>>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lengths = np.array([len(token) for token in table.value])
            encoder = _WordEncoder(definition.value, lengths)
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    texts = batch.slice(at, ROWS).to_pylist()
                    ids = encoder.encode(texts)
                    yield pa.StructArray.from_arrays([ids, token_starts(texts, ids, lengths)], ["ids", "starts"])
            pa.default_memory_pool().release_unused()

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes of an id list; a character split over tokens is whole again. NULL gives no bytes.

        An id outside the vocabulary is an error.
        """
        table = self._table

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            part = table.value.__getitem__
            for batch in batches:
                rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in batch)
                yield pa.array((b"".join(map(part, row)) for row in rows), pa.binary())

        return decode(ids)


def default_ranks_path(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A rank file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_starts`` of ``text``; columns of these names are replaced."""
    bpe = ByteBpe(docs.sparkSession, ranks_path or default_ranks_path())
    coded = docs.withColumn("__coded", bpe.encode_with_starts(F.col("text")))
    return coded.withColumns({"token_ids": F.col("__coded.ids"), "token_starts": F.col("__coded.starts")}).drop("__coded")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of every document."""
    bpe = ByteBpe(spark, default_ranks_path())
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = docs.select("doc_id", bpe.encode(F.col("text")).alias("ids"))
    decoded = coded.withColumn("decoded", bpe.decode(F.col("ids")))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
