"""Language identification that allows for several languages in one text.

A text is a mixture: each stretch of it was written in one of the learned
languages. Expectation-maximisation estimates the languages' shares from the
stretches' n-gram likelihoods, for the one, two, ... most likely languages; the
set with the best likelihood after a charge for each language is kept, and the
language with the largest share is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vectorloom.session import read_table

#: Documents of a language that its profile is learned from: about this many, picked by hashed id.
TRAINING_DOCS = 3_000
#: Languages are counted and scored in blocks of so many, which bounds the memory in use.
LANGUAGE_BLOCK = 64
NO_LANGUAGE = "und"
#: n-grams are hashed to this many places.
PLACES = 1 << 16
#: Byte n-grams in one stretch.
STRETCH = 24
#: Overlapping n-grams repeat evidence, so their log-likelihoods count for less.
EVIDENCE = 0.25
#: A text's set of languages stops growing after so many more in a row that don't improve it.
MISSES = 2
STEPS = 8
SLICE_CHARS = 1 << 19

_LETTER = regex.compile(r"\p{L}")
# ASCII letters and the bytes of other characters stay, all else parts words.
_KEPT = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def text_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed four-byte n-grams of the lower-cased texts, and where each text's begin (one more entry: the end).

    Every text has at least one n-gram.
    """
    coded = [b" " + text.lower().encode() + b"   " for text in texts]
    data = _KEPT[np.frombuffer(b"".join(coded), np.uint8)]
    ends = np.cumsum([len(c) for c in coded])
    # Runs of blanks shrink to one, but for the three that end a text.
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20)
    for back in (1, 2, 3):
        keep[ends - back] = True
    data, ends = data[keep].astype(np.uint32), np.cumsum(keep)[ends - 1]
    grams = sum(data[k : len(data) - 3 + k] * factor for k, factor in enumerate(_FACTORS)) >> np.uint32(16)
    # n-grams that reach into the next text are left out.
    starts = np.concatenate(([0], ends))
    inner = np.ones(len(grams), bool)
    for back in (1, 2, 3):
        inner[ends[:-1] - back] = False
    return grams[inner], np.concatenate(([0], np.cumsum(np.diff(starts) - 3)))


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """The texts in lists of about ``chars`` characters."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= chars:
            yield part
            part, held = [], 0
    if part:
        yield part


def mixture_shares(log_likelihood: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Share of each language (columns) in each text.

    ``log_likelihood``: stretches by languages; ``starts``: first stretch of each text.
    """
    n, languages = log_likelihood.shape
    sizes = np.diff(np.append(starts, n))
    top = log_likelihood.max(axis=1, keepdims=True)
    likelihood = np.exp(log_likelihood - top)

    def fit(likelihood: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text, starts = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        shares = np.full((len(sizes), likelihood.shape[1]), 1 / likelihood.shape[1])
        for _ in range(STEPS):
            joint = likelihood * shares[text]
            joint /= joint.sum(axis=1, keepdims=True) + 1e-300
            shares = np.add.reduceat(joint, starts) / sizes[:, None]
        total = np.log((likelihood * shares[text]).sum(axis=1) + 1e-300)
        return shares, np.add.reduceat(total, starts)

    single = np.add.reduceat(log_likelihood, starts)
    best = np.zeros((len(starts), languages))
    best[np.arange(len(starts)), single.argmax(axis=1)] = 1.0
    value = single.max(axis=1) - np.add.reduceat(top[:, 0], starts)
    if languages == 1:
        return best
    order = np.argsort(-fit(likelihood, sizes)[0], axis=1, kind="stable")
    misses = np.zeros(len(starts), int)
    for size in range(2, languages + 1):
        going = np.flatnonzero(misses < MISSES)
        if not len(going):
            break
        rows = np.flatnonzero(np.repeat(misses < MISSES, sizes))
        columns = np.repeat(order[going, :size], sizes[going], axis=0)
        shares, found = fit(likelihood[rows[:, None], columns], sizes[going])
        found -= (size - 1) * np.log(sizes[going] + 1)
        better = found > value[going]
        improved = going[better]
        best[improved] = 0.0
        best[improved[:, None], order[improved, :size]] = shares[better]
        value[improved] = found[better]
        misses[going] = np.where(better, 0, misses[going] + 1)
    return best


@dataclass
class LanguageProfiles:
    """Log chance of every hashed n-gram in each learned language."""

    languages: list[str]
    log_chance: np.ndarray  # n-grams by languages

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Prediction and its share of each text; ``und`` and 0 for NULL and for texts without a letter."""
        known = [bool(text and self.languages and _LETTER.search(text)) for text in texts]
        chars = SLICE_CHARS // max(1, -(-len(self.languages) // LANGUAGE_BLOCK))
        found = (answer for part in slices([t for t, k in zip(texts, known) if k], chars) for answer in self._mixed(part))
        return (next(found) if k else (NO_LANGUAGE, 0.0) for k in known)

    def _mixed(self, texts: list[str]) -> list[tuple[str, float]]:
        grams, starts = text_grams(texts)
        counts = -(-np.diff(starts) // STRETCH)
        first = np.concatenate(([0], np.cumsum(counts)))
        begins = np.repeat(starts[:-1] - first[:-1] * STRETCH, counts) + np.arange(first[-1]) * STRETCH
        stretches = np.empty((len(begins), len(self.languages)))
        for at in range(0, len(self.languages), LANGUAGE_BLOCK):
            block = slice(at, at + LANGUAGE_BLOCK)
            stretches[:, block] = EVIDENCE * np.add.reduceat(self.log_chance[:, block][grams], begins).astype(float)
        shares = mixture_shares(stretches, first[:-1])
        return [(self.languages[at], float(row[at])) for row, at in zip(shares, shares.argmax(axis=1))]


def _gram_counts(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, found in counts.items():
        places = np.flatnonzero(found)
        columns = [pa.array(np.full(len(places), language, np.int32)), pa.array(places.astype(np.int32)), pa.array(found[places])]
        yield pa.RecordBatch.from_arrays(columns, ["language", "place", "n"])


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(*(column.to_pylist() for column in batch.columns)):
            if language not in counts and len(counts) == LANGUAGE_BLOCK:
                yield from _gram_counts(counts)
                counts = {}
            counts.setdefault(language, np.zeros(PLACES, np.int64))
            counts[language] += np.bincount(text_grams([text])[0], minlength=PLACES)
    yield from _gram_counts(counts)


def learn_profiles(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageProfiles:
    """Profiles of all languages in ``lang``, from whole ``text`` of about ``training_docs`` documents each.

    The sample of a language is fixed by the hash of ``doc_id``. Rows without
    text or language are left out.
    """
    docs = docs.where("lang is not null and text is not null")
    sizes = sorted(map(tuple, docs.groupBy("lang").count().collect()))
    languages = [lang for lang, _ in sizes]
    log_chance = np.zeros((PLACES, len(languages)), np.float32)
    if not sizes:
        return LanguageProfiles(languages, log_chance)
    known = [(lang, at, training_docs / n) for at, (lang, n) in enumerate(sizes)]
    known = docs.sparkSession.createDataFrame(known, "lang string, language int, share double")
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = docs.join(F.broadcast(known), "lang").where(turn < F.col("share")).select("language", "text")
    counted = sample.mapInArrow(_count_grams, "language int, place int, n long").groupBy("language", "place").agg(F.sum("n").alias("n"))
    rows = counted.toArrow()
    log_chance[rows["place"].to_numpy(), rows["language"].to_numpy()] = rows["n"].to_numpy()
    found = np.unique(rows["language"].to_numpy())
    if len(found) < len(languages):  # repeated ids can leave a language without a sample
        languages, log_chance = [languages[at] for at in found], log_chance[:, found]
    for at in range(0, len(languages), LANGUAGE_BLOCK):
        counts = log_chance[:, at : at + LANGUAGE_BLOCK].astype(float)
        log_chance[:, at : at + LANGUAGE_BLOCK] = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * PLACES))
    return LanguageProfiles(languages, log_chance)


def predicted_language(spark: SparkSession, profiles: LanguageProfiles, text: Column) -> Column:
    """``struct<lang, score>`` of a text: its main language and that language's share."""
    shared = spark.sparkContext.broadcast(profiles)  # 256 kB a language

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = list(shared.value.predict(batch.to_pylist()))
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang", "score"])

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, for tests."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted_language(spark, profiles, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))
