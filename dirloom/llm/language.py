"""Language ID: averaged hashed subword embeddings with a linear softmax.

A text is the mean of the embeddings of its subwords, the letter n-grams within its words,
which are hashed into a fixed table. A linear softmax over that mean gives the language.
Both are trained together by stochastic gradient descent in numpy, on a bounded sample of
labelled rows. A second, disjoint part of the sample sets the temperature that makes the
scores probabilities. A text is rejected when its best language is hardly likelier than a
blind guess: scripts that training never saw hit no trained embedding and end up there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from dirloom.llm.common import documents, text_slices

# Labelled rows taken per language at most; the only bound on what is learned from.
ROWS_PER_LANGUAGE = 400
TABLE_BITS = 17
DIMENSIONS = 12
SUBWORDS = (1, 2, 3)
EPOCHS = 6
# Rejected are scores under this many times an even share, at most 0.5.
LEAST_OVER_EVEN = 1.5
UNKNOWN = "und"
# Training also sees pieces of about so many characters, so that short texts are learned.
PIECE_CHARS = 80


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.frombuffer(bytes(chr(point).isalpha() for point in range(0x110000)), np.bool_)


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Table slots of all subwords of all texts, in order, and how many each text has."""
    lowered = [text.lower() for text in texts]
    # A line feed before each text, and one after the last, keeps n-grams within a text.
    points = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    letter = letters()[points]
    # Marks between words are one symbol; n-grams may begin or end with it, not hold it.
    symbols = np.where(letter, points, 0).astype(np.uint64)
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) + 1 for text in lowered])
    owners = np.append(owners, np.int32(len(texts) - 1))
    slots, places = [], []
    for size in SUBWORDS:
        count = len(points) - size + 1
        if count <= 0:
            continue
        code = np.full(count, size, np.uint64)
        for shift in range(size):
            code = code * np.uint64(0x100000001B3) + symbols[shift : shift + count]
        if size == 1:
            whole = letter
        elif size == 2:
            whole = letter[:-1] | letter[1:]
        else:
            whole = np.logical_and.reduce([letter[shift : shift + count] for shift in range(1, size - 1)])
        code = (code[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
        slots.append(code.astype(np.int32))
        places.append(owners[:count][whole])
    slots, places = np.concatenate(slots), np.concatenate(places)
    return slots, places


class Model:
    """Languages, and per table slot the score that a subword adds to each of them."""

    def __init__(self, languages: list[str], scores: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.scores, self.bias, self.temperature = languages, scores, bias, temperature

    @property
    def least(self) -> float:
        """The lowest probability that is not rejected."""
        return min(0.5, LEAST_OVER_EVEN / max(1, len(self.languages)))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Best language and its probability; UNKNOWN and 0 for a text without letters.

        A model that knows no language is sure that any text with letters is UNKNOWN.
        """
        if not self.languages:
            return [UNKNOWN] * len(texts), np.array([float(any(map(str.isalpha, text))) for text in texts])
        slots, places = subwords(texts)
        counts = np.bincount(places, minlength=len(texts))
        totals = np.stack([np.bincount(places, self.scores[slots, n], len(texts)) for n in range(len(self.languages))], 1)
        chances = softmax((totals / np.maximum(counts, 1)[:, None] + self.bias) / self.temperature)
        best = chances.argmax(1)
        known = counts > 0
        return [self.languages[n] if ok else UNKNOWN for n, ok in zip(best, known)], np.where(known, chances.max(1), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def train(texts: list[str], labels: list[str], seed: int = 0) -> Model:
    """Fit a model; every fifth text is held back to calibrate its temperature."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((1 << TABLE_BITS, 0)), np.zeros(0), 1.0)
    number = {language: n for n, language in enumerate(languages)}
    rng = np.random.default_rng(seed)
    examples, held = [], []
    for n, (text, label) in enumerate(zip(texts, labels)):
        pieces = [text] + [text[at : at + PIECE_CHARS] for at in rng.integers(0, len(text) + 1, 2).tolist()]
        (held if n % 5 == 4 else examples).extend((piece, number[label]) for piece in pieces)
    table = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    prepared = []
    for piece, label in examples:
        slots, counts = np.unique(subwords([piece])[0], return_counts=True)
        if len(slots):
            prepared.append((slots, (counts / counts.sum()).astype(np.float32), label))
    steps, step = EPOCHS * len(prepared), 0
    for _ in range(EPOCHS):
        for at in rng.permutation(len(prepared)).tolist():
            slots, shares, label = prepared[at]
            rate = np.float32(0.5 * (1 - step / steps))
            step += 1
            mean = shares @ table[slots]
            error = softmax(mean @ weights + bias)
            error[label] -= 1
            # Shares are small, so the embeddings take longer strides than the softmax.
            table[slots] -= 20 * rate * np.outer(shares, weights @ error)
            weights -= rate * np.outer(mean, error)
            bias -= np.float32(0.01) * rate * error
    model = Model(languages, table @ weights, bias, 1.0)
    model.temperature = calibrated(model, held or examples)
    return model


def calibrated(model: Model, held: list[tuple[str, int]]) -> float:
    """The temperature under which the held-back labels are likeliest."""
    slots, places = subwords([text for text, _ in held])
    counts = np.maximum(np.bincount(places, minlength=len(held)), 1)
    scores = np.stack([np.bincount(places, model.scores[slots, n], len(held)) for n in range(len(model.languages))], 1) / counts[:, None] + model.bias
    labels = np.array([label for _, label in held])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(held)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.1, 10, 41), key=loss))


def labelled_sample(df: DataFrame, text: str, label: str, key: str, per_language: int) -> tuple[list[str], list[str]]:
    """At most about ``per_language`` texts of each label, chosen by a hash of ``key``."""
    labelled = df.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    draw = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    shares = labelled.groupBy(label).count().withColumn("share", F.lit(float(per_language)) / F.col("count")).drop("count")
    # One row per label, as many as the model has outputs: sent to the texts, not the texts to them.
    rows = (
        labelled.join(F.broadcast(shares), label).where(draw < F.col("share")).select(F.col(text).alias("text"), F.col(label).alias("label"), F.xxhash64(key).alias("order")).collect()
    )
    rows.sort(key=lambda row: (row.order, row.label, row.text))
    return [row.text for row in rows], [row.label for row in rows]


def with_language(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and whether it is ``rejected``.

    A text that is null, empty or without letters gets ``und``, score 0, and is rejected.
    If nothing was labelled to learn from, all others get ``und`` and score 1, and stay.
    Only the text is looked at. Added columns replace ones with their names.
    """
    added = ["lang_pred", "score", "rejected"]
    kept = df.drop(*added)
    shared = df.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, 2 << 20):
            languages, scores = shared.value.predict([value or "" for value in batch.column(text).to_pylist()])
            columns = [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(scores < shared.value.least)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")).schema
    return kept.mapInArrow(predict, schema)


def held_out(key: str = "doc_id"):
    """One row in four, by a checksum of its key, is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def trained_on(docs: DataFrame) -> Model:
    return train(*labelled_sample(docs.where(~held_out()), "text", "lang", "doc_id", ROWS_PER_LANGUAGE))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the predicted language, its probability, and if it was held out."""
    docs = documents(spark, tables_dir)
    return with_language(docs.select("doc_id", "text", held_out().alias("held_out")), trained_on(docs)).drop("text")
