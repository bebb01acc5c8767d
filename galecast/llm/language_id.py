"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its hashed byte n-grams, and a
linear softmax over that average names the language. Both are trained by
stochastic gradient descent on a bounded sample. Since the classifier is
linear, embeddings and softmax weights fold into one small table of scores per
n-gram bucket, which is all that the tasks need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galecast.llm.tokens import utf8_slices
from galecast.session import ship_library

BUCKET_BITS = 16
ORDERS = (2, 3, 4)
UNDETERMINED = "und"

# The sample: at most so many documents of each language, none longer than this.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_LONGEST = 50_000


def _folded_bytes() -> np.ndarray:
    """ASCII letters in lower case, other ASCII as a space, bytes of other characters as they are."""
    table = np.arange(256, dtype=np.uint64)
    table[:128] = 0x20
    for b in range(ord("a"), ord("z") + 1):
        table[b] = table[b - 0x20] = b
    return table


_FOLDED = _folded_bytes()


def subword_buckets(text: bytes) -> Iterator[np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that starts at each byte of ``text``."""
    codes = _FOLDED[np.frombuffer(text, dtype=np.uint8)]
    joined = codes
    for n in range(2, max(ORDERS) + 1):
        joined = (joined[:-1] << np.uint64(8)) | codes[n - 1:]
        if n in ORDERS:
            mixed = (joined + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
            yield (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


@dataclass
class LanguageModel:
    """Scores per bucket and language, and how far to trust them.

    ``temperature`` sharpens or flattens the softmax; a text of few n-grams
    counts less, by n / (n + ``doubt``). Predictions below the probability
    ``least`` are rejected.
    """

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    doubt: float = 0.0
    least: float = 0.0

    def evidence(self, text: bytes) -> np.ndarray:
        """Average scores of one text between two spaces, followed by its number of n-grams."""
        total, n = np.zeros(len(self.languages) + 1), 0
        for buckets in subword_buckets(b" " + text + b" "):
            total[:-1] += self.scores[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        total[:-1] = total[:-1] / max(n, 1) + self.bias
        total[-1] = n
        return total

    def probabilities(self, evidence: np.ndarray) -> np.ndarray:
        n = evidence[..., -1:]
        z = evidence[..., :-1] * n / (n + self.doubt) / self.temperature
        e = np.exp(z - z.max(axis=-1, keepdims=True))
        return e / e.sum(axis=-1, keepdims=True)


def _excerpts(text: str, rng: np.random.Generator) -> list[bytes]:
    """The whole text and short runs of its words, to calibrate on texts of every length."""
    words = text.split()
    starts = [(int(rng.integers(0, max(len(words) - n, 0) + 1)), n) for n in (1, 2, 4, 8, 16)]
    return [text.encode()] + [" ".join(words[a:a + n]).encode() for a, n in starts]


def train(texts: list[str], labels: list[str], width: int = 16, epochs: int = 6, rate: float = 20.0,
          least_accuracy: float = 0.95, floor: float = 0.5, seed: int = 1) -> LanguageModel:
    """Fit a model; every fifth text is kept aside for calibration.

    Temperature and doubt make the probabilities fit excerpts of those texts. The least accepted
    probability is the lowest, from ``floor`` up, at which accepted predictions
    reach ``least_accuracy`` there. With a single language its probability is
    always 1.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (1 << BUCKET_BITS, width)).astype(np.float32)
    weights = np.zeros((width, len(languages)), dtype=np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    examples = []
    for text, label in zip(texts, labels):
        found = list(subword_buckets(b" " + text.encode() + b" "))
        buckets, counts = np.unique(np.concatenate(found), return_counts=True)
        examples.append((buckets, (counts / max(counts.sum(), 1)).astype(np.float32), languages.index(label)))
    fitted = [i for i in range(len(texts)) if i % 5] or list(range(len(texts)))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fitted):
            buckets, shares, label = examples[i]
            average = shares @ embeddings[buckets]
            z = average @ weights + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[label] -= 1
            back = weights @ error
            weights -= step * 0.05 * np.outer(average, error)
            bias -= 0.01 * error
            embeddings[buckets] -= step * shares[:, None] * back
    model = LanguageModel(languages, embeddings @ weights, bias)
    aside = [(e, examples[i][2]) for i in range(0, len(texts), 5) for e in _excerpts(texts[i], rng)]
    evidence = np.stack([model.evidence(e) for e, _ in aside])
    truth = np.array([label for _, label in aside])

    def misfit(setting: tuple[float, float]) -> float:
        model.temperature, model.doubt = setting
        return -np.log(model.probabilities(evidence)[np.arange(len(truth)), truth] + 1e-12).mean()

    settings = [(float(t), float(d)) for t in np.geomspace(0.01, 5, 30) for d in (0, *np.geomspace(1, 1000, 12))]
    model.temperature, model.doubt = min(settings, key=misfit)
    p = model.probabilities(evidence)
    top, right = p.max(axis=1), p.argmax(axis=1) == truth
    reached = [t for t in np.linspace(floor, 0.99, 50) if (top >= t).any() and right[top >= t].mean() >= least_accuracy]
    model.least = float(reached[0]) if reached else 0.99
    return model


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five by the CRC-32 of its id's digits."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def fit_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, **settings) -> LanguageModel | None:
    """Train on at most ``per_language`` labelled documents of each language that are not held out.

    None when no document qualifies.
    """
    usable = documents.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull()
                             & F.length("text").between(1, SAMPLE_LONGEST))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= per_language).select("doc_id").distinct())
    rows = (usable.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "text").collect())
    return train([r["text"] for r in rows], [r["lang"] for r in rows], **settings) if rows else None


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` and ``lang_accepted``, from each whole text alone.

    ``lang_score`` is the calibrated probability of the prediction, which is
    accepted from the model's least probability on. A text that is null or
    has no letter is ``und`` with score 0, not accepted; so is every text when
    there is no model. Columns of these names are replaced.
    """
    ship_library(documents.sparkSession)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for run in utf8_slices(texts):
                for text in run:
                    letters = text is not None and (
                        _FOLDED[np.frombuffer(text, dtype=np.uint8)] != 0x20).any() and (
                        text.isascii() or any(map(str.isalpha, text.decode())))
                    if model is None or not letters:
                        out.append((UNDETERMINED, 0.0, False))
                        continue
                    p = model.probabilities(model.evidence(text))
                    best = int(p.argmax())
                    out.append((model.languages[best], float(p[best]), bool(p[best] >= model.least)))
            names, scores, accepted = zip(*out) if out else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["name", "score", "accepted"])

    named = F.arrow_udf(predict, "struct<name: string, score: double, accepted: boolean>").asNondeterministic()
    return documents.withColumn("_language", named("text")).withColumns({
        "lang_pred": F.col("_language.name"), "lang_score": F.col("_language.score"),
        "lang_accepted": F.col("_language.accepted")}).drop("_language")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document of a folder; the labels of held-out documents are never seen."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_model(documents)
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"))
