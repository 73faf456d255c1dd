"""Text quality from learned subword vectors.

Every word, pair of adjacent words and character n-gram within a word has a vector, found by
hashing. A document is the average of all these vectors, and a softmax layer turns that average
into class probabilities. Vectors and layer are trained together by stochastic gradient descent.

The softmax layer is linear in the average, so after training each vector is folded with the
layer into one number per class and hash bucket. Scoring a text is then one table lookup per word
and per n-gram, done with numpy on whole batches of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import in_fold, read_table, sample_by_class
from mdrecon.llm.words import WHITE_SPACE, groups, hash_words

#: Hash buckets of the vectors, as a power of two.
BUCKET_BITS = 18
#: Lengths in bytes of the character n-grams; they may begin or end with white space, so that the
#: first and last letters of a word are told from the others.
NGRAMS = (3, 5)
DIMENSIONS = 8
EPOCHS = 6
#: Labelled documents per class that a model is fitted on.
SAMPLE_PER_CLASS = 1500

_SPACE = np.zeros(256, dtype=bool)
_SPACE[list(WHITE_SPACE)] = True


def _ngram_buckets(data: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the n-gram that begins at each byte, and whether it lies within a word."""
    packed = np.zeros(len(data) - n + 1, dtype=np.uint64)
    for i in range(n):
        packed |= data[i:len(data) - n + 1 + i].astype(np.uint64) << np.uint64(8 * i)
    buckets = (packed + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)
    inner = _SPACE[data]
    split = np.zeros(len(packed), dtype=bool)
    for i in range(1, n - 1):
        split |= inner[i:len(inner) - n + 1 + i]
    return buckets.astype(np.int64), ~split


def features(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Pairs ``(buckets, text indexes)`` of the words, of the word pairs and of the n-grams of
    each length. The hashes of a pair are combined so that a word followed by itself always falls
    into bucket 0, whichever word it is: stuttering texts are told by that."""
    words, shift = hash_words(texts), np.uint64(64 - BUCKET_BITS)
    owner = words.texts()
    found = [((words.hashes >> shift).astype(np.int64), owner)]
    same = np.flatnonzero(owner[1:] == owner[:-1])
    pairs = words.hashes[same] ^ words.hashes[same + 1]
    found.append(((pairs >> shift).astype(np.int64), owner[same]))
    data = np.frombuffer(b"\n" + words.buffer + b"\n" * max(NGRAMS), dtype=np.uint8)
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    for n in NGRAMS:
        buckets, within = _ngram_buckets(data, n)
        at = np.flatnonzero(within[:begins[-1]])
        found.append((buckets[at], np.searchsorted(begins, at, side="right") - 1))
    return found


@dataclass
class QualityModel:
    """``weights[b]``: what a word or n-gram of bucket b adds to the log-odds of class 1."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability of class 1 for each text; an empty text gets that of the bias alone."""
        out = []
        for group in groups(texts):
            total, count = np.zeros(len(group)), np.zeros(len(group))
            for buckets, owner in features(group):
                total += np.bincount(owner, self.weights[buckets], len(group))
                count += np.bincount(owner, minlength=len(group))
            out.append(total / np.maximum(count, 1) + self.bias)
        logits = np.concatenate(out) if out else np.zeros(0)
        return 1 / (1 + np.exp(-logits))


def fit_quality(texts: Sequence[bytes], labels: Sequence[int], prior: float,
                seed: int = 7) -> QualityModel:
    """Train on labelled texts; ``prior`` is the share of class 1 where the model will be used,
    which may differ from its share in the sample."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32),
                            float(np.log((prior + 1e-3) / (1 - prior + 1e-3))))
    rows = []
    for text in texts:  # distinct buckets with their share of the text
        ids, counts = np.unique(np.concatenate([b for b, _ in features([text])]),
                                return_counts=True)
        rows.append((ids.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    vectors = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    steps = EPOCHS * len(rows)
    for step, k in enumerate(np.concatenate([rng.permutation(len(rows)) for _ in range(EPOCHS)])):
        ids, share = rows[k]
        mean = share @ vectors[ids] if len(ids) else np.zeros(DIMENSIONS, dtype=np.float32)
        odds = np.exp((z := mean @ layer + bias) - z.max())
        error = odds / odds.sum()
        error[labels[k]] -= 1
        rate = np.float32(0.5 * (1 - step / steps))
        back = layer @ error
        layer -= rate * np.outer(mean, error)
        bias -= rate * 0.1 * error
        # a vector's gradient carries its share of the text; the usual rate is per feature
        vectors[ids] -= rate * np.outer(share * min(len(ids), 100), back)
    weights = vectors @ (layer[:, 1] - layer[:, 0])
    shift = np.log(prior / (1 - prior)) - np.log(labels.mean() / (1 - labels.mean()))
    return QualityModel(weights.astype(np.float32), float(bias[1] - bias[0] + shift))


def learn_quality(docs: DataFrame, labels: DataFrame,
                  per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Fit the model on at most ``per_class`` labelled documents of each class (those with the
    lowest id hashes). ``labels`` holds ``(doc_id, label)``; null labels are ignored. Without any
    label every text scores 0.5."""
    labels = labels.where(F.col("label").isin(0, 1))
    share = labels.agg(F.avg("label")).first()[0]
    rows = sample_by_class(docs, labels, per_class, [0, 1])
    return fit_quality([r["text"].encode() for r in rows], [r["label"] for r in rows],
                       min(max(0.5 if share is None else share, 0.01), 0.99))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  score: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality. A null text scores as an empty one.
    An existing column of that name is replaced, all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number a bucket

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores([(t or "").encode() for t in texts]))

    return docs.withColumn(score, scores(F.col(text)))


#: Labels of documents in this fold are never learned from.
HELD_OUT = {"folds": 5, "fold": 0}
#: Documents scoring lower are of poor quality.
MIN_SCORE = 0.3


def labelled_quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").where(~in_fold("doc_id", **HELD_OUT))
    return learn_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out
    fold, and the class it stands for."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs, labelled_quality_model(spark, data_dir, docs)).select(
        "doc_id", in_fold("doc_id", **HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
