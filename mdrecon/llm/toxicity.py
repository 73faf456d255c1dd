"""Toxicity from a convolutional text classifier, with thresholds calibrated by language.

Each word has a vector: the sum of hashed vectors of the word itself and of its first bytes, so
that inflected and compound forms of a stem are recognised. Filters of several widths slide over
the word vectors. Each filter keeps its few strongest responses in the text (max pooling), and a
logistic layer weighs these. An insult in a very long text is thus as visible as in a short one,
and several telling words weigh more than a single one that may be there by chance.

The same vectors of words tell the language of a text, by a naive Bayes table. A score of 0.5
stands for the threshold that separates best within that language.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import in_fold, read_table
from mdrecon.llm.words import groups, hash_words

BUCKET_BITS = 18
#: Lengths in bytes of the word beginnings that have vectors of their own.
STEMS = (4, 6)
DIMENSIONS = 8
WIDTHS = (1, 2, 3)
FILTERS = 4
#: Strongest responses in a text that each filter keeps.
POOLED = 3
EPOCHS = 3
#: Documents without a word that are imagined beside those that have it.
SMOOTHING = 5
#: Labelled documents that learn one after the other; such parts learn side by side.
PART_TEXTS = 4000
#: One of so many labelled documents sets the thresholds, and the others train.
KEPT_OF = 4
#: Most that learning from a text may change its log-odds by; longer steps overshoot and never settle.
LARGEST_STEP = 4
#: Log-odds are counted in steps of this size when the thresholds are set.
STEP = 0.01
#: Texts of a kind that a language needs for a threshold of its own.
FEW = 20

#: Filled between texts, so that no filter sees words of two texts; its vector is zero.
_PAD = 0


def word_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its stems, one row a word, and where each text begins. Every text
    ends with as many pad rows as pooling over the widest filter needs."""
    words = hash_words(texts, plain=True, stem_bytes=STEMS)
    pads = max(WIDTHS) + POOLED - 1
    first = words.first + pads * np.arange(len(words.first))
    rows = np.full((first[-1], 1 + len(STEMS)), _PAD, dtype=np.int64)
    at = np.arange(len(words.hashes)) + pads * words.texts()
    for k, hashes in enumerate([words.hashes, *words.stems]):
        rows[at, k] = np.maximum(hashes >> np.uint64(64 - BUCKET_BITS), 1)
    return rows, first[:-1]


def _strongest(responses: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The strongest responses of each filter (column) in each text, one row a text, then the
    second strongest, and so on. ``responses`` is used up."""
    lengths = np.diff(np.append(first, len(responses)))
    owner, found = np.repeat(np.arange(len(first)), lengths), []
    for rank in range(POOLED):
        found.append(np.maximum.reduceat(responses, first, axis=0))
        if rank < POOLED - 1:
            for column, best in enumerate(found[-1].T):
                at = np.flatnonzero(responses[:, column] == best[owner])
                at = at[np.diff(owner[at], prepend=-1) > 0]
                responses[at, column] = -np.inf
    return found


@dataclass
class ToxicityModel:
    """``responses[b]``: what bucket b adds to each filter at each of the filter's places.
    ``language_odds[b]``: log-probability of bucket b in each language."""

    responses: np.ndarray
    filter_bias: np.ndarray
    layer: np.ndarray
    bias: float
    languages: list[str] = field(default_factory=list)
    language_odds: np.ndarray | None = None
    thresholds: np.ndarray | None = None

    def _pooled(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        table = sum(self.responses[rows[:, k]] for k in range(rows.shape[1]))
        pooled, column = [], 0
        for width in WIDTHS:
            summed = table[:len(table) - width + 1, column:column + FILTERS].copy()
            for place in range(1, width):
                column += FILTERS
                summed += table[place:len(table) - width + 1 + place, column:column + FILTERS]
            column += FILTERS
            pooled += _strongest(summed, first)
        return np.maximum(np.hstack(pooled) + self.filter_bias, 0)

    def raw(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of toxicity before calibration, and the index of each text's language."""
        logits, languages = [], []
        for group in groups(texts):
            rows, first = word_buckets(group)
            logits.append(self._pooled(rows, first) @ self.layer + self.bias)
            if self.language_odds is None:
                languages.append(np.zeros(len(group), dtype=np.int64))
            else:
                odds = np.add.reduceat(self.language_odds[rows[:, 0]], first, axis=0)
                languages.append(odds.argmax(axis=1))
        if not logits:
            return np.zeros(0), np.zeros(0, dtype=np.int64)
        return np.concatenate(logits), np.concatenate(languages)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Scores from 0 to 1; 0.5 is the threshold of the text's language."""
        logits, languages = self.raw(texts)
        if self.thresholds is not None:
            logits = logits - self.thresholds[languages]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _word_groups(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, pd.DataFrame]]:
    """Word buckets of the texts, where each text begins and ends, and the rows of these texts."""
    for frame in frames:
        at = 0
        for texts in groups([zlib.decompress(t) for t in frame["text"]]):
            rows, first = word_buckets(texts)
            yield rows, np.append(first, len(rows)), frame.iloc[at:at + len(texts)]
            at += len(texts)


def _count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(label, lang, bucket, n)``: how many toxic and clean training texts have a bucket, without a
    language, and how many words of each language fall into it, with the label -1."""
    seen: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, dtype=np.int64))
    for rows, ends, texts in _word_groups(frames):
        for k in np.flatnonzero(texts["trains"]):
            seen[texts["label"].iloc[k], None][np.unique(rows[ends[k]:ends[k + 1]])] += 1
        spoken = np.repeat(texts["lang"].to_numpy(), np.diff(ends))
        for lang in texts["lang"].unique():
            seen[-1, lang] += np.bincount(rows[spoken == lang, 0], minlength=1 << BUCKET_BITS)
    for (label, lang), counts in seen.items():
        buckets = np.flatnonzero(counts)
        yield pd.DataFrame({"label": label, "lang": lang, "bucket": buckets, "n": counts[buckets]})


def _first_guess(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """How much more often each bucket occurs in toxic texts, as smoothed log-odds. Training finds
    rare telling words much sooner when the first dimension of their vectors begins with this."""
    return np.log((toxic + SMOOTHING * share) / share
                  / ((clean + SMOOTHING * (1 - share)) / (1 - share)))


def _network(parameters: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], *tuple[np.ndarray, ...]]:
    """The vectors of all buckets, the filters of each width, their biases, the logistic layer and its
    bias, all of them views of one table."""
    pooled = len(WIDTHS) * POOLED * FILTERS
    sizes = [*(w * DIMENSIONS * FILTERS for w in WIDTHS), pooled, pooled, 1]
    *filters, filter_bias, layer, bias, _ = np.split(
        parameters[1 << BUCKET_BITS:].reshape(-1), np.cumsum(sizes))
    return (parameters[:1 << BUCKET_BITS], [f.reshape(-1, FILTERS) for f in filters], filter_bias, layer,
            bias)


def _untrained(guess: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The parameters that training begins with."""
    others = sum(WIDTHS) * DIMENSIONS * FILTERS + 2 * len(WIDTHS) * POOLED * FILTERS + 1
    parameters = np.zeros(((1 << BUCKET_BITS) - -others // DIMENSIONS, DIMENSIONS), dtype=np.float32)
    vectors, filters, _, layer, _ = _network(parameters)
    vectors[:] = rng.normal(0, 0.05, vectors.shape)
    vectors[:, 0] = guess
    vectors[_PAD] = 0
    for weights in filters:
        weights[:] = rng.normal(0, 0.1, weights.shape)
        weights[::DIMENSIONS, :FILTERS // 2] += 0.5  # some filters begin by looking at the guess
    layer[:] = rng.normal(0, 0.3, len(layer))
    return parameters


def _train(frames: Iterator[pd.DataFrame], start: np.ndarray, epoch: int, part_texts: float, share: float
           ) -> Iterator[pd.DataFrame]:
    """Learn from each training text once, with equal weight for both classes. Returns ``(row, uses, d0, d1,
    ...)``: how often each row of the parameters was changed, and by how much in all, times the uses."""
    parameters, uses = start.copy(), np.zeros(len(start), dtype=np.int64)
    vectors, filters, filter_bias, layer, bias = _network(parameters)
    step, columns = 0, np.arange(FILTERS)
    weights_of = min(1, share / (1 - share)), min(1, (1 - share) / share)
    for rows, ends, texts in _word_groups(frames):
        labels = texts["label"].to_numpy()
        for k in np.flatnonzero(texts["trains"]):
            own = rows[ends[k]:ends[k + 1]]
            x = vectors[own].sum(axis=1)
            windows, places, strongest = [], [], []
            for width, weights in zip(WIDTHS, filters, strict=True):
                n = len(x) - width + 1
                window = np.hstack([x[i:n + i] for i in range(width)])
                out, at = window @ weights, np.empty((POOLED, FILTERS), dtype=np.int64)
                for rank in range(POOLED):
                    at[rank] = out.argmax(axis=0)
                    strongest.append(out[at[rank], columns])
                    out[at[rank], columns] = -np.inf
                windows.append(window[at])
                places.append(at)
            pooled = np.maximum(np.concatenate(strongest) + filter_bias, 0)
            p = 1 / (1 + np.exp(-np.clip(pooled @ layer + bias[0], -30, 30)))
            error = np.float32((p - labels[k]) * weights_of[labels[k]])
            done = min((epoch + step / part_texts) / EPOCHS, 1)
            active = np.where(pooled > 0, layer, 0)
            slope = 1 + pooled @ pooled + active @ (active * (1 + np.concatenate(
                [((w * w).sum(axis=2) + (1 + len(STEMS)) * (f * f).sum(axis=0)).ravel()
                 for w, f in zip(windows, filters, strict=True)])))
            rate = np.float32(min(0.1 * (1 - done) + 0.005, LARGEST_STEP / slope))
            back = (active * error).astype(np.float32)
            layer -= rate * error * pooled
            bias -= rate * error
            filter_bias -= rate * back
            for i, width in enumerate(WIDTHS):  # only the words at the strongest places learn
                g = rate * back.reshape(len(WIDTHS), POOLED, FILTERS)[i][:, :, None]
                to_words = (filters[i].T * g).reshape(POOLED, FILTERS, width, 1, DIMENSIONS)
                filters[i] -= (windows[i] * g).sum(axis=0).T
                words = own[places[i][:, :, None] + np.arange(width)]
                np.subtract.at(vectors, words, to_words)
                uses[words[back.reshape(len(WIDTHS), POOLED, FILTERS)[i] != 0]] += 1
            vectors[_PAD] = 0
            step += 1
    uses[_PAD], uses[1 << BUCKET_BITS:] = 0, step
    changed = np.flatnonzero(uses)
    change = (parameters[changed] - start[changed]) * uses[changed, None]
    yield pd.DataFrame({"row": changed, "uses": uses[changed],
                        **{f"d{i}": change[:, i] for i in range(DIMENSIONS)}})


def _rate(frames: Iterator[pd.DataFrame], model: ToxicityModel) -> Iterator[pd.DataFrame]:
    """``(label, lang, logit, n)``: how many of the texts kept from training have which log-odds."""
    for frame in frames:
        kept = frame[frame["rates"]]
        if kept.empty:
            continue
        logits, _ = model.raw([zlib.decompress(t) for t in kept["text"]])
        yield (kept[["label", "lang"]].assign(logit=np.round(np.clip(logits, -30, 30) / STEP).astype(int))
               .groupby(["label", "lang", "logit"]).size().reset_index(name="n"))


def _best_threshold(logits: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the least weighted error."""
    z, at = np.unique(logits, return_inverse=True)
    missed = np.concatenate([[0], np.cumsum(np.bincount(at, weights * labels))])
    false = np.concatenate([np.cumsum(np.bincount(at, weights * (1 - labels))[::-1])[::-1], [0]])
    edges = np.concatenate([[z[0] - 2], z, [z[-1] + 2]])
    errors, gaps = np.round((missed + false) / weights.sum(), 9), np.diff(edges)
    gaps[errors > errors.min()] = -1
    cut = int(gaps.argmax())
    return float((edges[cut] + edges[cut + 1]) / 2)


def _thresholds(rated: pd.DataFrame, languages: Sequence[str], prior: float) -> np.ndarray:
    """The threshold of each language. One with few toxic texts takes what one in a hundred of its clean
    texts exceeds, and one with few texts of either kind that of all languages."""
    rated = rated.sort_values("logit")
    logits, labels, n = rated["logit"].to_numpy() * STEP, rated["label"].to_numpy(), rated["n"].to_numpy()
    share = (labels * n).sum() / n.sum()
    weights = n * np.where(labels > 0, prior / share, (1 - prior) / (1 - share))
    thresholds = np.full(len(languages), _best_threshold(logits, labels, weights))
    for k, language in enumerate(languages):
        of = (rated["lang"] == language).to_numpy()
        clean = np.where(of & (labels == 0), n, 0).cumsum()
        if min((labels * n)[of].sum(), clean[-1]) >= FEW:
            thresholds[k] = _best_threshold(logits[of], labels[of], weights[of])
        elif clean[-1] >= FEW:
            thresholds[k] = logits[np.searchsorted(clean, 0.99 * clean[-1])] + STEP / 2
    return thresholds


def _fit(summed: Callable[..., pd.DataFrame], share: float, part_texts: float, prior: float,
         seed: int) -> ToxicityModel:
    """Fit the model in steps that each see all texts. ``summed(step, keys, sums, *state)`` runs a step on
    every part of them and adds up what the parts return for equal keys. ``share`` of the training texts
    are toxic, and a part has about ``part_texts`` of them.

    The parts learn side by side from the same parameters. After each epoch these move by the mean of the
    changes, in which a part counts as often as it used them, so that words known to few parts aren't
    forgotten."""
    counts = summed(_count, "label int, lang string, bucket int", "n bigint")

    def table(of: pd.Series) -> np.ndarray:
        return np.bincount(counts["bucket"][of], counts["n"][of], 1 << BUCKET_BITS)

    languages = sorted(counts["lang"].dropna().unique())
    odds = np.stack([table(counts["lang"] == lang) + 0.1 for lang in languages], axis=1)
    odds = np.log(odds / odds.sum(axis=0)).astype(np.float32)
    odds[_PAD] = 0
    guess = _first_guess(table(counts["label"] == 1), table(counts["label"] == 0), share)
    parameters = _untrained(guess, np.random.default_rng(seed))
    dimensions = [f"d{i}" for i in range(DIMENSIONS)]
    for epoch in range(EPOCHS):
        changes = summed(_train, "row int", ", ".join(["uses bigint", *(f"{d} float" for d in dimensions)]),
                         parameters, epoch, part_texts, share)
        parameters[changes["row"]] += changes[dimensions].to_numpy() / changes[["uses"]].to_numpy()
    vectors, filters, filter_bias, layer, bias = _network(parameters)
    responses = np.hstack([vectors @ f[i * DIMENSIONS:(i + 1) * DIMENSIONS]
                           for w, f in zip(WIDTHS, filters, strict=True) for i in range(w)])
    model = ToxicityModel(responses, filter_bias, layer, float(bias[0]), languages, odds)
    rated = summed(_rate, "label int, lang string, logit int", "n bigint", model)
    model.thresholds = _thresholds(rated, languages, prior)
    return model


def _packed(text: str | bytes) -> bytes:
    """Every step reads the texts again, so they are kept on disk in half the space."""
    return zlib.compress(text.encode() if isinstance(text, str) else text, 1)


def _constant(prior: float) -> ToxicityModel:
    """Gives every text the same score."""
    return ToxicityModel(np.zeros((1 << BUCKET_BITS, sum(WIDTHS) * FILTERS), dtype=np.float32),
                         *np.zeros((2, len(WIDTHS) * POOLED * FILTERS)),
                         float(np.log((prior + 1e-3) / (1 - prior + 1e-3))))


def fit_toxicity(texts: Sequence[bytes], labels: Sequence[int], langs: Sequence[str | None],
                 prior: float, seed: int = 11) -> ToxicityModel:
    """Fit the model on texts at hand, as :func:`learn_toxicity` does on tables. ``prior`` is the share of
    toxic texts where the model will be used."""
    frame = pd.DataFrame({"text": [_packed(t) for t in texts], "label": labels, "lang": [x or "" for x in langs]})
    if frame["label"].nunique() < 2:
        return _constant(prior)
    kept = np.random.default_rng(seed).permutation(len(frame)) % KEPT_OF == 0
    whole = len(frame.groupby(["label", kept])) < 4  # too few to keep any from training
    frame["trains"], frame["rates"] = ~kept | whole, kept | whole
    trained = frame["label"][frame["trains"]]
    return _fit(lambda step, keys, sums, *state: pd.concat(step(iter([frame]), *state)),
                trained.mean(), len(trained), prior, seed)


def learn_toxicity(docs: DataFrame, labels: DataFrame, part_texts: int = PART_TEXTS,
                   seed: int = 11) -> ToxicityModel:
    """Fit the model on all labelled documents; only sums leave the executors. ``docs`` needs a column
    ``lang``, used for the thresholds only; ``labels`` holds ``(doc_id, label)``."""
    labels = labels.where(F.col("label").isin(0, 1))
    known, share = labels.agg(F.count("*"), F.avg("label")).first()
    prior = min(max(0.5 if share is None else share, 0.01), 0.99)
    parts, order = -(-known // part_texts) or 1, F.xxhash64("doc_id")
    pack = F.pandas_udf(lambda texts: texts.map(_packed), "binary")
    rows = (docs.where(F.col("text").isNotNull())
            .select("doc_id", pack("text").alias("text"), F.coalesce("lang", F.lit("")).alias("lang"))
            .repartition(parts, "doc_id").join(labels.repartition(parts, "doc_id"), "doc_id")
            .sortWithinPartitions(order, "doc_id")
            .select("text", F.col("label").cast("int"), "lang", (order % KEPT_OF == 0).alias("kept"))
            .persist(StorageLevel.DISK_ONLY))
    try:
        sizes = rows.groupBy("label", "kept").count().toArrow().to_pandas()
        if sizes["label"].nunique() < 2:
            return _constant(prior)
        whole = len(sizes) < 4  # too few to keep any from training
        trained = sizes[~sizes["kept"] | whole].groupby("label")["count"].sum()
        texts = rows.select("text", "label", "lang", (~F.col("kept") | whole).alias("trains"),
                            (F.col("kept") | whole).alias("rates"))

        def summed(step: Callable, keys: str, sums: str, *state) -> pd.DataFrame:
            shared = docs.sparkSession.sparkContext.broadcast(state)  # of fixed size
            found = texts.mapInPandas(lambda frames: step(frames, *shared.value), f"{keys}, {sums}")
            names = [column.split()[0] for column in sums.split(", ")]
            try:
                return (found.groupBy(*[c for c in found.columns if c not in names])
                        .agg(*[F.sum(c).alias(c) for c in names]).toArrow().to_pandas())
            finally:
                shared.destroy()  # every executor has a copy on disk

        return _fit(summed, trained[1] / trained.sum(), trained.sum() / parts, prior, seed)
    finally:
        rows.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text",
                   score: str = "score") -> DataFrame:
    """Add the toxicity score of each text. A null text scores as an empty one. An existing
    column of that name is replaced, all others stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores([(t or "").encode() for t in texts]))

    return docs.withColumn(score, scores(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside the held-out
    fold, and whether it reaches the threshold of the document's language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold("doc_id", folds=5, fold=0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = learn_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
