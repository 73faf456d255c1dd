"""Benchmark items that leaked into a corpus, found in a latent semantic space.

1. **Weights.** Words are weighted by how rare they are in the whole corpus (TF-IDF).
2. **Space.** A distributed randomised singular value decomposition of the items' TF-IDF rows gives
   the directions that tell the items apart. Words that no item has drop out of the search here.
   The space has a dimension for each item, so that no item loses a part of its row in it.
3. **Search.** Documents are cut into overlapping passages. Each passage is projected into the
   space, where its product with an item's row tells how much of the item it covers, whatever else
   it holds. Items are a stated query set in blocks of bounded size, each with a space of its own. A
   pass over the corpus serves as many blocks as fit in memory.
4. **Check.** For each candidate, the longest common subsequence of words says how much of the item
   stands in the text in its order. A nearly complete item is a leak. A partial one may be a
   paraphrase: it counts if the answer is there too, or, for an item without an answer, most of its
   rarest words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mdrecon.llm.tables import read_table
from mdrecon.llm.words import Words, groups, hash_words

BUCKET_BITS = 17
#: A passage is two neighbouring steps of so many words.
STEP_WORDS = 32
#: Items that share a space, on average. It has as many dimensions.
BLOCK_ITEMS = 256
#: Bytes of the spaces searched in one pass over the corpus; a block beyond that starts another pass.
PASS_BYTES = 128 << 20
#: Share of an item's words, in order, that makes a leak, and a paraphrase that has the answer.
LEAK, PARAPHRASE = 0.75, 0.5
#: For items without an answer: how many of the rarest words are looked for, and the share needed.
RARE_WORDS, RARE_SHARE = 8, 0.5


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _column(batch: pa.RecordBatch, name: str) -> list[bytes]:
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each bucket occurs; bucket -1 counts the documents."""
    seen, documents = np.zeros(1 << BUCKET_BITS, dtype=np.int64), 0
    for batch in batches:
        for texts in groups(_column(batch, "text")):
            words = hash_words(texts, plain=True)
            buckets = _buckets(words.hashes)
            for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                seen[buckets[first:end]] += 1  # once for each bucket, however often it occurs
            documents += len(texts)
    at = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)),
                                      pa.array(np.append(seen[at], documents))],
                                     names=["bucket", "n"])


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """The weight of each bucket of words: high if few documents have it, and never 0, so that an
    item in every document can be found."""
    counts = (docs.select("text").mapInArrow(_document_counts, "bucket long, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros(1 << BUCKET_BITS)
    words = counts[counts["bucket"] >= 0]
    seen[words["bucket"]] = words["n"]
    total = counts.loc[counts["bucket"] < 0, "n"].sum()
    return np.log1p((total + 1) / (seen + 1)).astype(np.float32)


def _rows(texts: list[bytes], weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The non-zero places and values of the normalised TF-IDF row of each text."""
    words, out = hash_words(texts, plain=True), []
    for k in range(len(texts)):
        at, counts = np.unique(_buckets(words.hashes[words.first[k]:words.first[k + 1]]),
                               return_counts=True)
        values = counts * weights[at]
        out.append((at, (values / max(np.linalg.norm(values), 1e-6)).astype(np.float32)))
    return out


def latent_space(passages: DataFrame, weights: np.ndarray,
                 seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that occur in the passages and their coordinates, by randomised SVD. There are as
    many dimensions as it takes to hold every passage whole.

    The matrix has a row for each passage (columns ``row``, numbered from 0, and ``text``) and is
    never put together: the executors multiply their rows. The driver sees a few numbers per
    passage and per bucket that occurs, so passages must be of bounded number and lie in few
    partitions.
    """
    context = passages.sparkSession.sparkContext
    n = passages.count()

    def occurring(batches):
        for batch in batches:
            found = [at for at, _ in _rows(_column(batch, "text"), weights)]
            found = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(found)], names=["bucket"])

    used = passages.mapInArrow(occurring, "bucket long").distinct().toPandas()["bucket"]
    used = np.sort(used.to_numpy())
    own = weights[used]

    def rows(texts):
        """Non-zero places among the used buckets, and values, of each row of the matrix."""
        table = np.zeros(1 << BUCKET_BITS, dtype=np.float32)
        table[used] = own
        return [(np.searchsorted(used, at), v) for at, v in _rows(texts, table)]

    def times(directions: np.ndarray) -> np.ndarray:
        """The matrix of the passages times a matrix with a row for each used bucket."""
        shared = context.broadcast(directions.astype(np.float32))

        def run(batches):
            for batch in batches:
                found = [(v @ shared.value[at]).tobytes() for at, v in rows(_column(batch, "text"))]
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, pa.binary())],
                                                 names=["row", "found"])

        out = np.zeros((n, directions.shape[1]), dtype=np.float32)
        for r in passages.mapInArrow(run, "row long, found binary").collect():
            out[r["row"]] = np.frombuffer(r["found"], dtype=np.float32)
        return out

    def times_transposed(basis: np.ndarray) -> np.ndarray:
        """The transposed matrix of the passages times a basis: a row for each used bucket."""
        shared = context.broadcast(basis.astype(np.float32))

        def run(batches):
            total = np.zeros((len(used), basis.shape[1]), dtype=np.float32)
            for batch in batches:
                for row, (at, v) in zip(batch.column("row").to_pylist(),
                                        rows(_column(batch, "text")), strict=True):
                    total[at] += np.outer(v, shared.value[row])
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())],
                                             names=["part"])

        parts = passages.mapInArrow(run, "part binary").collect()
        return sum(np.frombuffer(r["part"], dtype=np.float32).reshape(len(used), -1)
                   for r in parts)

    rng = np.random.default_rng(seed)
    # with a direction for each passage the basis is complete, and needs no power iterations
    basis = np.linalg.qr(times(rng.standard_normal((len(used), n), dtype=np.float32)))[0]
    space, strength, _ = np.linalg.svd(times_transposed(basis).astype(np.float64),
                                       full_matrices=False)
    return used, space[:, strength > 1e-4].astype(np.float32)


@dataclass
class Item:
    item_id: object
    words: list[bytes]
    answer: list[bytes]
    given: bool  # whether the answer was given, not made up of the rarest words
    buckets: list[int]


@dataclass
class Index:
    """Items in the latent space. ``place[b]`` is the row of bucket b in ``space``, or -1 for the
    last row, which is 0; the rows are multiplied by the buckets' weights. ``vectors`` are scaled so that a
    passage's product with one is at least 1 if it holds the whole item; candidates reach ``least``."""

    items: list[Item]
    weights: np.ndarray
    place: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    least: np.ndarray


def common_subsequence(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence; the bits of one number are a row of the usual
    table."""
    places: dict[bytes, int] = {}
    for i, w in enumerate(item):
        places[w] = places.get(w, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for w in text:
        hit = row & places.get(w, 0)
        row = (row + hit | row - hit) & full
    return len(item) - row.bit_count()


def _plain_words(text: bytes) -> list[bytes]:
    words = hash_words([text], plain=True)
    return [text[a:b].lower() for a, b in zip(words.starts, words.ends, strict=True)]


def least_coverage(words: np.ndarray, worth: np.ndarray, rare: np.ndarray | None) -> float:
    """The least that a passage can cover of an item of which it holds enough for a leak.

    ``worth`` is the share of the item that each of its words makes up. A leak has most of the
    words, or fewer and, for an item without an answer, some of its ``rare`` ones.
    """
    order = np.argsort(worth)
    most = worth[order[:math.ceil(LEAK * len(words))]].sum()
    some = math.ceil(PARAPHRASE * len(words))
    if rare is None:
        part = worth[order[:some]].sum()
    else:
        kinds, at = np.unique(words, return_index=True)
        needed = at[np.isin(kinds, rare)]
        needed = needed[np.argsort(worth[needed])][:math.ceil(RARE_SHARE * len(rare))]
        others = order[~np.isin(order, needed)]
        part = worth[needed].sum() + worth[others[:max(0, some - len(needed))]].sum()
    # an item may lie across several steps; of the passages that part them, one has its share
    steps = (len(words) + STEP_WORDS - 2) // STEP_WORDS + 1
    return 0.999 * min(most, part) / math.ceil(steps / 2)


def build_index(items: DataFrame, weights: np.ndarray) -> Index:
    """Index a bounded number of items ``(item_id, text, answer)``."""
    rows = [r for r in items.collect() if hash_words([(r["text"] or "").encode()], True).hashes.size]
    texts = [r["text"].encode() for r in rows]
    passages = items.sparkSession.createDataFrame(
        [(k, r["text"]) for k, r in enumerate(rows)], "row long, text string").repartition(4)
    used, space = latent_space(passages, weights)
    place = np.full(1 << BUCKET_BITS, -1, dtype=np.int64)
    place[used] = np.arange(len(used))
    vectors = np.stack([v @ space[place[at]] for at, v in _rows(texts, weights)])
    found, lengths, least = [], [], []
    for r, text in zip(rows, texts, strict=True):
        words = _plain_words(text)
        answer = _plain_words((r["answer"] or "").encode())
        rare = sorted(set(words), key=lambda w: (-weights[_buckets(
            hash_words([w], True).hashes)[0]], w))[:RARE_WORDS]
        buckets = _buckets(hash_words([text], True).hashes)
        found.append(Item(r["item_id"], words, answer or rare, bool(answer), buckets.tolist()))
        _, which, counts = np.unique(buckets, return_inverse=True, return_counts=True)
        worth = weights[buckets] ** 2 * counts[which]
        lengths.append(np.sqrt(worth.sum()))
        least.append(least_coverage(buckets, worth / worth.sum(), None if answer else _buckets(
            hash_words([b" ".join(rare)], True).hashes)))
    lengths = np.array(lengths, dtype=np.float32)
    space = np.vstack([space * weights[used, None], np.zeros_like(space[:1])])
    return Index(found, weights, place, space, vectors / lengths[:, None], lengths,
                 np.array(least, dtype=np.float32))


def candidates(words: Words, index: Index) -> Iterator[tuple[int, int, int, float]]:
    """``(text, item, first word of the passage, cosine)`` of passages that may hold an item."""
    counts = np.diff(words.first)
    steps = -(-counts // STEP_WORDS)
    first_step = np.concatenate([[0], np.cumsum(steps)])
    if not first_step[-1]:
        return
    owner = words.texts()
    within = np.arange(len(owner)) - words.first[owner]
    step = first_step[owner] + within // STEP_WORDS
    buckets = _buckets(words.hashes)
    norms = np.bincount(step, index.weights[buckets] ** 2, first_step[-1])
    # the k-th words of all steps are added at once; row -1 of the space is 0
    rows = np.full((STEP_WORDS, first_step[-1] + 1), -1)
    rows[within % STEP_WORDS, step] = index.place[buckets]
    sums = np.zeros((first_step[-1] + 1, index.space.shape[1]), dtype=np.float32)
    for row in rows:
        sums += index.space[row]
    # a passage is a step and the next one of the same text
    step_owner = np.repeat(np.arange(len(steps)), steps)
    pair = np.append(step_owner[1:] == step_owner[:-1], False)
    sums[:-1][pair] += sums[1:][pair]
    norms = norms + np.where(pair, np.append(norms[1:], 0), 0)
    covered = sums[:-1] @ index.vectors.T
    for passage, item in zip(*np.nonzero(covered >= index.least), strict=True):
        text = int(step_owner[passage])
        yield (text, int(item), int((passage - first_step[text]) * STEP_WORDS),
               float(covered[passage, item] * index.lengths[item] / np.sqrt(norms[passage])))


def find_leaks(words: Words, index: Index) -> dict[tuple[int, int], tuple[float, float]]:
    """``(text, item) -> (share of the item's words found in order, cosine)`` of all leaks."""
    found: dict[tuple[int, int], tuple[float, float]] = {}
    buckets = _buckets(words.hashes)
    for text, k, start, cosine in candidates(words, index):
        item = index.items[k]
        reach = len(item.words)
        beyond = max(reach // 2, reach - STEP_WORDS)
        low = max(words.first[text], words.first[text] + start - beyond)
        high = min(words.first[text + 1], words.first[text] + start + 2 * STEP_WORDS + beyond)
        near = set(buckets[low:high].tolist())
        if sum(map(near.__contains__, item.buckets)) < PARAPHRASE * reach:
            continue  # the common subsequence can't be longer than that
        around = [words.buffer[a:b].lower() for a, b in
                  zip(words.starts[low:high].tolist(), words.ends[low:high].tolist(), strict=True)]
        share = common_subsequence(item.words, around) / reach
        if share < LEAK:
            have = len(set(item.answer).intersection(around)) / len(set(item.answer))
            if share < PARAPHRASE or have < (1 if item.given else RARE_SHARE):
                continue
        found[text, k] = max(found.get((text, k), (0.0, 0.0)), (share, cosine))
    return found


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaks as rows ``(doc_id, item_id, overlap, cosine)``: documents of ``docs`` that hold an
    item of ``benchmark`` (``item_id``, ``text`` and optionally ``answer``).

    Case and ASCII punctuation don't matter. Null or empty texts hold nothing, and items without
    a word are not looked for. Repeated documents or items each get their rows.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select("item_id", "text", answer.cast("string").alias("answer"))
    types = dict(docs.dtypes)["doc_id"], dict(items.dtypes)["item_id"]
    kind = f"doc_id {types[0]}, item_id {types[1]}, overlap double, cosine double"
    blocks = -(-items.where(F.trim("text") != "").count() // BLOCK_ITEMS)
    weights = inverse_frequencies(docs) if blocks else None
    item_type = {"bigint": pa.int64(), "int": pa.int32()}.get(types[1], pa.string())

    def search(indexes: list[Index]) -> DataFrame:
        shared = spark.sparkContext.broadcast(indexes)  # about PASS_BYTES at most

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in groups(_column(batch, "text")):
                    words = hash_words(texts, plain=True)
                    leaks = [(at + text, index.items[k].item_id, *found) for index in shared.value
                             for (text, k), found in find_leaks(words, index).items()]
                    rows, ids, overlaps, cosines = zip(*leaks, strict=True) if leaks else [()] * 4
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows, pa.int64())),
                         pa.array(ids).cast(item_type), pa.array(overlaps, pa.float64()),
                         pa.array(cosines, pa.float64())],
                        names=["doc_id", "item_id", "overlap", "cosine"])
                    at += len(texts)

        return docs.select("doc_id", "text").mapInArrow(run, kind)

    out, waiting = spark.createDataFrame([], kind), []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        if not own.where(F.col("text").rlike(r"[\p{L}\p{N}]")).head(1):
            continue
        index = build_index(own, weights)
        if waiting and sum(i.space.nbytes for i in [*waiting, index]) > PASS_BYTES:
            out, waiting = out.unionByName(search(waiting)), []
        waiting.append(index)
    return out.unionByName(search(waiting)) if waiting else out


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item that it holds."""
    return contaminated(read_table(spark, data_dir, "documents"),
                        read_table(spark, data_dir, "benchmark"))
