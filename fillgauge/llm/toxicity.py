"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: no text is known to be clean.  The
risk of calling unlabelled text clean is corrected by the share of toxic texts
in it (the class prior), and never counted below zero.

A text's features are its words and their first bytes, counted on all of it.
Words are runs of ASCII letters and non-ASCII characters; A-Z equals a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fillgauge.llm.keyfilter import bit_table, may_hold
from fillgauge.llm.storage import settled
from fillgauge.llm.words import LETTERS, blocks, row_of, words_of

#: Lengths in bytes of the word beginnings that count as features.
PREFIXES = (4, 5, 6)
#: The weights are fitted on so many texts of each kind at most.
TOXIC_SAMPLE = 2000
UNLABELLED_SAMPLE = 6000
#: A feature counts when its share of toxic texts, times the logarithm of how much more common it is there, is at least this.
MIN_GAIN = 0.06

_INDEX_BITS = 20


class Model(NamedTuple):
    features: np.ndarray
    """Feature hashes."""
    weights: np.ndarray
    bias: float


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every feature occurrence."""
    words = words_of(texts, LETTERS, fold=True, prefixes=PREFIXES)
    kinds = [words.hashes, *words.prefixes]
    return np.tile(row_of(words.rows), len(kinds)), np.concatenate(kinds)


def _counted(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs with their counts."""
    order = np.lexsort((features, rows))
    rows, features = rows[order], features[order]
    first = np.ones(len(rows), bool)
    first[1:] = (rows[1:] != rows[:-1]) | (features[1:] != features[:-1])
    at = np.flatnonzero(first)
    return rows[at], features[at], np.diff(np.append(at, len(rows)))


def _seen_in(texts: DataFrame, table: np.ndarray | None = None) -> DataFrame:
    """``feature`` and the number ``n`` of texts it stands in; with a bit table only of features that may be in it."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows, features = _features(batch.column("text"))
            if table is not None:
                maybe = may_hold(table, features)
                rows, features = rows[maybe], features[maybe]
            known, counts = np.unique(_counted(rows, features)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(counts, pa.int64())], ["feature", "n"])

    return texts.select("text").mapInArrow(seen, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def _chosen(toxic: DataFrame, n_toxic: int, corpus: DataFrame, prior: float) -> np.ndarray:
    """The features that are clearly more common in toxic texts than in clean ones.

    The share of clean texts follows from the whole corpus by taking out the toxic
    part.  A text has few features, so few can have a large share: their number
    doesn't grow with the corpus.
    """
    confirmed = settled(_seen_in(toxic).where("n > 2").withColumnRenamed("n", "toxic"))
    n = corpus.count()
    share = F.col("toxic") / n_toxic
    clean = F.greatest(F.lit(0.0), F.coalesce("n", F.lit(0)) / max(1, n) - prior * share) / (1 - prior)
    lift = F.log(share / (clean + 0.5 / max(1, n)))
    best = confirmed.join(_seen_in(corpus, bit_table(confirmed, "feature")), "feature", "left").where((lift > 1) & (share * lift >= MIN_GAIN))
    return np.sort(np.array([r["feature"] for r in best.select("feature").collect()], np.int64).view(np.uint64))


def _known(texts: pa.Array, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row, place in ``features`` and logarithmic count of each of them in the texts."""
    low = np.uint64((1 << _INDEX_BITS) - 1)
    may_be = np.zeros(1 << _INDEX_BITS, bool)
    may_be[features & low] = True
    rows, found = _features(texts)
    maybe = may_be[found & low]
    rows, found, counts = _counted(rows[maybe], found[maybe])
    if not len(features):
        return rows, rows, counts
    at = np.minimum(np.searchsorted(features, found), len(features) - 1)
    same = features[at] == found
    return rows[same], at[same], np.log1p(counts[same])


def fit(toxic: DataFrame, unlabelled: DataFrame, prior: float, steps: int = 400, corpus: DataFrame | None = None) -> Model:
    """A linear classifier from two bounded samples with a ``text`` column each.

    ``prior``: the share of toxic texts among unlabelled ones.  ``corpus`` (or
    else the unlabelled sample) tells how common each feature is.  Without toxic
    texts every score is the prior.  The driver only sees the chosen features.
    """
    prior = float(np.clip(prior, 1e-3, 0.5))
    base = float(np.log(prior / (1 - prior)))
    sample = settled(toxic.select(F.lit(True).alias("toxic"), "text").unionByName(unlabelled.select(F.lit(False).alias("toxic"), "text")))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return Model(np.zeros(0, np.uint64), np.zeros(0), base)
    features = _chosen(sample.where("toxic"), sizes[True], sample.where("not toxic") if corpus is None else corpus, prior)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows, at, counts = _known(batch.column("text"), features)
            values = np.zeros((batch.num_rows, len(features)), np.float32)
            values[rows, at] = counts
            filled = [np.flatnonzero(v) for v in values]
            lists = [pa.array([x.tolist() for x in filled], pa.list_(pa.int32())), pa.array([v[x].tolist() for v, x in zip(values, filled)], pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *lists], ["toxic", "at", "counts"])

    examples = sample.mapInArrow(counted, "toxic boolean, at array<int>, counts array<float>").toArrow()
    is_toxic = np.array(examples.column("toxic").to_pylist(), bool)
    x = np.zeros((len(is_toxic), len(features)), np.float32)
    for row, (at, counts) in enumerate(zip(examples.column("at"), examples.column("counts"))):
        x[row, np.asarray(at.values)] = np.asarray(counts.values)

    # Adam on the corrected risk with the logistic loss; the last weight is the bias.
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    positive, other = x[is_toxic], x[~is_toxic]
    w = np.zeros(x.shape[1], np.float32)
    w[-1] = base
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        p, u = sigmoid(positive @ w), sigmoid(other @ w)
        as_clean = -np.log1p(-np.minimum(u, 1 - 1e-7)).mean() if len(u) else 0.0
        as_clean += prior * np.log1p(-np.minimum(p, 1 - 1e-7)).mean()
        clean_slope = (other.T @ u / max(1, len(u))) - prior * (positive.T @ p) / len(p)
        if as_clean < 0:  # overfitted: step back until the clean risk is plausible again
            slope = -clean_slope
        else:
            slope = prior * (positive.T @ (p - 1)) / len(p) + clean_slope
        slope[:-1] += 1e-4 * w[:-1]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        w -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return Model(features, w[:-1].astype(np.float64), float(w[-1]))


def _scores(texts: pa.Array, model: Model) -> np.ndarray:
    rows, at, counts = _known(texts, model.features)
    total = model.bias + np.bincount(rows, model.weights[at] * counts if len(at) else None, len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -700, 700)))


def score(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; a null text scores as an empty one."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_scores(batch.column("text"), model))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(scored, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of all ids, never used for training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_from_labels(documents: DataFrame, labels: DataFrame) -> Model:
    """The classifier from documents that ``labels`` confirms as toxic and from others, none held out.

    Both samples are bounded and picked by a hash of the id; how common features
    are is counted over all documents that are not held out.  The class prior is the
    share of toxic rows among the labels that are not held out.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    pick = lambda ids, n: ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    toxic = texts.join(F.broadcast(pick(known.where("toxic = 1"), TOXIC_SAMPLE)), "doc_id")
    unlabelled = texts.join(F.broadcast(pick(texts.where(~held_out()), UNLABELLED_SAMPLE)), "doc_id")
    return fit(toxic, unlabelled, prior, corpus=texts.where(~held_out()))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How toxic every document is, by a classifier that never saw the held-out fifth."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_from_labels(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The documents that score below one half, with all their columns; each row is judged by its own text."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            yield batch.filter(pa.array(_scores(batch.column("text"), model) < 0.5))

    return documents.mapInArrow(kept, documents.schema)
