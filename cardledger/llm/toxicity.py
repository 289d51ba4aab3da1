"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine.

Every word of a text counts. A word weighs more the fewer documents of the whole
corpus hold it, and the better it tells the labels apart. The examples lie in an
inverted index. Postings of the words that most examples hold are cut into blocks
of examples, and each block keeps the largest weight of every such word. The sum
of these bounds every similarity in a block, so blocks that can't hold a nearer
example are skipped without changing the result. The nearest examples vote,
weighted by their similarity. What a vote means as a probability is learnt from
the examples' own votes, each without itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import text_slices, word_hashes

#: Labelled examples to learn from, about; more are thinned out evenly by a hash of their ids.
MAX_EXAMPLES = 4_000
NEIGHBOURS = 15
#: Weight of a word that doesn't tell the labels apart; one that tells them apart fully weighs 1 more.
PLAIN_WEIGHT = 0.05
#: Words whose postings are kept by block: those that most examples hold.
COMMON = 1024
#: Examples in a block of the index, and texts that are compared at once.
BLOCK, TEXTS = 64, 256


def ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges first[i]:last[i], one range after the other, and each number's i."""
    lengths = last - first
    owner = np.repeat(np.arange(len(first)), lengths)
    return np.arange(len(owner)) + (first - np.cumsum(lengths) + lengths)[owner], owner


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and number of occurrences for every distinct word of every text, in order of rows."""
    hashes, bounds = word_hashes(texts)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])]) if len(row) else np.zeros(0, np.int64)
    return row[first], hashes[first], np.diff(np.r_[first, len(row)])


@dataclass
class Vocabulary:
    """The words of all examples, and what each weighs."""

    terms: np.ndarray  #: hashes, sorted
    weights: np.ndarray
    other: float  #: weight of words that no example holds

    def columns(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash among the terms, -1 if it isn't there."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, column and weight of all entries of the texts' unit vectors, in order of rows.

        All words count in a vector's length; those outside the vocabulary are then left out.
        """
        row, hashes, times = term_counts(texts)
        column = self.columns(hashes)
        held = column >= 0
        weight = 1 + np.log(times)
        weight[held] *= self.weights[column[held]]
        weight[~held] *= self.other
        length = np.sqrt(np.bincount(row, weight**2, minlength=len(texts)))
        return row[held], column[held], (weight / length[row])[held]


@dataclass
class ExampleIndex:
    """Labelled examples by word."""

    vocabulary: Vocabulary
    labels: np.ndarray
    ids: np.ndarray
    starts: np.ndarray  #: word t has the postings starts[t]:starts[t + 1]
    example: np.ndarray
    weight: np.ndarray
    place: np.ndarray  #: each word's place among the common ones, or -1
    common: np.ndarray  #: weights of common words, by place and example
    most: np.ndarray  #: the largest of them in each block of examples
    slope: float = 1.0  #: log-odds of a text with the vote v are slope * v + intercept
    intercept: float = 0.0

    @classmethod
    def build(cls, vocabulary: Vocabulary, ids: np.ndarray, labels: np.ndarray, row: np.ndarray, column: np.ndarray, weight: np.ndarray) -> ExampleIndex:
        """From the entries of the examples' unit vectors, ``row`` being an example's place in ``ids``."""
        held = np.bincount(column, minlength=len(vocabulary.terms))
        # Examples with the same most common word, so mostly of one language, share blocks. That keeps bounds tight.
        main = np.full(len(ids), -1)
        by_held = np.argsort(held[column], kind="stable")
        main[row[by_held]] = column[by_held]
        order = np.lexsort((ids, labels, main))
        ids, labels, row = ids[order], labels[order], np.argsort(order)[row]

        frequent = np.argsort(-held, kind="stable")[:COMMON]
        place = np.full(len(held), -1)
        place[frequent] = np.arange(len(frequent))
        common = np.zeros((len(frequent), -(-len(ids) // BLOCK) * BLOCK))
        own = place[column] >= 0
        common[place[column[own]], row[own]] = weight[own]
        most = common.reshape(len(frequent), -1, BLOCK).max(2) if len(ids) else common

        row, column, weight = row[~own], column[~own], weight[~own]
        order = np.lexsort((row, column))
        starts = np.searchsorted(column[order], np.arange(len(held) + 1))
        return cls(vocabulary, labels, ids, starts, row[order].astype(np.int32), weight[order].astype(np.float32), place, common, most)

    def nearest(self, row: np.ndarray, column: np.ndarray, weight: np.ndarray, texts: int, k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the k examples with the largest cosine above 0, and the cosines; ties to the earlier example."""
        size = self.common.shape[1]
        if not size:
            return [(np.zeros(0, np.int64), np.zeros(0))] * texts
        place = self.place[column]
        rare = place < 0
        at, owner = ranges(self.starts[column[rare]], self.starts[column[rare] + 1])
        similarity = np.bincount(
            row[rare][owner] * size + self.example[at], weight[rare][owner] * self.weight[at], minlength=texts * size
        ).reshape(texts, size)
        query = np.zeros((texts, len(self.common)))
        query[row[~rare], place[~rare]] = weight[~rare]
        bound = query @ self.most + similarity.reshape(texts, -1, BLOCK).max(2)
        first = min(1 + k // BLOCK, bound.shape[1])
        now = bound >= np.partition(bound, -first, 1)[:, -first:].min(1, keepdims=True)
        waiting, least = bound > 0, np.zeros(texts)
        while waiting.any():
            # First every text's most promising blocks, then all whose bounds allow a nearer example.
            now &= waiting
            for block in np.flatnonzero(now.any(0)).tolist():
                asking, part = np.flatnonzero(now[:, block]), slice(block * BLOCK, (block + 1) * BLOCK)
                similarity[asking, part] += query[asking] @ self.common[:, part]
            if size > k:
                least = np.partition(similarity, size - k, 1)[:, size - k]
            waiting &= ~now & (bound >= least[:, None] - 1e-6)
            now = waiting.copy()
        found = []
        for own, kth in zip(similarity, least):
            best = np.flatnonzero((own > 0) & (own >= kth - 1e-9))
            best = best[np.lexsort((best, -own[best].round(9)))][:k]
            found.append((best, own[best].round(9)))
        return found

    def votes(self, texts: pa.Array, without: np.ndarray | None = None) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """For each text the share of toxic examples among its nearest, weighted by similarity, then those examples and similarities.

        ``without`` names an example by id for each text, which is left out.
        """
        row, column, weight = self.vocabulary.vectors(texts)
        for start in range(0, len(texts), TEXTS):
            count = min(TEXTS, len(texts) - start)
            a, b = np.searchsorted(row, [start, start + count])
            near = self.nearest(row[a:b] - start, column[a:b], weight[a:b], count, NEIGHBOURS + (without is not None))
            for i, (at, similarity) in enumerate(near, start):
                if without is not None:
                    others = self.ids[at] != without[i]
                    at, similarity = at[others][:NEIGHBOURS], similarity[others][:NEIGHBOURS]
                yield float(similarity @ self.labels[at] / similarity.sum()) if len(at) else 0.0, at, similarity

    def probability(self, vote: float) -> float:
        return float(1 / (1 + np.exp(-self.slope * vote - self.intercept))) if len(self.ids) else 0.0


def calibrated(index: ExampleIndex, votes: np.ndarray, labels: np.ndarray) -> ExampleIndex:
    """The index with the logistic curve that fits some votes to their labels best (Platt's method)."""
    toxic = labels.sum()
    target = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (len(labels) - toxic + 2))
    inputs, curve = np.stack([votes, np.ones(len(votes))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-inputs @ curve))
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        curve = curve - np.linalg.solve(bend, inputs.T @ (p - target) + 1e-3 * curve)
    return replace(index, slope=float(curve[0]), intercept=float(curve[1]))


def _example_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many examples, and how many toxic ones, each word occurs, added up by slice."""
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for start, texts in text_slices(batch.column(0)):
            row, hashes, _ = term_counts(texts)
            terms, number = np.unique(hashes, return_inverse=True)
            marked = np.bincount(number, toxic[start + row], minlength=len(terms)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(terms.view(np.int64)), pa.array(np.bincount(number, minlength=len(terms))), pa.array(marked)], ["term", "n", "toxic"]
            )


def learn_vocabulary(documents: DataFrame, examples: DataFrame, text_col: str = "text") -> Vocabulary:
    """Weighs the words of the examples by their document frequency in all documents and by how they tell labels apart.

    A word that no example holds can't make a text more similar to any. In a
    text's length it counts as if one document in as many as there are examples held it.
    """
    spark = documents.sparkSession
    words = (
        examples.select("text", F.col("toxic").cast("int")).mapInArrow(_example_words, "term long, n long, toxic long")
        .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    )
    totals = examples.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    n, toxic = totals["n"], totals["toxic"] or 0
    terms, held, marked = (words.column(i).to_numpy().astype(np.int64) for i in range(3))
    order = np.argsort(terms.view(np.uint64))
    terms, held, marked = terms.view(np.uint64)[order], held[order], marked[order]
    spread = held * (n - held) * float(toxic) * (n - toxic)
    # The correlation of word and label: the root of chi-squared over n.
    relation = np.abs(marked * float(n) - held * float(toxic)) / np.sqrt(np.maximum(spread, 1))
    shared = spark.sparkContext.broadcast(Vocabulary(terms, np.zeros(len(terms)), 0.0))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents of this task hold each word of the vocabulary; place -1 counts all documents."""
        known = shared.value
        total, found = 0, np.zeros(len(known.terms), np.int64)
        for batch in batches:
            total += batch.num_rows
            for _, texts in text_slices(batch.column(0)):
                column = known.columns(term_counts(texts)[1])
                found += np.bincount(column[column >= 0], minlength=len(found))
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, place]), pa.array(np.r_[total, found[place]])], ["place", "n"])

    counts = (
        documents.select(F.col(text_col).alias("text")).mapInArrow(frequencies, "place long, n long")
        .groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    )
    place, times = (counts.column(i).to_numpy() for i in range(2))
    within = np.ones(len(terms))
    within[place[place >= 0]] = times[place >= 0]
    everything = max(int(times[place < 0].sum()), n)
    return Vocabulary(terms, np.log(1 + everything / within) * (PLAIN_WEIGHT + relation), float(np.log(2 + n)) * PLAIN_WEIGHT)


def learn(documents: DataFrame, examples: DataFrame, text_col: str = "text") -> ExampleIndex:
    """A calibrated index of labelled examples: ``id, text, toxic``, toxic 0 or 1 (see ``labelled_examples``).

    ``documents`` are all texts, which tell how common a word is. What reaches
    the driver is bounded by the examples: their words, vectors and votes.
    """
    examples = examples.select(F.col("id").cast("long"), "text", F.col("toxic").cast("int")).checkpoint()
    vocabulary = learn_vocabulary(documents, examples, text_col)
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                row, column, weight = sent.value.vectors(texts)
                cuts = pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), batch.column(2).slice(start, len(texts)),
                     pa.ListArray.from_arrays(cuts, pa.array(column)), pa.ListArray.from_arrays(cuts, pa.array(weight))],
                    ["id", "toxic", "columns", "weights"],
                )

    rows = examples.mapInArrow(vectors, "id long, toxic int, columns array<long>, weights array<double>").toArrow().combine_chunks()
    if not rows.num_rows:
        return ExampleIndex.build(vocabulary, *[np.zeros(0, np.int64)] * 4, np.zeros(0))
    ids, labels, columns, weights = (rows.column(i).combine_chunks() for i in range(4))
    lengths = columns.value_lengths().to_numpy(zero_copy_only=False)
    index = ExampleIndex.build(
        vocabulary, ids.to_numpy(), labels.to_numpy().astype(np.int64),
        np.repeat(np.arange(len(lengths)), lengths), columns.flatten().to_numpy(), weights.flatten().to_numpy(),
    )
    uncalibrated = documents.sparkSession.sparkContext.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                ids = batch.column(0).slice(start, len(texts)).to_numpy()
                found = [vote for vote, _, _ in uncalibrated.value.votes(texts, ids)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64()), batch.column(2).slice(start, len(texts))], ["vote", "toxic"])

    own = examples.mapInArrow(votes, "vote double, toxic int").toArrow()
    return calibrated(index, own.column(0).to_numpy(), own.column(1).to_numpy())


def score_documents(documents: DataFrame, index: ExampleIndex, text_col: str = "text") -> DataFrame:
    """``documents`` with ``score, evidence``: how likely a text is toxic, and the nearest examples.

    Only the text counts. Texts that share no word with any example, empty and
    null ones among them, score like those whose neighbours are all clean. With
    no examples at all every score is 0. Columns named like the new ones are
    replaced; repeated rows get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)
    kept = [f for f in documents.schema.fields if f.name not in ("score", "evidence")]
    evidence = pa.list_(pa.struct([("example", pa.int64()), ("toxic", pa.int32()), ("similarity", pa.float64())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            scores, nearest = [], []
            for _, texts in text_slices(batch.column(0)):
                for vote, at, similarity in known.votes(texts):
                    scores.append(known.probability(vote))
                    nearest.append([
                        {"example": int(known.ids[i]), "toxic": int(known.labels[i]), "similarity": float(s)} for i, s in zip(at[:3], similarity[:3])
                    ])
            made = [pa.array(scores, pa.float64()), pa.array(nearest, evidence)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *made], [*(f.name for f in kept), "score", "evidence"])

    quoted = [f"`{f.name.replace('`', '``')}`" for f in kept]
    schema = [*(f"{q} {f.dataType.simpleString()}" for q, f in zip(quoted, kept)), "score double"]
    return documents.select(F.col(text_col).alias("_text"), *quoted).mapInArrow(
        scored, ", ".join([*schema, "evidence array<struct<example:long,toxic:int,similarity:double>>"])
    )


def held_out(id_col: str = "doc_id"):
    """A fifth of all ids, by CRC-32, whose labels are never learnt from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def labelled_examples(documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """``id, text, toxic`` for about ``max_examples`` labelled documents that aren't held out."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), 1_000_000)
    chosen = known.where(part < int(1_000_000 * min(1, max_examples / max(1, known.count()))))
    # A bounded number of short rows, so the documents needn't be shuffled.
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumnRenamed("doc_id", "id")
