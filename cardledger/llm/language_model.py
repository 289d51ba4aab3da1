"""Scores documents by masked pseudo-likelihood.

A small network predicts every word from the two words before and the two after
it; a document's score is the sum of the log-probabilities of all its words.
The network learns to predict every word of all documents: in each of two rounds
every task trains its own copy on every other word, and the copies are averaged.
Frequent words, more of them in a larger corpus, have an
entry of their own in the vocabulary. Others share one of several by hash, and
each gets the part of its entry's probability that it has of the entry's
occurrences. Entries are the leaves of a Huffman tree, so a prediction takes a
few yes-or-no decisions, however many entries there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.arrays import text_slices, word_hashes

#: Words with their own entry: this many times the cube root of the corpus's words. Every task sends its copy of
#: the network, so what is sent in training grows with the number of tasks times this.
FREQUENT = 8
#: Entries for all other words: one for so many frequent words, and at least LEAST_SHARED.
PER_SHARED, LEAST_SHARED = 4, 48
#: Words, at most, whose counts every task holds; those of rarer words are joined.
DICTIONARY = 2**18
OFFSETS = (-2, -1, 1, 2)
WIDTH = 16
ROUNDS = 2
#: One word in this many is masked in each round.
MASKED = 2
#: Words scored at once, and words in one step of training.
BATCH, STEP = 2048, 4096
RATE = 0.1
#: Nodes next to the root of the tree. Most decisions fall on them, so they are worked out for all words at once.
TOP = 128


def huffman_paths(shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The Huffman tree of some leaves: where each leaf's path starts, its nodes and turns (1 is right), each node's log-odds."""
    heap = [(float(share), leaf) for leaf, share in enumerate(shares)]
    heapq.heapify(heap)
    parent, turn, odds = np.zeros(2 * len(heap) - 1, np.int64), np.zeros(2 * len(heap) - 1, np.float32), []
    for node in range(len(heap), 2 * len(heap) - 1):
        (left, a), (right, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[a, b]], turn[b] = node, 1
        odds.append(np.log(right / left))
        heapq.heappush(heap, (left + right, node))
    starts, nodes, turns = [0], [], []
    for at in range(len(shares)):
        while at < len(parent) - 1:
            nodes.append(parent[at] - len(shares))
            turns.append(turn[at])
            at = parent[at]
        starts.append(len(nodes))
    return np.array(starts), np.array(nodes), np.array(turns, np.float32), np.array(odds, np.float32)


def sums(rows: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """The sum of the rows of each group."""
    width = rows.shape[1]
    cells = group[:, None] * width + np.arange(width)
    return np.bincount(cells.ravel(), rows.ravel(), groups * width).reshape(groups, width).astype(np.float32)


@dataclass
class Network:
    """``frequent`` are hashes in order; entry 0 stands for a text's end, then come shared and frequent words.

    ``table`` holds a row per entry for each offset, then one per node of the
    tree. Rows are WIDTH numbers and a bias, which only nodes use.
    """

    frequent: np.ndarray
    shared: int
    table: np.ndarray
    starts: np.ndarray  #: entry i + 1 has the nodes and turns at starts[i]:starts[i + 1]
    nodes: np.ndarray
    turns: np.ndarray

    @classmethod
    def untrained(cls, frequent: np.ndarray, shares: np.ndarray) -> Network:
        """Predicts the ``shares`` of shared and frequent words everywhere."""
        starts, nodes, turns, odds = huffman_paths(shares)
        inputs = len(OFFSETS) * (len(shares) + 1)
        table = np.zeros((inputs + len(odds), WIDTH + 1), np.float32)
        table[:, :-1] = np.random.default_rng(11).normal(0, 0.1, (len(table), WIDTH))
        table[inputs:, :-1] = 0
        table[inputs:, -1] = odds
        return cls(frequent, len(shares) - len(frequent), table, starts, nodes + inputs, turns)

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Vocabulary entries of hashed words."""
        shared = 1 + hashes.view(np.int64) % self.shared
        at, held = find(self.frequent, hashes)
        return np.where(held, 1 + self.shared + at, shared)

    def inputs(self, context: np.ndarray) -> np.ndarray:
        return context + np.arange(len(OFFSETS)) * (len(self.starts))

    def hidden(self, context: np.ndarray) -> np.ndarray:
        hidden = np.tanh(sum(self.table.take(rows, 0) for rows in self.inputs(context).T))
        hidden[:, -1] = 1
        return hidden

    def paths(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The paths to some words, one after the other: where each starts, the word's place, nodes and turns."""
        first = self.starts[word - 1]
        lengths = self.starts[word] - first
        starts = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(first - starts, lengths)
        return starts, np.repeat(np.arange(len(word)), lengths), self.nodes[at], self.turns[at]

    @property
    def top(self) -> int:
        """The first row of the nodes next to the root, which end the table."""
        return max(len(self.table) - TOP, len(OFFSETS) * len(self.starts))

    def log_probabilities(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        starts, place, nodes, turns = self.paths(word)
        hidden, top = self.hidden(context), self.top
        near, far = np.flatnonzero(nodes >= top), np.flatnonzero(nodes < top)
        logits = np.empty(len(nodes), np.float32)
        logits[near] = (hidden @ self.table[top:].T)[place[near], nodes[near] - top]
        logits[far] = np.einsum("ij,ij->i", self.table.take(nodes[far], 0), hidden.take(place[far], 0))
        wrong = np.exp(np.minimum(logits * (1 - 2 * turns), 80))
        return -np.add.reduceat(np.log(1 + wrong), starts)

    def step(self, context: np.ndarray, word: np.ndarray, seen: np.ndarray) -> None:
        """One step of Adagrad on the rows that these words use; ``seen`` adds up squared gradients."""
        hidden, top = self.hidden(context), self.top
        _, place, nodes, turns = self.paths(word)
        near, far = np.flatnonzero(nodes >= top), np.flatnonzero(nodes < top)
        near = place[near], nodes[near] - top, turns[near]
        errors = np.zeros((len(word), len(self.table) - top), np.float32)
        errors[near[:2]] = self._error((hidden @ self.table[top:].T)[near[:2]], near[2]) / len(word)
        back = errors @ self.table[top:]

        nodes, place, turns = nodes[far], place[far], turns[far]
        output, source = self.table.take(nodes, 0), hidden.take(place, 0)
        error = (self._error(np.einsum("ij,ij->i", output, source), turns) / len(word))[:, None]
        back += sums(output * error, place, len(word))
        self._descend(nodes, source * error, seen)
        self._move(slice(top, None), errors.T @ hidden, seen)
        back *= 1 - hidden**2
        for rows in self.inputs(context).T:
            self._descend(rows, back, seen)

    @staticmethod
    def _error(logits: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.minimum(-logits, 80))) - turns

    def _descend(self, rows: np.ndarray, slopes: np.ndarray, seen: np.ndarray) -> None:
        """Moves table rows, which may repeat, against the sums of their slopes."""
        used = np.zeros(len(self.table), bool)
        used[rows] = True
        own = np.flatnonzero(used)
        self._move(own, sums(slopes, (np.cumsum(used) - 1)[rows], len(own)), seen)

    def _move(self, rows: np.ndarray | slice, slope: np.ndarray, seen: np.ndarray) -> None:
        squares = seen[rows] + slope**2
        seen[rows] = squares
        self.table[rows] -= RATE * slope / np.sqrt(squares + 1e-8)


@dataclass
class LanguageModel:
    """A network, and how often the words of its shared entries occur.

    ``known`` are hashes in order with the logarithms of their counts; ``rare``
    holds ``word, n`` for all others. A word that never occurred counts once.
    """

    network: Network
    known: np.ndarray
    known_logs: np.ndarray
    shared_logs: np.ndarray  #: logarithms of the shared entries' occurrences
    rare: DataFrame


def find(ordered: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes stand among ordered ones, and whether they do."""
    if not len(ordered):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)
    return at, ordered[at] == hashes


def _windows(network: Network, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts as entries, those around each, the bounds of each text's words, and their hashes."""
    hashes, bounds = word_hashes(texts)
    reach = max(OFFSETS)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    padded = np.zeros(len(hashes) + reach * len(bounds), np.int64)
    at = np.arange(len(hashes)) + reach * (row + 1)
    padded[at] = network.entries(hashes)
    return padded[at], np.stack([padded[at + offset] for offset in OFFSETS], 1), bounds, hashes


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in text_slices(batch.column(0)):
            words, times = np.unique(word_hashes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(times)], ["word", "n"])


def _untrained(texts: DataFrame, dictionary: int) -> LanguageModel:
    """Counts all words and lays out the vocabulary."""
    counts = texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.withColumn("size", F.floor(F.log2("n") * 32)).checkpoint()
    least, held, total = 0, 0, 0
    for r in sorted(counts.groupBy("size").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect(), reverse=True):
        held, total = held + r.words, total + r.n
        if held > dictionary:
            least = max(least, r["size"] + 1)
    known = counts.where(F.col("size") >= least).select("word", "n").toArrow()
    words, times = (known.column(i).to_numpy().astype(np.int64) for i in range(2))
    order = np.lexsort((words, -times))[: int(FREQUENT * np.cbrt(total))]
    order = order[np.argsort(words[order].view(np.uint64))]
    frequent, own = words[order].view(np.uint64), times[order]

    shared = max(LEAST_SHARED, len(frequent) // PER_SHARED)
    rest = np.ones(shared)
    for r in counts.groupBy(F.pmod("word", F.lit(shared)).alias("entry")).agg(F.sum("n").alias("n")).collect():
        rest[r.entry] += r.n
    np.subtract.at(rest, frequent.view(np.int64) % shared, own)
    shares = np.concatenate([rest, own])
    order = np.argsort(words.view(np.uint64))
    return LanguageModel(
        Network.untrained(frequent, shares / shares.sum()), words[order].view(np.uint64),
        np.log(times[order]).astype(np.float32), np.log(rest).astype(np.float32),
        counts.where((F.col("size") < least) & (F.col("n") > 1)).select("word", "n"),
    )


def train(documents: DataFrame, text_col: str = "text", rounds: int = ROUNDS, dictionary: int = DICTIONARY) -> LanguageModel:
    """A model trained on all documents. Only the network and the counts of ``dictionary`` words reach the driver."""
    texts = documents.select(F.col(text_col).alias("text"))
    model = _untrained(texts, dictionary)
    network = model.network
    columns = [f"v{i}" for i in range(WIDTH + 1)]
    for turn in range(rounds):
        shared = documents.sparkSession.sparkContext.broadcast(network)

        def trained(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            start = shared.value
            own = Network(start.frequent, start.shared, start.table.copy(), start.starts, start.nodes, start.turns)
            seen, steps = np.zeros_like(own.table), 0
            for batch in batches:
                for _, part in text_slices(batch.column(0)):
                    word, context, _, _ = _windows(own, part)
                    masked = np.flatnonzero(np.arange(len(word)) % MASKED == turn % MASKED)
                    for i in range(0, len(masked), STEP):
                        own.step(context[masked[i : i + STEP]], word[masked[i : i + STEP]], seen)
                    steps += len(masked)
            rows = np.flatnonzero(seen.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), pa.array(np.full(len(rows), float(steps))), *map(pa.array, own.table[rows].T.astype(np.float64))],
                ["row", "steps", *columns],
            )

        copies = texts.mapInArrow(trained, ", ".join(["row long, steps double", *(f"{c} double" for c in columns)]))
        mean = copies.groupBy("row").agg(
            *((F.sum(F.col(c) * F.col("steps")) / F.sum("steps")).cast("float").alias(c) for c in columns)
        ).toArrow()
        table = network.table.copy()
        table[mean.column(0).to_numpy()] = np.stack([mean.column(c).to_numpy() for c in columns], 1)
        network = Network(network.frequent, network.shared, table, network.starts, network.nodes, network.turns)
    model.network = network
    return model


def score_documents(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_words, log_likelihood, perplexity`` for every document.

    A text without words, or a null one, has log-likelihood 0 and no perplexity.
    Repeated rows get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.network, model.known, model.known_logs, model.shared_logs))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, known, known_logs, shared_logs = shared.value
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                word, context, bounds, hashes = _windows(network, texts)
                logs = np.concatenate(
                    [np.zeros(1, np.float32), *(network.log_probabilities(context[i : i + BATCH], word[i : i + BATCH]) for i in range(0, len(word), BATCH))]
                )
                others = np.flatnonzero(word <= network.shared)
                at, held = find(known, hashes[others])
                logs[1 + others] -= shared_logs[word[others] - 1]
                logs[1 + others[held]] += known_logs[at[held]]
                total, n = np.cumsum(logs, dtype=np.float64), np.diff(bounds)
                likelihood = total[bounds[1:]] - total[bounds[:-1]]
                # One row for each text, and one for each of its words whose count has to be joined.
                rare = others[~held]
                row = np.r_[np.arange(len(texts)), np.searchsorted(bounds, rare, "right") - 1]
                none = np.arange(len(row)) >= len(texts)
                key = batch.column(2).slice(start, len(texts)).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)).take(pa.array(row)), pa.array(key[row]), pa.array(n[row]),
                     pa.array(likelihood[row], mask=none), pa.array(np.r_[key, hashes[rare].view(np.int64)])],
                    ["id", "key", "n_words", "likelihood", "word"],
                )

    kind = documents.schema[id_col].dataType.simpleString()
    found = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key")).mapInArrow(
        scored, f"id {kind}, key long, n_words long, likelihood double, word long"
    )
    # Whole numbers add up to the same sum in any order.
    gained = F.when(F.col("likelihood").isNull(), F.round(F.log("n") * 2**32).cast("long"))
    whole = found.join(model.rare, "word", "left").groupBy("id", "key", "n_words").agg(
        F.max("likelihood").alias("likelihood"), F.count("likelihood").alias("copies"), F.coalesce(F.sum(gained), F.lit(0)).alias("gained")
    )
    likelihood = F.col("likelihood") + F.col("gained") / F.col("copies") / 2**32
    return whole.select("id", "n_words", likelihood.alias("log_likelihood"), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        "id", "n_words", "log_likelihood", F.when(F.col("n_words") > 0, F.exp(-F.col("log_likelihood") / F.col("n_words"))).alias("perplexity")
    )
