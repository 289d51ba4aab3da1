"""Collocations: phrases of two to five words that occur together far more often than their parts suggest.

A phrase can only be frequent when its parts are. The first pass counts words.
The next two count pairs of frequent words, and runs of three words whose pairs
are frequent, by a hash alone: nearly all of them are rare, and need never be
turned into text. The last pass counts the phrases that are left. What may be
frequent reaches the tasks as a bitmap of fixed size: where two phrases share a
bit or a hash, a rare one is counted too, which costs time but changes no
result. Each task counts in a HAT-trie, and Spark merges the sorted runs that
the tries give back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.arrays import mix, text_bytes, text_slices
from cardledger.llm.bitmap import BITS, bitmap, has_bits
from cardledger.llm.phrase_trie import PhraseTrie
from cardledger.session import checkpoint_dir

LONGEST = 5
#: Lengths that are counted by a hash first, and the numbers that these hashes are cut to (a multiple of ``BITS``).
HASHED, HASHES = (2, 3), 2**32
#: Bytes of text whose phrases are looked up together, and phrases that are handed to the trie at a time.
#: Both bound what a task holds beside the trie.
SLICE, HANDED = 2_000_000, 50_000
#: Hashes that a task gathers before it counts them.
GATHERED = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [0x20, 0x09])
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])


def _words(column: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in lower case, each with the number of its piece and of its row."""
    text, bounds = text_bytes(column)
    text = _LOWER[text]
    breaks = _BREAK[text]
    inside = ~(_SPACE[text] | breaks)
    row_start = np.zeros(len(text) + 1, bool)
    row_start[bounds] = True
    starts = np.flatnonzero(inside & (row_start[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (row_start[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(text[inside])])
    row = np.searchsorted(bounds, starts, "right") - 1
    return words, np.cumsum(breaks, dtype=np.int64)[starts] + row, row


def _text_hashes(column: pa.Array) -> np.ndarray:
    """A 64-bit hash of every text."""
    encoded = column.dictionary_encode()
    data, bounds = text_bytes(pc.binary_join_element_wise(encoded.dictionary, "", "\n"))  # a line end each, so none is empty
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 1, _BASE, np.uint64))
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * powers[place], bounds[:-1]) if len(data) else np.zeros(0, np.uint64)
    return mix(sums)[encoded.indices.to_numpy()]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two things in this order, from their own hashes."""
    return mix(first * _BASE + second)


def _may_be_frequent(frequent: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return has_bits(frequent, (hashes % np.uint64(BITS)).astype(np.int64))


def _goes_on(at: np.ndarray, size: int, piece: np.ndarray) -> np.ndarray:
    """Which runs of ``size - 1`` words, beginning at ``at``, are followed by another of them in their piece."""
    alive = np.zeros(len(piece) + 1, bool)
    alive[at] = True
    return alive[at + 1] & (at + size <= len(piece)) & (piece[np.minimum(at + size - 1, len(piece) - 1)] == piece[at])


def _count_hashes(batches: Iterator[pa.RecordBatch], size: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How often runs of ``size`` words occur whose shorter parts may be frequent, by a hash of language and run."""
    held, n = [], 0

    def rows():
        hashes, times = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(times)], ["hash", "n"])

    for batch in batches:
        for begin, texts in text_slices(batch["text"], SLICE):
            words, piece, row = _words(texts)
            runs = hashes = _joined(_text_hashes(batch["lang"].slice(begin, len(texts)))[row], _text_hashes(words))
            at = np.arange(len(hashes))
            for longer in range(2, size + 1):
                kept = _may_be_frequent(frequent, runs)
                at, runs = at[kept], runs[kept]
                going_on = _goes_on(at, longer, piece)
                at = at[going_on]
                runs = _joined(runs[going_on], hashes[at + longer - 1])
            held.append(runs % np.uint64(HASHES))
            n += len(runs)
            if n >= GATHERED:
                yield rows()
                held, n = [], 0
    if n:
        yield rows()


def _count_phrases(batches: Iterator[pa.RecordBatch], sizes: tuple[int, ...], frequent: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """Counts of all phrases of the given lengths whose shorter parts may be frequent; '' counts all words."""
    trie = PhraseTrie()

    def rows(runs):
        languages, phrases, counts = [], [], []
        for language, run in runs:
            languages += [language] * len(run)
            phrases += [phrase for phrase, _ in run]
            counts += [n for _, n in run]
        if counts:
            columns = [pa.array(languages, pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    for batch in batches:
        for begin, texts in text_slices(batch["text"], SLICE):
            words, piece, row = _words(texts)
            encoded = words.dictionary_encode()
            ids, known = encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
            languages = batch["lang"].slice(begin, len(texts)).dictionary_encode()
            language = languages.indices.to_numpy()[row].astype(np.int64)
            if frequent is not None:
                runs = hashes = _joined(_text_hashes(languages)[row], _text_hashes(encoded))
            group = language  # a number for each run of words that is still of interest, from every word on
            at = np.arange(len(ids))
            for size in range(1, max(sizes) + 1):
                if size > 1:
                    going_on = _goes_on(at, size, piece)
                    at, group = at[going_on], group[going_on]
                    if frequent is not None:
                        runs = _joined(runs[going_on], hashes[at + size - 1])
                if frequent is not None and size <= max(HASHED):
                    kept = _may_be_frequent(frequent, runs)
                    at, group, runs = at[kept], group[kept], runs[kept]
                _, first, group, times = np.unique(
                    group * known + ids[at + size - 1], return_index=True, return_inverse=True, return_counts=True
                )
                first = at[first]

                def phrases(start: np.ndarray, size=size, words=words) -> pa.Array:
                    parts = [words.take(pa.array(start + i)) for i in range(size)]
                    return pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]

                if size in sizes:
                    for code in np.unique(language[first]):
                        own = np.flatnonzero(language[first] == code)
                        name = languages.dictionary[int(code)].as_py()
                        for i in range(0, len(own), HANDED):
                            part = own[i : i + HANDED]
                            yield from rows(trie.add(name, phrases(first[part]).to_numpy(zero_copy_only=False).tolist(), times[part].tolist()))
                        if size == 1:
                            yield from rows(trie.add(name, [""], [int(times[own].sum())]))
    yield from rows(trie.spill())


def _word_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _joined(_text_hashes(batch["lang"]), _text_hashes(batch["phrase"]))
        yield pa.RecordBatch.from_arrays([pa.array((hashes % np.uint64(BITS)).astype(np.int64) + 1)], ["bit"])


def phrase_counts(documents: DataFrame, least: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang, phrase, n``: all phrases of one to five words that occur ``least`` times or more, and '' for all words."""
    spark = documents.sparkSession
    checkpoint_dir(spark)
    texts = documents.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))

    def counted(sizes: tuple[int, ...], frequent: np.ndarray | None = None) -> DataFrame:
        shared = None if frequent is None else spark.sparkContext.broadcast(frequent)
        found = texts.mapInArrow(
            lambda batches: _count_phrases(batches, sizes, shared and shared.value), "lang string, phrase string, n long"
        )
        return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")).checkpoint()

    words = counted((1,))
    frequent = bitmap(words.select("lang", "phrase").mapInArrow(_word_bits, "bit long"))
    for size in HASHED:
        shared = spark.sparkContext.broadcast(frequent)
        hashes = texts.mapInArrow(lambda batches, size=size, shared=shared: _count_hashes(batches, size, shared.value), "hash long, n long")
        often = hashes.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        frequent = frequent | bitmap(often.select((F.col("hash") % BITS + 1).alias("bit")))
    return words.unionByName(counted(tuple(range(2, LONGEST + 1)), frequent))


def collocations(documents: DataFrame, least: int = 100, best: int = 2000, text_col: str = "text",
                 lang_col: str = "lang") -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``best`` collocations of every language.

    Texts are compared with A-Z in lower case, and split at ``.,;:!?`` and line
    ends into pieces and at spaces and tabs into words. A phrase that occurs
    ``a`` times, ``least`` at least, is cut into the two parts that explain it
    best; with ``l`` and ``r`` the parts' own counts and ``n`` all words of the
    language, it scores ``floor(1000 a n / (l r))``. Of equal cuts the first
    counts. A phrase that only occurs inside a longer one is left out. Ties go to
    the more frequent phrase, then by UTF-8 bytes. A missing language is
    ``und``; null and empty texts have no words; repeated rows count each time.
    """
    counts = phrase_counts(documents, least, text_col, lang_col)
    size = F.size(F.split("phrase", " "))
    phrases = counts.where("phrase like '% %'").select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))
    whole = phrases.where("size > 2").select(
        "lang", F.col("a").alias("longer"),
        F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    own = phrases.join(whole, ["lang", "phrase"], "left").where("longer is null or longer < a").drop("longer")

    part = counts.select("lang", F.col("phrase").alias("part"), "n")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k",
        F.expr("substring_index(phrase, ' ', k)").alias("left"), F.expr("substring_index(phrase, ' ', k - size)").alias("right"),
    )
    words = F.broadcast(counts.where("phrase = ''").select("lang", F.col("n").alias("words")))  # one row per language
    score = "cast(1000 * cast(a as decimal(17, 0)) * words div (cast(l as decimal(19, 0)) * r) as long)"
    scored = (
        cuts.join(part.select("lang", F.col("part").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(part.select("lang", F.col("part").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .join(words, "lang")
        .groupBy("lang", "phrase", "a", F.col("words").alias("n"))
        .agg(F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "n", "cut.l", "cut.r", "cut.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
