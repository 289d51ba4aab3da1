"""The operators applied to whole tables of a data folder, one function (spark, folder) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import bpe, language_model, licences, line_dedup, mixing, nearest, phrases, repeated_passages, set_join, top_k, toxicity
from cardledger.sources.tables import read_table


def nearest_by_inner_product(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best inner products of every hundredth embedding with all others, on components floor(1024 x)."""
    rows = read_table(spark, folder, "embeddings")
    vectors = top_k.scaled_vectors(rows, "vec_id", "embedding", 1024)
    return top_k.exact_top_k(vectors.where("id % 100 = 0"), vectors, 10).withColumnRenamed("id", "vec_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    tokenizer = bpe.read_tokenizer()
    decoded = bpe.decode_ids(bpe.encode_texts(documents, tokenizer).drop("text"), tokenizer)
    return decoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def cycled_weights(sources: list) -> list[int]:
    """Weights 3, 1, 2 in turn."""
    return [(3, 1, 2)[i % 3] for i in range(len(sources))]


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, sources weighing 3, 1 and 2 in turn."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", F.array("source").alias("sources"))
    return mixing.mix_documents(documents, cycled_weights).select(
        "doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"), "repeats"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which of its lines repeat an earlier line of the corpus, exactly or nearly."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = line_dedup.repeated_lines(documents)
    by_document = found.groupBy(F.col("id").alias("doc_id")).agg(
        F.array_sort(F.collect_list(F.when(~F.col("first"), F.col("line_no")))).alias("removed_lines"),
        F.array_sort(F.collect_set("class")).alias("classes"),
    )
    none = F.array()
    return documents.select("doc_id").join(by_document, "doc_id", "left").select(
        "doc_id",
        F.coalesce("removed_lines", none.cast("array<int>")).alias("removed_lines"),
        F.coalesce("classes", none.cast("array<bigint>")).alias("classes"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies (word 5-grams, Jaccard 0.8) and its number of similar documents."""
    return set_join.similar_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, judged by labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    index = toxicity.learn(documents, toxicity.labelled_examples(documents, read_table(spark, folder, "labels")))
    return toxicity.score_documents(documents, index).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest neighbours found for every fiftieth embedding among all others."""
    rows = nearest.usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest.nearest_neighbours(rows.where("id % 50 = 0"), rows, 5).withColumnRenamed("id", "vec_id")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families that every document names, with the lines that name them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = licences.licence_notices(documents, licences.train(documents)).groupBy(F.col("id").alias("doc_id")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "family", "probability", "overlap"))).alias("notices")
    )
    families = F.array_sort(F.array_distinct(F.transform(F.coalesce("notices", F.array()), lambda n: n["family"])))
    return documents.select("doc_id").join(found, "doc_id", "left").select("doc_id", families.alias("licences"), "notices")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the words of every document are in their surroundings, by a network trained on all documents."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return language_model.score_documents(documents, language_model.train(documents)).withColumnRenamed("id", "doc_id")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes that occur earlier in the corpus."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return repeated_passages.drop_repeated_passages(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of every language among phrases that occur 100 times or more."""
    found = phrases.collocations(read_table(spark, folder, "documents").select("lang", "text"))
    return found.withColumn("rank", F.col("rank").cast("long"))
