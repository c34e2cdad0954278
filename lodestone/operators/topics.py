"""What a text collection is about: topics, their telling words and each document's mix of them."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestone.functions.text import ascii_terms
from lodestone.io import materialize

#: Documents that one step of the training looks at, about.
SAMPLE = 5000


def _vocabulary(documents: DataFrame, size: int) -> DataFrame:
    """(term, n): the ``size`` terms found in most documents, without those of one document or of over half of them."""
    most = documents.count() / 2
    in_documents = documents.select(F.explode("terms").alias("term"), "doc_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("doc_id").alias("n_docs")
    )
    usual = in_documents.where((F.col("n_docs") > 1) & (F.col("n_docs") <= most))
    return usual.orderBy(F.desc("n_docs"), "term").limit(size).select("term", "n")


def discover_topics(
    texts: DataFrame, columns: list[str], folder: str, n_topics: int = 10, n_words: int = 10, vocabulary: int = 1 << 16, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Topics of ``texts`` (doc_id, unique, and text ``columns``), by latent Dirichlet allocation.

    Returns (topic, words), the ``n_words`` most telling words of each topic, and
    (doc_id, topic, share) for every document and topic; the shares of a document
    add up to 1. Both are tables in the new folder ``folder``.

    The model knows the ``vocabulary`` most common words, without stop words,
    words of under three characters and those of over half the documents. That
    bounds what is sent to the tasks; the documents themselves stay distributed.
    A document without a known word has all topics in equal parts. If there is
    no known word at all, topics have no words. Telling words are frequent in a
    topic, and more so than elsewhere.
    """
    words = F.concat(*[ascii_terms(F.lower(F.coalesce(F.col(c), F.lit("")))) for c in columns])
    words = texts.select("doc_id", F.filter(words, lambda w: F.length(w) > 2).alias("words"))
    documents = StopWordsRemover(inputCol="words", outputCol="terms").transform(words).select("doc_id", "terms")
    documents = materialize(documents, f"{folder}/terms")
    known = materialize(_vocabulary(documents, vocabulary), f"{folder}/vocabulary")
    names = [row["term"] for row in known.orderBy("term").collect()]  # at most ``vocabulary``
    topics = F.explode(F.sequence(F.lit(0), F.lit(n_topics - 1))).alias("topic")
    if not names:
        described = texts.sparkSession.range(1).select(topics, F.array().cast("array<string>").alias("words"))
        mixes = documents.select("doc_id", topics).withColumn("share", F.lit(1.0 / n_topics))
        return materialize(described, f"{folder}/topics"), materialize(mixes, f"{folder}/mixes")

    vectors = CountVectorizerModel.from_vocabulary(names, "terms", "features").transform(documents)
    vectors = materialize(vectors.select("doc_id", "features"), f"{folder}/vectors")
    rate = min(1.0, max(0.001, SAMPLE / vectors.count()))
    model = LDA(k=n_topics, seed=seed, maxIter=40, subsamplingRate=rate, learningOffset=10.0).fit(vectors)
    model.write().save(f"{folder}/model")

    total = known.agg(F.sum("n")).first()[0]
    weights = model.describeTopics(len(names)).select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("w"))
    term = F.element_at(F.lit(names), F.col("w.termIndices") + 1)
    weights = weights.select("topic", term.alias("term"), F.col("w.termWeights").alias("weight")).join(known, "term")
    # Relevance of a word to a topic, with most weight on its frequency there (Sievert and Shirley, 2014).
    telling = 0.6 * F.log("weight") + 0.4 * F.log(F.col("weight") * total / F.col("n"))
    place = F.row_number().over(Window.partitionBy("topic").orderBy(telling.desc(), "term"))
    best = weights.withColumn("place", place).where(F.col("place") <= n_words)
    best = best.groupBy("topic").agg(F.array_sort(F.collect_list(F.struct("place", "term")))["term"].alias("words"))

    shares = vector_to_array("topicDistribution")
    mixes = model.transform(vectors).select("doc_id", F.posexplode(shares).alias("topic", "share"), shares.alias("all"))
    is_known = F.exists("all", lambda share: share > 0)
    mixes = mixes.select("doc_id", "topic", F.when(is_known, F.col("share")).otherwise(1.0 / n_topics).alias("share"))
    return materialize(best, f"{folder}/topics"), materialize(mixes, f"{folder}/mixes")
