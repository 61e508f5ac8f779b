"""Word-embedding jobs on the segmented news corpus, and models built on them.

The embedding model is a ``pyspark.ml.feature.Word2VecModel`` trained on the
segmented text that the corpus job writes (see operators.embedding). Its
vocabulary and vectors are model-sized (bounded by the minimum count), so the
vector table is a DataFrame that may be broadcast after a size check.

Nearest-word search compares one query vector with the vector table inside
Spark expressions. Searches for many words or documents at once rank blocks of candidates for blocks
of queries (see operators.neighbours).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (CountVectorizerModel, IndexToString, StringIndexer, Word2Vec,
                                Word2VecModel)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..functions.width import to_halfwidth
from ..operators.embedding import fit_word_vectors
from ..operators.neighbours import CELL_ROWS, nearest, unit
from ..operators.segmentation import Segmenter, split_segmented
from ..session import checked_collect, folder_bytes, materialize, memoized, new_work_dir
from ..tables import read_table
from .clustering import fit_lda, likelihood_bound
from .corpus import corpus_segment, segmented_corpus
from .models import SPLIT_SEED, persisted, split_column

VECTOR_SIZE = 50            # defaults of EmbeddingSettings
MIN_COUNT = 5
WINDOW = 5
STEP = 0.025
W2V_SEED = 42
SYNONYMS = 40
BATCH_SYNONYMS = 10


@dataclass(frozen=True)
class EmbeddingSettings:
    """Settings of an embedding model. ``partitions`` is the largest number of training tasks: by default, as many
    as run at once."""

    vector_size: int = VECTOR_SIZE
    min_count: int = MIN_COUNT
    window: int = WINDOW
    partitions: int | None = None


def vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, count`` of tokens seen at least min_count times over all documents.

    A hash aggregate with a partial step: a very frequent word costs one
    partial row per task before the shuffle.
    """
    words = tokens.select(F.explode("tokens").alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count")) \
        .where(F.col("count") >= min_count)


def word2vec_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the embedding model learns (seen at least five times) with counts."""
    return vocabulary(corpus_segment(spark, data_dir))


def word2vec_model(spark: SparkSession, data_dir: str, settings: EmbeddingSettings = EmbeddingSettings()):
    """(model, saved path, text export folder) trained on the segmented corpus.

    The corpus is read back from the segmented text files, blank lines
    dropped and split on single spaces, as a separate training job would.
    """
    def fit():
        _, text_dir = segmented_corpus(spark, data_dir)
        lines = spark.read.text(text_dir)
        w2v = Word2Vec(vectorSize=settings.vector_size, minCount=settings.min_count, windowSize=settings.window, maxIter=1,
                       stepSize=STEP, seed=W2V_SEED, inputCol="tokens", outputCol="doc_vector",
                       numPartitions=settings.partitions or spark.sparkContext.defaultParallelism)
        counts = memoized(spark, ("word-counts", data_dir), lambda: materialize(
            vocabulary(split_segmented(lines, "value"), 1), spark, "word-counts"))
        words = counts.where(F.col("count") >= settings.min_count)
        model = fit_word_vectors(lines, words, w2v, folder_bytes(spark, text_dir))
        path = new_work_dir(spark, "word2vec-model")
        model.write().overwrite().save(path)
        export = new_work_dir(spark, "word-vectors")
        vectors = model.getVectors()
        vectors.select(F.concat(F.col("word"), F.lit(":"), F.array_join(
            F.transform(vector_to_array("vector"), lambda v: v.cast("string")), " ")).alias("value")) \
            .write.mode("overwrite").text(export)
        return model, path, export
    return memoized(spark, ("word2vec", data_dir, settings), fit)


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``word, vector array<double>`` of the trained model."""
    model, _, _ = word2vec_model(spark, data_dir)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def word2vec_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train (or reuse) the model; check the saved copy; report vocabulary size.

    The model is saved and reloaded, and the reloaded vectors must equal the
    trained ones; word vectors are exported as ``word:v1 v2 ...`` lines.
    """
    model, path, _ = word2vec_model(spark, data_dir)
    vectors = word_vectors(spark, data_dir)
    reloaded = Word2VecModel.load(path).getVectors().select(
        "word", vector_to_array("vector").alias("v2"))
    diff = vectors.join(reloaded, "word", "full").where(
        ~F.coalesce(F.col("vector") == F.col("v2"), F.lit(False))).count()
    if diff:
        raise AssertionError(f"reloaded word vectors differ for {diff} words")
    print(f"word2vec vocabulary size: {vectors.count()}")
    return vectors


def _norm(v):
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x * x))


def default_query_word(spark: SparkSession, data_dir: str) -> str | None:
    """Most frequent vocabulary word of two or more code points (ties: smallest)."""
    row = word2vec_vocabulary(spark, data_dir).where(F.char_length("word") >= 2) \
        .orderBy(F.col("count").desc(), F.col("word")).limit(1).first()
    return row["word"] if row else None


def synonyms(vectors: DataFrame, word: str, n: int = SYNONYMS) -> DataFrame:
    """``rank, word, similarity`` of the n words most similar to word.

    The query vector (one row) is fetched and inlined as a literal, so every
    word's cosine is a projection; the top n is a per-task bounded selection
    followed by one small merge. An unknown word gives no rows.
    """
    row = vectors.where(F.col("word") == word).select("vector").first()
    empty = vectors.sparkSession.createDataFrame([], "rank int, word string, similarity double")
    if row is None:
        return empty
    q = F.array(*[F.lit(float(x)) for x in row["vector"]])
    dot = F.aggregate(F.zip_with("vector", q, lambda a, b: a * b), F.lit(0.0),
                      lambda acc, x: acc + x)
    sim = dot / (_norm(F.col("vector")) * _norm(q))
    scored = vectors.where(F.col("word") != word).select("word", sim.alias("similarity"))
    top = scored.orderBy(F.col("similarity").desc(), F.col("word")).limit(n)
    rank = Window.orderBy(F.col("similarity").desc(), F.col("word"))
    return top.select(F.row_number().over(rank).cast("int").alias("rank"), "word", "similarity")


def word2vec_synonyms(spark: SparkSession, data_dir: str, word: str | None = None) -> DataFrame:
    """The 40 words closest to a query word (default: the most frequent long word)."""
    vectors = word_vectors(spark, data_dir)
    word = word if word is not None else default_query_word(spark, data_dir)
    if word is None:
        return spark.createDataFrame([], "rank int, word string, similarity double")
    result = synonyms(vectors, word)
    for r in result.collect():
        print(f"{r['word']} {r['similarity']}")
    return result


def word2vec_synonyms_batch(spark: SparkSession, data_dir: str, n: int = BATCH_SYNONYMS) -> DataFrame:
    """Ten nearest words of every distinct (folded, trimmed) lookup key in the vocabulary."""
    vectors = materialize(word_vectors(spark, data_dir).select("word", unit(F.col("vector")).alias("vector"))
                          .where("vector IS NOT NULL"), spark, "unit-vectors")
    keys = read_table(spark, data_dir, "lookup_keys") \
        .select(strip_ws(to_halfwidth(F.col("key"))).alias("word")).distinct()
    # A vocabulary is small enough for one cell, which makes the search exact.
    found = nearest(materialize(vectors.join(keys, "word", "left_semi").withColumnRenamed("word", "query"),
                                spark, "query-vectors"),
                    vectors.withColumnRenamed("word", "target"), n, cell_rows=1 << 62)
    return found.select(F.col("query").alias("key"), "rank", F.col("target").alias("word"), "similarity")


def word2vec_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of each document (unknown tokens count in the divisor)."""
    model, _, _ = word2vec_model(spark, data_dir)
    docs = corpus_segment(spark, data_dir).select("doc_id", "tokens")
    return model.transform(docs).select("doc_id", vector_to_array("doc_vector").alias("doc_vector"))


def channel_accuracy(model: Word2VecModel, docs: DataFrame) -> float:
    """Share of held-out documents whose vector is most similar to the mean vector of their own channel.

    ``docs`` has ``channel, tokens, split``. The channels' mean vectors are few, so every task holds them all.
    """
    vectors = model.transform(docs).select("channel", "split", "doc_vector")
    means = vectors.where("split = 'train'").groupBy("channel").agg(Summarizer.mean(F.col("doc_vector")).alias("mean"))
    written = materialize(means.select("channel", unit(vector_to_array("mean")).alias("centre")), docs.sparkSession,
                          "channel-centres")
    centres = [r for r in checked_collect(written, what="channel centres") if r["centre"] is not None]
    similar = F.array(*[F.struct(F.lit(r["channel"]).alias("channel"), F.aggregate(F.zip_with(
        "vector", F.array(*map(F.lit, r["centre"])), lambda x, y: x * y), F.lit(0.0), lambda a, x: a + x).alias("cosine"))
        for r in centres])
    own = F.filter("similar", lambda s: s["channel"] == F.col("channel"))[0]["cosine"]
    right = F.coalesce(own >= F.array_max(F.transform("similar", lambda s: s["cosine"])), F.lit(False))
    held_out = vectors.where("split = 'test'").select("channel", unit(vector_to_array("doc_vector")).alias("vector"))
    if not centres:
        return 0.0
    return held_out.withColumn("similar", F.when(F.col("vector").isNotNull(), similar)) \
        .agg(F.coalesce(F.avg(right.cast("double")), F.lit(0.0))).first()[0]


def word2vec_tuning(spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (3, 50),
                    min_counts: tuple[int, ...] = (0, 5), seed: int = SPLIT_SEED) -> DataFrame:
    """Train the embedding model under several settings, and keep the one that best tells channels apart.

    Ties go to the smaller vectors, then to the larger minimum count. The chosen model is saved.
    """
    docs = segmented_corpus(spark, data_dir)[0].where(F.col("channel").isNotNull() & (F.size("tokens") > 0)).select(
        F.lower(strip_ws("channel")).alias("channel"), "tokens", split_column("doc_id", seed).alias("split"))
    results = []
    for size in sizes:
        for count in min_counts:
            model, path, _ = word2vec_model(spark, data_dir, EmbeddingSettings(vector_size=size, min_count=count))
            results.append((size, count, model.getVectors().count(), channel_accuracy(model, docs), path))
    best = min(results, key=lambda r: (-r[3], r[0], -r[1]))
    print(f"word2vec_tuning: chosen model saved to {best[4]}")
    return spark.createDataFrame([(*r[:4], r is best) for r in results],
                                 "vector_size int, min_count int, words bigint, accuracy double, chosen boolean")


def vector_classes(docs: DataFrame, spark: SparkSession, n: int) -> DataFrame:
    """``vector, first_id, ids``: each distinct vector of ``doc_id, vector`` with its n smallest ids, written."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("doc_id"))
    return materialize(docs.withColumn("place", place).where(F.col("place") <= n).groupBy("vector").agg(
        F.min("doc_id").alias("first_id"), F.array_sort(F.collect_list("doc_id")).alias("ids")), spark, "vector-classes")


def unit_doc_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, vector`` of length one; documents whose vector is all zeros are left out."""
    vectors = F.array_compact(F.array(unit(F.col("doc_vector"))))
    # Not a filter on the vector, for which Spark would compute it twice.
    return word2vec_doc_vectors(spark, data_dir).select("doc_id", F.explode(vectors).alias("vector"))


def related_documents(spark: SparkSession, data_dir: str, n: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The n other documents whose mean word vectors are most similar to each document's.

    Documents with equal vectors are searched for once. Each such class offers its n + 1 smallest ids, which
    is all that any document can need from it, and the class's answer is then joined to its members.
    """
    docs = materialize(unit_doc_vectors(spark, data_dir), spark, "doc-vectors")
    classes = vector_classes(docs, spark, n + 1)
    found = nearest(classes.select(F.col("first_id").alias("query"), "vector"),
                    classes.select(F.col("first_id").alias("target"), "vector"), n, cell_rows=cell_rows)
    offered = found.join(classes.select(F.col("first_id").alias("target"), "ids"), "target") \
        .select("query", "similarity", "ids") \
        .unionByName(classes.select(F.col("first_id").alias("query"), F.lit(1.0).alias("similarity"), "ids"))
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("similarity")).alias("distance"), "id")))
    answers = offered.select("query", "similarity", F.explode("ids").alias("id")).groupBy("query") \
        .agg(F.slice(ranked, 1, n + 1).alias("near"))
    members = docs.join(classes.select("vector", F.col("first_id").alias("query")), "vector").select("doc_id", "query")
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("doc_id")), 1, n)
    return members.join(answers, "query").select("doc_id", F.posexplode(others).alias("pos", "other")).select(
        "doc_id", (F.col("pos") + 1).alias("rank"), F.col("other.id").alias("related_id"),
        (-F.col("other.distance")).alias("similarity"))


def news_search(spark: SparkSession, data_dir: str, n: int = 10, cell_rows: int = CELL_ROWS) -> DataFrame:
    """The n documents closest in meaning to every distinct lookup key, by the cosine of their mean word vectors.

    Keys are width-folded and trimmed, then segmented as in text_segment; a key without a word of the embedding
    vocabulary has no direction and gives no rows. Documents with equal vectors are searched for once, and each such
    class offers its n smallest ids. Ties go to the smaller doc_id.
    """
    model, _, _ = word2vec_model(spark, data_dir)
    keys = read_table(spark, data_dir, "lookup_keys").where("key IS NOT NULL") \
        .select(strip_ws(to_halfwidth("key")).alias("query")).distinct()
    tokens = Segmenter(spark, read_table(spark, data_dir, "lexicon"), None).tokens("query")
    # Words outside the vocabulary only shorten the model's mean vector, so its direction is that of the known words.
    asked = model.transform(keys.select("query", tokens.alias("tokens"))) \
        .select("query", unit(vector_to_array("doc_vector")).alias("vector")).where("vector IS NOT NULL")
    classes = vector_classes(unit_doc_vectors(spark, data_dir), spark, n)
    found = nearest(materialize(asked, spark, "key-vectors"), classes.select(F.col("first_id").alias("target"), "vector"),
                    n, cell_rows=cell_rows)
    offered = found.join(classes.select(F.col("first_id").alias("target"), "ids"), "target") \
        .select(F.col("query").alias("key"), F.explode("ids").alias("doc_id"), "similarity")
    best = Window.partitionBy("key").orderBy(F.col("similarity").desc(), "doc_id")
    return offered.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n) \
        .select("key", "rank", "doc_id", "similarity")


def doc_vector_clusters(spark: SparkSession, data_dir: str, k: int = 12) -> DataFrame:
    """Twelve k-means clusters of the documents' mean word vectors.

    Documents without tokens are left out; ids are numbered by falling
    cluster size (ties by the smaller old id).
    """
    model, _, _ = word2vec_model(spark, data_dir)
    docs = corpus_segment(spark, data_dir).where(F.size("tokens") > 0).select("doc_id", "tokens")
    vecs = model.transform(docs).select("doc_id", F.col("doc_vector").alias("features"))
    with persisted(vecs) as train:
        km = KMeans(k=k, maxIter=20, seed=W2V_SEED, distanceMeasure="euclidean").fit(train)
        scored = km.transform(train).select("doc_id", F.col("prediction").alias("old"))
        sizes = scored.groupBy("old").agg(F.count(F.lit(1)).alias("n")).collect()
    order = sorted(((-r["n"], r["old"]) for r in sizes))
    remap = F.create_map(*[x for new, (_, old) in enumerate(order)
                           for x in (F.lit(old), F.lit(new))])
    return scored.select("doc_id", remap[F.col("old")].cast("int").alias("cluster"))


def vocabulary_model(spark: SparkSession, data_dir: str, input_col: str = "tokens",
                     output_col: str = "counts") -> CountVectorizerModel:
    """Count vectorizer over the embedding vocabulary (words seen five times or more).

    The models that use it hold the vocabulary on Spark's driver anyway, so it passes through here whole.
    """
    vocab = word2vec_vocabulary(spark, data_dir).orderBy(F.col("count").desc(), "word")
    words = [r["word"] for r in vocab.select("word").toLocalIterator()]
    return CountVectorizerModel.from_vocabulary(words, inputCol=input_col, outputCol=output_col)


def word_counts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, CountVectorizerModel]:
    """``doc_id, features`` of the documents with a vocabulary word, and the model that counted them."""
    cv = vocabulary_model(spark, data_dir, output_col="features")
    docs = cv.transform(corpus_segment(spark, data_dir).select("doc_id", "tokens"))
    return docs.where(F.size(F.unwrap_udt("features")["values"]) > 0).select("doc_id", "features"), cv


def corpus_topic_count(spark: SparkSession, data_dir: str, choices: tuple[int, ...] = (5, 10, 20, 40),
                       seed: int = SPLIT_SEED) -> DataFrame:
    """How well models of several topic counts foretell held-out documents, and which does best.

    A seeded hash of doc_id puts about 70% of the documents into training, the same for every model. The
    lowest log-perplexity of the rest wins, with ties to fewer topics.
    """
    docs, _ = word_counts(spark, data_dir)
    counted = F.aggregate(F.unwrap_udt("features")["values"], F.lit(0.0), lambda a, x: a + x)
    with persisted(docs.withColumn("split", split_column("doc_id", seed))) as rows:
        train, held_out = rows.where("split = 'train'"), rows.where("split = 'test'")
        tokens = int(held_out.agg(F.coalesce(F.sum(counted), F.lit(0.0))).first()[0])
        scores = [(k, -likelihood_bound(fit_lda(train, k), held_out)[0] / tokens if tokens else None)
                  for k in sorted(choices)]
    best = min(scores, key=lambda s: (s[1] is None, s[1] or 0.0))[0]
    return spark.createDataFrame([(k, tokens, p, k == best) for k, p in scores],
                                 "topics int, held_out_tokens bigint, log_perplexity double, chosen boolean")


def corpus_lda_topics(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Ten topics over the corpus word counts, with each topic's ten heaviest words."""
    docs, cv = word_counts(spark, data_dir)
    with persisted(docs) as train:
        model = fit_lda(train)
    topics = model.describeTopics(top)
    vocab = cv.vocabulary
    vocab_df = spark.createDataFrame([(i, w) for i, w in enumerate(vocab)], "term int, word string")
    exploded = topics.select(
        F.col("topic").cast("int").alias("topic"),
        F.posexplode(F.arrays_zip("termIndices", "termWeights")).alias("pos", "tw"))
    return exploded.select(
        "topic", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("tw.termIndices").cast("int").alias("term"),
        F.col("tw.termWeights").cast("double").alias("weight")) \
        .join(vocab_df, "term").select("topic", "rank", "word", "weight")


def channel_classifier(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Softmax channel classifier over word counts, with predictions for held-out documents.

    A seeded hash of doc_id puts about 70% of the documents into training; those have no prediction.
    """
    cv = vocabulary_model(spark, data_dir, output_col="features")
    docs = segmented_corpus(spark, data_dir)[0].where(F.col("channel").isNotNull()).select(
        "doc_id", F.lower(strip_ws(F.col("channel"))).alias("channel"), "tokens",
        split_column("doc_id", seed).alias("split"))
    data = cv.transform(docs)
    train, test = data.where("split = 'train'"), data.where("split = 'test'")
    indexer = StringIndexer(inputCol="channel", outputCol="label").fit(train)
    lr = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8, family="multinomial")
    with persisted(indexer.transform(train)) as t:
        model = lr.fit(t)
    decoder = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    scored = decoder.transform(model.transform(test))
    columns = ("doc_id", "channel", "split", "predicted")
    return scored.select(*columns).unionByName(
        train.withColumn("predicted", F.lit(None).cast("string")).select(*columns))
