"""Vocabulary, term-count, hashed term-frequency and IDF features.

Counting works on the token arrays row by row, then aggregates by term with
map-side partial aggregation, so a word found in every document costs one
row per map task in the shuffle. Vectors come from MLlib's own stages and are
turned into long form (key, index, value) for reports.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, HashingTF, IDF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: MLlib's cap on the vocabulary size of ``CountVectorizer``.
MAX_VOCABULARY = 262144


def term_statistics(docs: DataFrame, tokens: str = "filtered", by: list[str] | None = None) -> DataFrame:
    """(term, *by, term_count, doc_freq) over the token arrays of ``docs``.

    One pass, one shuffle by term: each document contributes its tokens
    (term_count) and its distinct tokens (doc_freq) in a single exploded array.
    """
    by = by or []
    every = F.concat(tokens, F.array_distinct(tokens))  # places from n on hold the distinct tokens
    flat = docs.select(*by, F.size(tokens).alias("n"), F.posexplode(every).alias("place", "term"))
    return (flat.groupBy("term", *by)
            .agg(F.count_if(F.col("place") < F.col("n")).alias("term_count"),
                 F.count_if(F.col("place") >= F.col("n")).alias("doc_freq")))


def doc_count(docs: DataFrame) -> Column:
    """Number of documents as a scalar subquery (evaluated once, no join)."""
    return docs.select(F.count(F.lit(1))).scalar()


def df_threshold(min_df: float, n_docs: Column) -> Column:
    """MLlib's rule: below 1 ``min_df`` is a fraction of the documents, else a count."""
    return F.lit(min_df) * n_docs if min_df < 1 else F.lit(float(min_df))


def fit_vocabulary(docs: DataFrame, tokens: str = "filtered", min_df: float = 0.03,
                   max_size: int = MAX_VOCABULARY) -> DataFrame:
    """(term_index, term, term_count, doc_freq): terms in at least ``min_df`` documents.

    Indexed from 0 by term_count descending, then term ascending, so the
    numbering never depends on partitioning. At most ``max_size`` terms are
    kept (a top-k that merges per-partition heaps), which bounds the ranking
    window and everything later broadcast or collected from the vocabulary.
    """
    stats = term_statistics(docs, tokens)
    kept = stats.filter(F.col("doc_freq") >= df_threshold(min_df, doc_count(docs)))
    top = kept.orderBy(F.desc("term_count"), F.asc("term")).limit(max_size)
    w = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.select((F.row_number().over(w) - 1).cast("int").alias("term_index"),
                      "term", "term_count", "doc_freq")


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """The vocabulary's terms in index order (bounded by the vocabulary cap).

    Raises ``ValueError`` on an empty vocabulary: no model can be trained on it.
    """
    rows = vocabulary.select("term_index", "term").orderBy("term_index").collect()
    if not rows:
        raise ValueError("empty vocabulary: no term reaches the document-frequency floor")
    return [r.term for r in rows]


def count_vectorizer(terms: list[str], tokens: str = "filtered", output: str = "features") -> CountVectorizerModel:
    """MLlib's count vectorizer over a fixed, already ordered vocabulary."""
    return CountVectorizerModel.from_vocabulary(terms, inputCol=tokens, outputCol=output)


def vector_entries(df: DataFrame, vector: str, keys: list[str], index_name: str, value_name: str) -> DataFrame:
    """Long form of a sparse vector column: one row per stored entry (key..., index, value)."""
    u = F.unwrap_udt(F.col(vector))
    entries = F.zip_with(u["indices"], u["values"],
                         lambda i, v: F.struct(i.alias(index_name), v.alias(value_name)))
    return df.select(*keys, F.inline(entries))


def count_vectors(docs: DataFrame, terms: list[str], key: str = "review_id",
                  tokens: str = "filtered") -> DataFrame:
    """(key, term_index, count) for every vocabulary term present in a document."""
    vec = count_vectorizer(terms, tokens, "_cv").transform(docs.select(key, tokens))
    return vector_entries(vec, "_cv", [key], "term_index", "count")


def hashing_tf(num_features: int = 3000, tokens: str = "filtered", output: str = "raw_features") -> HashingTF:
    """MLlib's hashed term frequency: bucket = MurmurHash3 x86-32 (seed 42) mod n, non-negative."""
    return HashingTF(inputCol=tokens, outputCol=output, numFeatures=num_features)


def hashed_tf(docs: DataFrame, num_features: int = 3000, key: str = "review_id",
              tokens: str = "filtered") -> DataFrame:
    """(key, bucket, count): per document, tokens per hash bucket; colliding terms add up."""
    vec = hashing_tf(num_features, tokens, "_tf").transform(docs.select(key, tokens))
    return vector_entries(vec, "_tf", [key], "bucket", "count")


def term_buckets(terms: DataFrame, num_features: int = 3000, term: str = "term") -> DataFrame:
    """Add ``bucket``: the hash bucket MLlib's hashed features give a single term."""
    one = terms.withColumn("_one", F.array(F.col(term)))
    vec = hashing_tf(num_features, "_one", "_b").transform(one)
    return vec.withColumn("bucket", F.unwrap_udt(F.col("_b"))["indices"][0]).drop("_one", "_b")


def idf_from_doc_freq(doc_freq: Column, n_docs: Column, min_doc_freq: int = 2) -> Column:
    """MLlib's smoothed IDF: ln((n + 1) / (df + 1)), zero below ``min_doc_freq``."""
    return F.when(doc_freq >= min_doc_freq,
                  F.log((n_docs + F.lit(1.0)) / (doc_freq + F.lit(1.0)))).otherwise(F.lit(0.0))


def fit_idf(docs: DataFrame, num_features: int = 3000, min_doc_freq: int = 2,
            tokens: str = "filtered"):
    """Fit MLlib's IDF on hashed term frequencies; returns (HashingTF, IDFModel)."""
    tf = hashing_tf(num_features, tokens, "raw_features")
    model = IDF(inputCol="raw_features", outputCol="features", minDocFreq=min_doc_freq).fit(tf.transform(docs))
    return tf, model


def idf_values(spark, model, index_name: str) -> DataFrame:
    """(index, idf) of a fitted IDF model: one row per feature (model-sized)."""
    idf = model.idf.toArray().tolist()
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(idf)], f"{index_name} int, idf double")


def idf_table(spark, model, entries: DataFrame) -> DataFrame:
    """(bucket, doc_freq, idf) for every bucket of a fitted IDF model.

    ``entries`` are the (document, bucket, count) rows the model was fitted on.
    The IDF values come from the model; doc_freq is counted from the entries,
    because the model reports 0 for buckets below its minimum document frequency.
    """
    table = idf_values(spark, model, "bucket")
    doc_freq = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    return (table.join(doc_freq, "bucket", "left")
            .select("bucket", F.coalesce("doc_freq", F.lit(0)).cast("bigint").alias("doc_freq"), "idf"))


def tfidf_vectors(docs: DataFrame, tf: HashingTF, model, key: str = "review_id") -> DataFrame:
    """(key, bucket, value): hashed count times bucket IDF, explicit zeros kept, not normalized."""
    vec = model.transform(tf.transform(docs.select(key, tf.getInputCol())))
    return vector_entries(vec, model.getOutputCol(), [key], "bucket", "value")
