"""Corpus profiles: sizes per class, term-by-class table, leakage, stop-word and floor choices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.functions.text import remove_words
from sentiforge.operators.features import df_threshold, doc_count, term_statistics


def corpus_profile(prepared: DataFrame) -> DataFrame:
    """Per class: documents, empty documents, token totals, largest and mean length, distinct texts."""
    n_tok = F.size("tokens")
    return (prepared.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.count_if(n_tok == 0).alias("n_empty"),
                 F.sum(n_tok).cast("bigint").alias("n_tokens"),
                 F.sum(F.size("filtered")).cast("bigint").alias("n_filtered"),
                 F.max(n_tok).cast("bigint").alias("max_tokens"),
                 F.count_distinct("text").alias("n_distinct_texts"))
            .select("category", "n_docs", "n_empty", "n_tokens", "n_filtered", "max_tokens",
                    (F.col("n_tokens") / F.col("n_docs")).alias("mean_tokens"), "n_distinct_texts"))


def term_doc_freq_by_class(prepared: DataFrame, classes: Sequence[str] = ("pos", "neg")) -> DataFrame:
    """(term, docs_<class>..., term_count): documents of each class containing each term."""
    docs = prepared.select("filtered", "category")
    occ = F.transform("filtered", lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"),
                                                     F.lit(None).cast("string").alias("cat")))
    dst = F.transform(F.array_distinct("filtered"), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"),
                                                                       F.col("category").alias("cat")))
    flat = docs.select(F.inline(F.concat(occ, dst)))
    aggs = [F.count_if(F.col("cat") == c).alias(f"docs_{c}") for c in classes]
    return (flat.groupBy("term").agg(*aggs, F.sum("occ").cast("bigint").alias("term_count"))
            .select("term", *[f"docs_{c}" for c in classes], "term_count"))


def split_leakage(prepared: DataFrame) -> DataFrame:
    """Texts found on both sides of the split: (comments, n_train, n_test, categories).

    A first aggregate over a 256-bit digest of each text (narrow rows) finds
    the digests present on both sides; only rows with such digests are then
    grouped by their exact text, so the full texts of the corpus are not
    shuffled. Adaptive execution broadcasts the candidate digests when few.
    """
    keyed = prepared.select("text", "split", "category", F.sha2("text", 256).alias("_d"))
    both = (keyed.groupBy("_d")
            .agg(F.count_if(F.col("split") == "train").alias("a"), F.count_if(F.col("split") == "test").alias("b"))
            .filter((F.col("a") > 0) & (F.col("b") > 0)).select("_d"))
    cand = keyed.join(both, "_d", "left_semi")
    out = (cand.groupBy("text")
           .agg(F.count_if(F.col("split") == "train").alias("n_train"),
                F.count_if(F.col("split") == "test").alias("n_test"),
                F.array_sort(F.collect_set("category")).alias("categories"))
           .filter((F.col("n_train") > 0) & (F.col("n_test") > 0)))
    return out.select(F.col("text").alias("comments"), "n_train", "n_test", "categories")


def stopword_coverage(prepared: DataFrame, lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """(list_name, n_words, n_removed, share_removed, n_docs_emptied) for each named word list.

    ``lists`` maps a list name to its lower-cased words; every list is applied
    in the same single pass over the tokens.
    """
    names = sorted(lists)
    aggs = [F.sum(F.size("tokens")).cast("bigint").alias("_total")]
    for i, name in enumerate(names):
        kept = F.size(remove_words(F.col("tokens"), lists[name]))
        aggs.append(F.sum(F.size("tokens") - kept).cast("bigint").alias(f"_r{i}"))
        aggs.append(F.count_if((F.size("tokens") > 0) & (kept == 0)).alias(f"_e{i}"))
    one = prepared.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("list_name"),
                              F.lit(len(set(lists[name]))).cast("bigint").alias("n_words"),
                              F.col(f"_r{i}").alias("n_removed"),
                              F.when(F.col("_total") > 0, F.col(f"_r{i}") / F.col("_total")).alias("share_removed"),
                              F.col(f"_e{i}").alias("n_docs_emptied"))
                     for i, name in enumerate(names)])
    return one.select(F.inline(rows))


def vocabulary_size_by_min_df(prepared: DataFrame, floors: Sequence[float]) -> DataFrame:
    """(min_df, n_terms, coverage) for each document-frequency floor, from one term-statistics pass."""
    stats = term_statistics(prepared, "filtered")
    n = doc_count(prepared)
    aggs = [F.sum("term_count").alias("_total")]
    for i, f in enumerate(floors):
        keep = F.col("doc_freq") >= df_threshold(f, n)
        aggs.append(F.count_if(keep).alias(f"_n{i}"))
        aggs.append(F.sum(F.when(keep, F.col("term_count")).otherwise(0)).alias(f"_c{i}"))
    one = stats.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(float(f)).alias("min_df"), F.col(f"_n{i}").cast("bigint").alias("n_terms"),
                              F.when(F.col("_total") > 0, F.col(f"_c{i}") / F.col("_total")).alias("coverage"))
                     for i, f in enumerate(floors)])
    return one.select(F.inline(rows))


def letter_profile(current: DataFrame, text: str = "comments", category: str = "category") -> DataFrame:
    """Per class group: how much of the reviews' letters are outside ASCII, which the tokenizer drops.

    Groups: 'pos' and 'neg' (exact), 'unlabelled' (NULL), 'other'. Output: (grp, n_reviews,
    n_letters, n_non_ascii_letters, non_ascii_share, n_mostly_non_ascii), where a letter is any
    Unicode letter, the share is over all letters of the group (NULL without letters), and a review
    is mostly non-ASCII when over half of its letters are. One aggregate, combined map-side.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    letters = F.length(F.regexp_replace(body, r"[^\p{L}]", ""))
    ascii_letters = F.length(F.regexp_replace(body, "[^A-Za-z]", ""))
    grp = (F.when(F.col(category).isin("pos", "neg"), F.col(category))
           .when(F.col(category).isNull(), "unlabelled").otherwise("other"))
    per = current.select(grp.alias("grp"), letters.alias("_l"), (letters - ascii_letters).alias("_n"))
    out = (per.groupBy("grp")
           .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("_l").cast("bigint").alias("n_letters"),
                F.sum("_n").cast("bigint").alias("n_non_ascii_letters"),
                F.count_if(F.col("_n") * 2 > F.col("_l")).alias("n_mostly_non_ascii")))
    share = F.when(F.col("n_letters") > 0, F.col("n_non_ascii_letters") / F.col("n_letters"))
    return out.select("grp", "n_reviews", "n_letters", "n_non_ascii_letters", share.alias("non_ascii_share"),
                      "n_mostly_non_ascii")
