"""Landing-folder corpus: which files count, their decoded text, words, stems and documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentiforge.functions.stemmer import stem_terms
from sentiforge.functions.text import extract_words
from sentiforge.operators.features import term_statistics
from sentiforge.operators.versions import latest_versions


def relative_path(path: Column, root: str) -> Column:
    """``path`` without the corpus root prefix (the path itself when outside the root)."""
    root = root.rstrip("/") + "/"
    return F.regexp_replace(path, "^\\Q" + root + "\\E", "")


def current_files(listing: DataFrame, *columns: str) -> DataFrame:
    """Latest version of every path of a folder listing (copies collapse), with ``columns`` or else all."""
    return latest_versions(listing, "path", "modified_at", columns)


def file_reasons(files: DataFrame, root: str) -> DataFrame:
    """Add ``rel``, ``folder``, ``name`` and ``reason`` (NULL when the corpus scan uses the file).

    Reasons, first that applies: 'not_in_class_folder' (the relative path has
    no '/' or more than one), 'hidden' (name starts with '_' or '.'),
    'empty' (zero bytes).
    """
    rel = relative_path(F.col("path"), root)
    depth = F.size(F.split(rel, "/")) - 1
    name = F.element_at(F.split(rel, "/"), -1)
    folder = F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1)).otherwise(F.lit(""))
    reason = (F.when(depth != 1, "not_in_class_folder")
              .when(name.startswith("_") | name.startswith("."), "hidden")
              .when(F.col("length") == 0, "empty"))
    return files.select("*", rel.alias("rel"), folder.alias("folder"), name.alias("name"), reason.alias("reason"))


def folder_label(folder: Column, prefix: str = "p") -> Column:
    """'pos' when the class folder starts with lower-case ``prefix``, else 'neg' (case matters)."""
    return F.when(folder.startswith(prefix), "pos").otherwise("neg")


def decode_utf8(content: Column) -> Column:
    """Whole-file UTF-8 decoding: each maximal ill-formed subsequence becomes one U+FFFD.

    A leading byte-order mark stays as U+FEFF; line ends and tabs are kept.
    """
    return F.make_valid_utf8(content.cast("string"))


def counted_files(listing: DataFrame, root: str) -> DataFrame:
    """(path, modified_at, folder, category, text) of every current file the corpus scan uses."""
    checked = file_reasons(current_files(listing), root)
    return (checked.filter(F.col("reason").isNull())
            .select("path", "modified_at", "folder", folder_label(F.col("folder")).alias("category"),
                    decode_utf8(F.col("content")).alias("text")))


def word_positions(files: DataFrame) -> DataFrame:
    """(file_no, term, positions): every distinct word of a file, case kept, with its 0-based positions.

    The whole texts are dealt out by file number first, so that grouping the words of a file, and later putting them
    together again, needs no further shuffle unless the stem table is too large to send to every task.
    """
    words = (files.select("file_no", "text").repartition("file_no")
             .select("file_no", F.posexplode(extract_words(F.col("text"))).alias("pos", "term")))
    return words.groupBy("file_no", "term").agg(F.collect_list("pos").alias("positions"))


def word_table(files: DataFrame) -> DataFrame:
    """(term, occurrences, n_files) per distinct lower-cased word, one shuffle by word."""
    lw = files.select(F.transform(extract_words(F.col("text")), lambda t: F.lower(t)).alias("lw"))
    return (term_statistics(lw, "lw")
            .select("term", F.col("term_count").alias("occurrences"), F.col("doc_freq").alias("n_files")))


def stem_table(words: DataFrame) -> DataFrame:
    """(term, stem) for the distinct lower-cased words (the stemmer runs once per word)."""
    return stem_terms(words.select("term"), "term")


def stem_files(files: DataFrame, stems: DataFrame) -> DataFrame:
    """(path, category, words) of every file; ``words`` holds pos, term and stem of each word in reading order.

    A word's stem is that of its lower-cased form. ``words`` is NULL for a file without words.
    """
    side = stems.select(F.col("term").alias("_t"), "stem")
    found = (word_positions(files).join(side, F.lower(F.col("term")) == F.col("_t"))
             .groupBy("file_no").agg(F.collect_list(F.struct("term", "stem", "positions")).alias("_found")))
    words = F.flatten(F.transform("_found", lambda w: F.transform(w["positions"], lambda pos: F.struct(
        pos.alias("pos"), w["term"].alias("term"), w["stem"].alias("stem")))))
    return (files.select("file_no", "path", "category")
            .join(found.select("file_no", F.array_sort(words).alias("words")), "file_no", "left").drop("file_no"))


def stemmed_text(words: str = "words") -> Column:
    """The stems of a file joined by single spaces ('' without words)."""
    return F.coalesce(F.array_join(F.col(words)["stem"], " "), F.lit(""))


def folder_profile(listing: DataFrame, root: str) -> DataFrame:
    """Per top-level folder: files, files the scan uses, empty files, bytes and the label given."""
    checked = file_reasons(current_files(listing, "length"), root)
    return (checked.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_files"), F.count_if(F.col("reason").isNull()).alias("n_counted"),
                 F.count_if(F.col("length") == 0).alias("n_empty"),
                 F.sum("length").cast("bigint").alias("total_bytes"))
            .withColumn("category", F.when(F.col("folder") != "", folder_label(F.col("folder")))))
