"""The CSV hand-off between corpus preparation and training.

Fields are quoted where needed with doubled quotes, multi-line fields stay
one record, and no white space is trimmed on either side, so every text
(commas, quotes, CR LF, tabs, padding, non-ASCII) reads back exactly. Only an
empty text doesn't: it is written as a quoted empty field and reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""', "encoding": "UTF-8", "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8", "mode": "FAILFAST",
}


def write_corpus_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header row, replacing earlier output; no index column."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_corpus_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Read a corpus CSV with a header; columns are bound by header name, never by position.

    ``multiLine`` makes each file one split, the price of exact multi-line
    fields; write the corpus as many part files to keep reading parallel.
    Empty fields read as NULL.
    """
    return (spark.read.options(**READ_OPTIONS).option("inferSchema", str(infer_schema).lower())
            .option("emptyValue", "").csv(path))
