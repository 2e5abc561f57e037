"""sentiforge: two-class text classification of review collections on Spark.

The library turns review exports and landing folders of review files into
labelled corpora, tokenizes, stems and filters them, builds term-count or
hashed TF-IDF features, trains and tunes logistic models with MLlib, scores
and evaluates them, and reports the words that signal each class. Every step
is a function from DataFrames to DataFrames, planned by Catalyst.
"""

__version__ = "0.1.0"
