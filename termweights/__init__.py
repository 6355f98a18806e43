"""termweights: turn document collections into weighted term features on Spark.

The package reads PDF records, plain text tables or pre-tagged text, reduces them to
lower-case lemmas with optional first-sense synonyms from a lexicon, and produces per-document
term counts, TF and TF-IDF scores, sparse feature maps and the corpus vocabulary. Every step is a
plain function from DataFrames to DataFrames, so steps compose with ``DataFrame.transform``.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
