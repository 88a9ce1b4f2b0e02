"""tablelearn: text mining, clustering, topic models and linear regression on Spark DataFrames.

Every job takes DataFrames (or a folder of Parquet tables) and returns DataFrames. Data work is
done with built-in Spark expressions; model fits that must run once per file or per request are
written as grouped DataFrame iterations, so thousands of small fits and one huge fit share the
same distributed plan.
"""

__version__ = "0.1.0"
