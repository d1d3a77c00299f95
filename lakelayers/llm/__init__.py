"""Preparing text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
`queries` applies them with production settings to a folder of tables. Work that
has to be read more than once is stored as Parquet under the session's
`spark.checkpoint.dir`, so a lost executor costs a retry and nothing else.
"""
