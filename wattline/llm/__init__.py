"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames, and
a job of ``(spark, data_dir)`` that applies it to the tables of a folder.
"""
