"""Preparing text for language-model training: duplicates, quality, private data, mixing and encoding.

Every operator takes and returns DataFrames and names its columns in
arguments. Beside each operator stands a job of ``(spark, tables)`` that
applies it with production settings to a whole table of a folder.
"""
