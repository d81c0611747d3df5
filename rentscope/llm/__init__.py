"""Operations that turn a text corpus into training data for language models.

Each module holds one operator: a function from DataFrames to a DataFrame, and
a ``run_<job>(spark, data_dir)`` loader that applies it to a folder of tables.
"""
