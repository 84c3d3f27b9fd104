"""Operations for preparing language-model training data with Spark.

Each module holds one operator that takes DataFrames and parameters; ``queries`` applies
them to the standard tables. Python work runs inside Arrow batches on the executors over
the raw UTF-8 bytes of a text column (see ``textbytes``), so that a task holds a bounded
slice of texts and never a list of all their words.
"""
