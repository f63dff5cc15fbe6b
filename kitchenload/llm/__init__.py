"""Operations on text corpora for language-model training data.

Every operator takes DataFrames and returns DataFrames.  Text work happens on
Arrow batches inside Spark tasks; everything that compares documents with each
other goes through Spark's shuffles, so no task or driver holds a whole corpus.
"""
