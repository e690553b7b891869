"""Operations that prepare text corpora, vectors and chats for training language models.

Functions given to Spark tasks live in this package, so it must be installed on the executors.
"""
