"""Text corpus preprocessing for language model training.

Spark handles partitioning and shuffling; each task processes Arrow batches of a few megabytes.
Nothing else in the library depends on this package.
"""
