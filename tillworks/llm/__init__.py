"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenization, packing and search.

Each top-level module in this package is a Spark job. ``kernels`` contains the array routines that run on executors,
and ``common`` contains shared Spark transformations. Nothing else in the library depends on this package.
"""
