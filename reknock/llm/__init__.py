"""Text and embedding preprocessing for language model training.

The operators take and return DataFrames. ``reknock.llm.jobs`` runs each on a directory of tables.
Nothing else in the library depends on this package.
"""
