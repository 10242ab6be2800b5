"""Preparing text and embeddings for language-model training.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to
stored tables with production parameters.
"""
