"""Preparing text for training language models: each module is one operator on a table of documents."""
