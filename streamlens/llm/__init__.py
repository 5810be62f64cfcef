"""Preparing text, vectors and web pages for training language models, at corpus scale."""
