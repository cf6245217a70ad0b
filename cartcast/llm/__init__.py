"""Preparation of text, conversations and embeddings for language-model training."""
