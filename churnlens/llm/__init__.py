"""Preparing text and embeddings for language-model training: cleaning, de-duplication,
classification, decontamination, token counts and source mixing."""
