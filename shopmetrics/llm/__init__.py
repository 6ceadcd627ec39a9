"""Preparation of text corpora for language-model training: filtering, de-duplication,
decontamination, redaction, tokenisation, chat formatting and sharding."""
