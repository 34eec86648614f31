"""Preparation of training text at corpus scale: language, quality, toxicity,
leaks, licences, duplicates, mixing and sharding of documents."""
