"""Preparation of text corpora for training: filtering, near-duplicate and
repeat removal, decontamination, mixing, sharding, archives, and the
classifiers these steps rely on."""
