"""Operators for preparing large text corpora: sharding, mixing, de-duplication, filtering, scoring and token output."""
