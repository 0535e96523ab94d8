"""Operations on text corpora for training data: packing, sharding, binary token files,
licence scans, repetition rules, near-duplicates, source mixing, language identification,
line templates and document fingerprints.

Every operator takes and returns Spark DataFrames; ``jobs`` applies them to a folder of
tables.
"""
