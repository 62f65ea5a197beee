"""Operators that turn raw web text into training data for language models.

    sources     mixing sources to target weights by dependent rounding
    editprint   Order MinHash fingerprints, sensitive to edit distance
    shards      weighted rendezvous hashing of records onto shards
    vectors     near-duplicate embeddings by int8 tile products with error bounds
    simhash     near-duplicate documents by SimHash and pigeonhole blocks
    warc        WARC archives: writing, and reading with salvage of damaged files
    toxicity    boosted trees over dense text features, with isotonic calibration
    lines       repeated lines, fuzzy ones included, kept once
    extraction  main text of web pages as a maximum-scoring subsequence
    packing     token sequences of power-of-two lengths

Each operator takes a DataFrame and column names; each `<name>_job(spark, data_dir)` applies it
to a whole stored table.
"""
