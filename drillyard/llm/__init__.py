"""Operators for preparing language-model training data: toxicity and quality
scores, near-duplicate and repeated-passage removal, benchmark decontamination,
secret scans, language-model scores, subword encoding and URL rules.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to a folder of tables.
"""
