"""Operators that prepare text corpora for language-model training.

Each module holds one operator (a function over DataFrames) and one job that
applies it to a whole table: toxicity and quality scoring, language
identification, duplicate search over texts and vectors, benchmark
decontamination, tokenisation, URL filtering and licence scans.
"""
