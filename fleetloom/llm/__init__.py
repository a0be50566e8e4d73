"""Prepare text corpora for language-model training: filter, deduplicate, mix, tokenize and search.

Nothing else in the library depends on this package. Its operators take their input column names as parameters.
Operators that return their input rows overwrite columns that share an output's name and pass the rest through.
"""
