"""Preparing documents for language-model training: text operators on Spark DataFrames.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder.  Operators that look at one text at a time are column functions, so
any other columns of the input stay as they are.
"""
