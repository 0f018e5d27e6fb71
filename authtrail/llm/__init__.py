"""Spark jobs that prepare text collections for language-model training.

Each module holds one operation on a DataFrame of documents or web pages;
``authtrail.llm.jobs`` applies them to the tables of a data folder. Nothing
else in the library depends on this subpackage.
"""
