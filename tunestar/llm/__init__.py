"""Training-data operators: clean, de-duplicate, mix, pack and archive text corpora.

Each module holds one operator over DataFrames of documents or web pages;
``tunestar.llm.jobs`` applies them to a folder of tables.
"""
