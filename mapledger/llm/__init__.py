"""Jobs that prepare text corpora for training language models.

Each operator takes a DataFrame of documents with the columns ``doc_id`` and
``text`` (further columns of any name are allowed) and returns a DataFrame;
:mod:`mapledger.llm.jobs` applies them to a folder of tables.
"""
