"""Operators that turn a web crawl into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Both are nullable and duplicate rows are allowed; each
operator documents how it handles these cases. Operators read only the columns they specify, so other columns can have
any name.
"""
