"""Operators that turn a raw text corpus into training data for language models.

Document operators read the `doc_id` and `text` columns. Unless documented otherwise, they return every input row
with output columns added. Input columns with the same name are overwritten, and all others pass through unread.
A word is a sequence of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""
