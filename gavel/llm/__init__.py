"""Jobs that prepare a text corpus for language-model training.

Each module holds one operator on a table of documents; ``text`` and ``ranks``
hold what several of them share.
"""
