"""Prepare a text corpus for language model training: filter, deduplicate, sanitise and mix.

Operators take DataFrames and document their required columns, usually ``doc_id`` and ``text``.
Other columns are passed through or ignored regardless of name, and are overwritten only if they
collide with a documented output column. Most operators scan their input more than once, so it
should be materialised. Nothing else in the library imports this package.
"""
