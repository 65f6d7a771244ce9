"""DataFrame-to-DataFrame transformations.

The operators share these schemas:

* *pages*: ``page_id, title, text``
* *films*: ``page_id, title``, one array of names per crew role, and ``movie_cast``
* *records*: ``id, title, text``, a film packed for CSV
* *documents*: the film columns stored in the index
* *postings*: ``field, term, page_id, dl``
* *clauses*: ``field, kind, value, value_to, include_lo, include_hi, max_edits, boost`` and key columns
* *matches*: key columns, ``page_id, score``; *hits* are the top-scoring matches, with a ``rank``
"""
