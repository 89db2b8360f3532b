"""DataFrame-to-DataFrame operators.

* ``events``: play filters, duplicate events, late rows
* ``dedup``: first or last row per key (map-side combined)
* ``numbering``: consecutive numbers without a single-task window
* ``matching``: the four rules that match plays to catalog songs
* ``close_names``: approximate matches for misspelled songs
* ``components``, ``same_songs``: connected groups, and catalog records of the same song
* ``recommendations``: new songs for each listener
* ``dimensions``, ``facts``: star tables of every variant
* ``staging``: typed staging copies of the inputs
* ``lookups``: question-keyed lookup tables and their lookups
* ``reports``: listening reports
* ``quality``: data-quality reports and the ingest audit
"""
