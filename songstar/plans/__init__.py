"""End-to-end jobs and ready-made queries.

Jobs (one module each) load a star or lookup tables from the inputs:

* ``relational``: insert-if-absent star, safe to rerun
* ``lookups``: quoted CSV extract and three question-keyed tables
* ``warehouse``: staging, then a star matched on title and artist
* ``lake``: partitioned Parquet star matched on artist name
* ``pipeline``: scheduled refresh with hashed ids and quality checks
* ``release``: the refreshed star, published as one
* ``erasure``: listeners who closed their account, deleted from log and star

``queries`` exposes every job and report as a function of
(spark, input folder) returning a DataFrame.
"""
