"""Transformations and jobs, organised by domain.

Each domain has modules of lazy DataFrame transformations and a ``jobs`` module of entry points,
which take ``(spark, data_dir, ...)``, read the input tables, write any persistent output and return
the result. A ``<job>.sql`` file alongside them is the plain SQL equivalent; tests compare the two.
"""
