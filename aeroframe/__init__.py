"""aeroframe: PySpark jobs for cleaning and analysing airline route networks.

Modules:

* ``aeroframe.sources``: schemas, normalisation, readers and writers of the
  aviation files, ingest jobs and SQL views.
* ``aeroframe.functions``: column expressions (cleaning rules, typing, text
  lines and fields, great-circle distance).
* ``aeroframe.operators``: table operators (top-k with ties, group numbering
  and sizes, record blocks, graph iteration).
* ``aeroframe.plans``: the reports, with reference SQL for those that have an
  exact answer.
* ``aeroframe.streaming``: streaming ingest, running counts and block
  extraction.
* ``aeroframe.jobs``: one ``(spark, base_dir)`` function per report.
* ``aeroframe.session``: recommended settings and the shared work folder.
"""
