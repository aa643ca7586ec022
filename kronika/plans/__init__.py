"""Whole jobs, each ``job(spark, tables_dir) -> DataFrame``, grouped by input:
``news`` (article lines), ``pages`` (stored web pages), ``text`` and
``files`` (text lines and merged files), ``tables`` (ratings, purchases,
weather, graph), ``feed`` and ``streams`` (the feed and text streams) and
``models`` (flights and houses)."""
