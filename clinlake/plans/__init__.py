"""Jobs: the per-search ingest, Silver refresh, Gold build, the ordered run of
every landed run and the named reports over the lakehouse tables."""
