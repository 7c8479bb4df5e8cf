"""Web archives (WARC 1.1): writing pages, recompressing each record as its own gzip member, and reading by offset."""
