"""DataFrame -> DataFrame building blocks of the crawl, extract and recommend jobs."""
