"""Jobs that prepare text corpora: deduplication, filtering, mixing, sharding."""
