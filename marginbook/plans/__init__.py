"""Jobs that ingest the feeds and build, refresh and deliver the profit report."""
