"""DataFrame-to-DataFrame operators: preparation, presets, reports, tiering, ingest, sketches."""
