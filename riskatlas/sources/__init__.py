"""Readers and writers: input tables, the feature matrix, the risk profile, the model bundle."""
