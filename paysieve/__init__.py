"""Spark jobs that load, stream, store and analyse labelled card and bank payments."""
