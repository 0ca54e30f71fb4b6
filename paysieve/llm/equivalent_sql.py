"""Reference DuckDB SQL that the tests use to verify some of the query results."""

from pathlib import Path

EXACT_DUPLICATES = (
    Path(__file__).with_name("exact_duplicates.sql").read_text(encoding="utf-8")
)
JACCARD_CLASSES = (
    Path(__file__).with_name("jaccard_classes.sql").read_text(encoding="utf-8")
)
