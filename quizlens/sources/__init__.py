"""Readers for interaction logs, feature tables, score tables and raw feeds."""

from quizlens.sources.tables import (
    FEED_SCHEMA,
    FEATURE_SCHEMA,
    LOG_SCHEMA,
    read_feature_table,
    read_interactions,
    read_table,
)

__all__ = [
    "FEED_SCHEMA",
    "FEATURE_SCHEMA",
    "LOG_SCHEMA",
    "read_feature_table",
    "read_interactions",
    "read_table",
]
