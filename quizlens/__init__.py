"""quizlens: Spark-native analytics for learner interaction logs.

A learner interaction log records who attempted which question, when, and
whether the answer was right.  The package turns such logs into profiles,
answer-rate summaries, quantile and histogram binning, cohort comparisons,
trend fits, learning curves, history features, prediction scores and their
evaluation, plus batch and streaming loading of raw attempt feeds.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans it and it runs at cluster scale.
"""

from quizlens.session import build_session, storage_root

__all__ = ["build_session", "storage_root"]
