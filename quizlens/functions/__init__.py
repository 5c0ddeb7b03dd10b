"""Column-level helpers shared by the operators (all JVM-side expressions)."""

from quizlens.functions.columns import (
    answer_rate,
    correct_flag,
    drop_hidden,
    epoch_seconds,
    order_struct,
    seconds_between,
    user_order,
)

__all__ = [
    "answer_rate",
    "correct_flag",
    "drop_hidden",
    "epoch_seconds",
    "order_struct",
    "seconds_between",
    "user_order",
]
