"""Reusable table operators built from DataFrame primitives."""

from chartwise.operators.dominance import over_earlier_and_smaller
from chartwise.operators.materialize import materialize
from chartwise.operators.topk import top_k_per_group

__all__ = ["materialize", "over_earlier_and_smaller", "top_k_per_group"]
