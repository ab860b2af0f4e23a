"""Composed flows over the operators, persisting their stages as tables."""

from ledgerline.plans.books import BookRun

__all__ = ["BookRun"]
