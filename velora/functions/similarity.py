"""Closest-name suggestions for absent columns (schema metadata, driver side)."""

from __future__ import annotations

from difflib import SequenceMatcher


def similarity(a: str, b: str) -> float:
    """Ratcliff-Obershelp similarity 2M/T of two names."""
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def closest_name(name: str, candidates: list[str], cutoff: float = 0.6) -> str | None:
    """The candidate most similar to ``name`` at or above ``cutoff``; earlier wins ties."""
    best, best_score = None, cutoff
    for cand in candidates:
        score = similarity(cand, name)
        if score > best_score or (best is None and score >= best_score):
            best, best_score = cand, score
    return best
