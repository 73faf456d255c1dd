"""Texts made up for the tests."""

from __future__ import annotations

import random


def made_up_text(rng: random.Random, words: int, letters: str = "abdegiklmnorstu") -> str:
    """Words of random letters, made up for the tests."""
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))
