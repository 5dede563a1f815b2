"""Made-up prose for the tests."""

from __future__ import annotations

import random


def words(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["the", "of", "and"]) if rng.random() < 0.3 else f"w{rng.randrange(3000)}" for _ in range(n))
