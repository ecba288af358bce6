from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def prose():
    """A maker of made-up sentences from a fixed vocabulary."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choice(["ba", "li", "to", "ren", "sé", "mu", "dor", "an"]) for _ in range(n)) for n in (1, 2, 3, 4) for _ in range(60)]

    def make(n: int, seed: int) -> str:
        r = random.Random(seed)
        return " ".join(r.choice(vocabulary) for _ in range(n))

    return make
