"""Texts that the tests of this folder share; all of them are made up for the tests."""

from __future__ import annotations

import os
import random
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, one-word, repeated, near-equal, very long and non-ASCII texts."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    plain = [" ".join(word() for _ in range(rng.randint(1, 120))) for _ in range(40)]
    near = plain[3].split(" ")
    near[len(near) // 2] = "changed"
    shared = " ".join(word() for _ in range(60))
    return [
        None, "", " \n\t", "one", "one", *plain, plain[3], " ".join(near), plain[5] + "\n" + shared, shared + " tail",
        "x " * 30000, "é" * 500, "Released under the MIT License.", "a\x00b\x1cc 한국어 🙂 end", None,
    ]
