import random

import pytest



@pytest.fixture(scope="session")
def words() -> list[str]:
    """Made-up words."""
    rng = random.Random(3)
    return ["".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(1, 9))) for _ in range(3000)]


@pytest.fixture()
def prose(words):
    """A function (seed, n) that returns made-up text of n words."""
    def make(seed: int, n: int) -> str:
        rng = random.Random(seed)
        return " ".join(rng.choice(words) for _ in range(n))

    return make
