import random
from pathlib import Path

from candela.llm.edits import edits_within


def letters_alone(rng, n):
    """``n`` invented words that stay apart when digits are read as 0."""
    return ["".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(n)]


def test_edits_within_a_limit():
    def distance(x, y):
        row = list(range(len(y) + 1))
        for i, c in enumerate(x, 1):
            above, row = row, [i]
            for j, d in enumerate(y, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
        return row[-1]

    rng = random.Random(13)
    pairs = [["".join(rng.choices("abc", k=rng.randint(0, 14))) for _ in "xy"] for _ in range(1500)]
    # Far enough apart for more than one band.
    text = "".join(rng.choices("abcdefgh", k=600))
    pairs += [[text, "".join(c for c in text if rng.random() > share)] for share in (0.05, 0.15, 0.3)]
    for x, y in pairs:
        true = distance(x, y)
        for limit in {0, 1, 3, 9, max(true - 1, 0), true, true + 1, 70}:
            assert edits_within(x, y, limit) == (true <= limit), (x, y, limit)
