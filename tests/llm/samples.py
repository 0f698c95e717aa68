"""Small invented documents, odd ones included, that the tests build themselves."""

import random

SCHEMA = "doc_id long, text string, source string, n_words string, kept int"


def invented_words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def invented_documents(seed=1, n=60):
    """Random texts, exact and edited copies of them, and nulls, blanks, short and long ones."""
    rng = random.Random(seed)
    texts = []
    for k in range(n):
        if k % 4 == 3:
            words = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(invented_words(rng, rng.choice([3, 12, 40, 90, 160]))))
    texts += [None, None, "", " \n\t ", "one", "ONE", "one two", "two one", "Été été x", "a\n\nb\na\nb\r\n"]
    texts.append(" ".join(invented_words(rng, 30_000, 5_000)))
    rng.shuffle(texts)
    # The last two columns clash with names that the operators use.
    return [(3 * k + 1, t, rng.choice(["a", "b", None]), "x", 7) for k, t in enumerate(texts)]
