import random

import numpy as np
import pyarrow as pa

from candela.llm import toxicity
from candela.llm.words import ALPHANUMERIC, slices, words
from tests.llm.samples import SCHEMA, invented_words


def test_gradients_match_small_changes():
    text = next(slices(pa.array([f"one two three four {'five ' * 70}", "six seven"])))
    model = {k: v.astype(np.float64) for k, v in toxicity.new_model().items()}
    first = words(text, ALPHANUMERIC).first
    doc, start = toxicity.windows(text, first)
    label = np.array([1.0, 0.0, 1.0])[:len(doc)]

    def loss():
        p = toxicity.score_windows(model, text)[3].astype(np.float64)
        return -(label * np.log(p) + (1 - label) * np.log(1 - p)).mean()

    found = toxicity.gradients(model, toxicity.word_inputs(text), start, first[doc + 1], label)
    for name, grad in found.items():
        place = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        held, sides = model[name][place], []
        for change in (1e-2, -1e-2):
            model[name][place] = held + change
            sides.append(loss())
        model[name][place] = held
        assert abs((sides[0] - sides[1]) / 2e-2 - grad[place]) < 0.03 * abs(grad[place]) + 1e-4, name


def test_held_out_accuracy(spark):
    """Insults made up for the test stand anywhere in the toxic texts, also late in long ones."""
    rng = random.Random(8)
    rows = []
    for k in range(900):
        parts = invented_words(rng, rng.choice([8, 40, 100, 300]), 3000)
        for _ in range((k % 3 == 0) * (1 + len(parts) // 40)):
            parts.insert(rng.randrange(len(parts)), rng.choice(["dolt", "nitwit", "oaf"]))
        rows.append((k, " ".join(parts), None, None, None))
    model = toxicity.train([r[1] for r in rows[:600]], [int(r[0] % 3 == 0) for r in rows[:600]])
    odd = [(9000, None, None, None, None), (9001, "", None, None, None), (9002, " .. ", None, None, None)]
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(rows[600:] + odd, SCHEMA), model).collect()}
    assert len(found) == 303 and found[9000] == found[9001] == found[9002] == 0
    assert sum((found[k] >= 0.5) == (k % 3 == 0) for k in range(600, 900)) >= 285


def test_no_labels(spark):
    model = toxicity.train([], [])
    assert toxicity.toxicity_scores(spark.createDataFrame([], SCHEMA), model).collect() == []
