import random

from candela.llm.licenses import NOTICES, known_licenses, license_matches, licenses_held, notices
from tests.llm.samples import SCHEMA, invented_documents, invented_words


def test_every_notice_is_found_wherever_it_stands(spark):
    rng, rows, expected = random.Random(9), invented_documents(n=20), set()
    for k in range(120):
        name = rng.choice(list(NOTICES))
        text = NOTICES[name].upper() if k % 2 else NOTICES[name].replace(" ", "\n * ")
        before, after = (" ".join(invented_words(rng, rng.randrange(200))) for _ in range(2))
        rows.append((10_000 + k, f"{before} {text}. {after}", None, None, None))
        expected.add((10_000 + k, name))
    found = license_matches(spark.createDataFrame(rows, SCHEMA), notices(spark)).collect()
    assert expected == {(r.doc_id, r.template_id) for r in found if r.containment == 1}


def test_partial_copies_need_four_fifths(spark):
    words = NOTICES["BSD"].split()
    rows = [(k, " ".join(["x"] * 30 + words[k:] + ["y"] * 30), None, None, None) for k in range(len(words))]
    found = license_matches(spark.createDataFrame(rows, SCHEMA), notices(spark)).collect()
    shingles = len(words) - 4
    assert {r.doc_id for r in found} == {k for k in range(len(words)) if 100 * (shingles - k) >= 80 * shingles}


def test_equals_comparing_every_window(spark):
    """Templates that repeat themselves fill more words than they have distinct shingles."""
    rng = random.Random(3)
    phrase, rest = invented_words(rng, 12), invented_words(rng, 40)
    templates = {"repeats": phrase * 3 + rest[:20] + phrase * 2, "plain": rest, "short": rest[5:10]}
    rows = []
    for k in range(60):
        words = list(templates[("repeats", "plain")[k % 2]])
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = "edited"
        rows.append((k, " ".join(invented_words(rng, rng.randrange(150)) + words + invented_words(rng, 40)), None, None, None))
    runs = lambda words: [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    certain, possible = set(), set()
    for doc, text, *_ in rows:
        found = runs(text.split())
        for name, words in templates.items():
            wanted, size = set(runs(words)), len(words) - 4
            share = lambda length: max(len(wanted & set(found[k:k + length])) for k in range(len(found))) / len(wanted)
            certain |= {(doc, name)} if share(size) >= 0.8 else set()
            possible |= {(doc, name)} if share(4 * size) >= 0.8 else set()
    known = spark.createDataFrame([(name, " ".join(words)) for name, words in templates.items()], "template_id string, text string")
    got = {(r.doc_id, r.template_id) for r in license_matches(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert certain <= got <= possible and len(certain) > 40


def test_usual_wordings_and_full_texts(spark):
    # Notices made up for the test.
    wordings = {
        "MIT": "My tool is licensed under the MIT License, see the file.",
        "CC-BY-SA-4.0": "All pictures: licensed under CC BY-SA 4.0 unless noted",
        "LGPL-2.1": "You may copy it; it is distributed under the terms of the GNU Lesser General Public License, version 2.1 or later",
        "MPL-2.0": "This Source Code Form is made available under the Mozilla Public License, v. 2.0.",
        "CC0-1.0": "The data are released under CC0 1.0 Universal by us",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "
               "\"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
               "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
               "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, "
               "WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE",
        "Unlicense": "This is free and unencumbered software released into the public domain. " * 2,
    }
    rows = [(k, text, None, None, None) for k, text in enumerate(wordings.values())]
    found = {(r.doc_id, r.template_id) for r in licenses_held(spark.createDataFrame(rows, SCHEMA), known_licenses(spark)).collect()}
    assert set(enumerate(wordings)) <= found


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert license_matches(none, notices(spark)).collect() == []
    short = spark.createDataFrame([("a", "too short"), ("b", None)], "template_id string, text string")
    assert license_matches(spark.createDataFrame(invented_documents(n=5), SCHEMA), short).collect() == []
