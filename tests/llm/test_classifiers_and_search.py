"""Classifiers by held-out accuracy; leaks and notices against planted ones."""

from __future__ import annotations

import random

import pytest

from made_up import made_up_text
from mdrecon.llm import contamination, language, licenses, quality, toxicity


def accuracy(scores, labels, cut=0.5):
    return sum((s >= cut) == bool(y) for s, y in zip(scores, labels, strict=True)) / len(labels)


@pytest.fixture(scope="module")
def labelled():
    """Half of the texts are marred (made up): stuttering words, or an insult somewhere."""
    rng, rows = random.Random(4), []
    for k in range(400):
        words = made_up_text(rng, rng.randint(20, 200)).split()
        stutter = [w for w in words for _ in range(4)]
        insulted = [*words[:9], rng.choice(["nitwit,", "Blockhead", "nitwit"]), *words[9:]]
        rows.append((" ".join(words if k % 2 else stutter).encode(),
                     " ".join(insulted if k % 2 else words).encode(), k % 2))
    return rows


def test_quality_is_learned(labelled):
    train, test = labelled[:300], labelled[300:]
    model = quality.fit_quality([a for a, _, _ in train], [y for *_, y in train], prior=0.5)
    assert accuracy(model.scores([a for a, _, _ in test]), [y for *_, y in test]) > 0.95


def test_toxicity_is_learned(labelled):
    train, test = labelled[:300], labelled[300:]
    model = toxicity.fit_toxicity([b for _, b, _ in train], [y for *_, y in train],
                                  ["en"] * len(train), prior=0.5)
    assert accuracy(model.scores([b for _, b, _ in test]), [y for *_, y in test]) > 0.95


def test_learning_leaves_no_copies_of_its_state(spark, corpus, monkeypatch):
    """The texts, an insult in every other one, are made up."""
    sent, broadcast = [], spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda v: sent.append(broadcast(v)) or sent[-1])
    labels = spark.createDataFrame([(k, k % 2) for k in range(40)], "doc_id long, label int")
    toxicity.learn_toxicity(corpus([f"so {('fine', 'nitwit')[k % 2]} it is" for k in range(40)]), labels)
    assert sent
    for state in sent:
        with pytest.raises(Exception, match="destroyed"):
            state.unpersist()


@pytest.mark.parametrize("module, learn, score", [
    (quality, "learn_quality", "score_quality"), (toxicity, "learn_toxicity", "score_toxicity")])
def test_odd_texts_get_a_score(spark, corpus, odd_texts, module, learn, score):
    labels = spark.createDataFrame([(5, 1), (7, 0), (8, None)], "doc_id long, label int")
    for known in (labels, labels.limit(0), labels.where("label = 1")):
        model = getattr(module, learn)(corpus(odd_texts), known)
        rows = getattr(module, score)(corpus(odd_texts), model).collect()
        assert len(rows) == len(odd_texts) and all(0 <= r.score <= 1 for r in rows)


def test_languages(corpus, odd_texts):
    letters = {"aa": "abcdefgh", "bb": "ijklmnop", "cc": "ädöfügh"}
    rng = random.Random(6)
    words = {k: made_up_text(rng, 200, v).split() for k, v in letters.items()}
    texts = {k: [" ".join(rng.choices(v, k=60)) for _ in range(30)] for k, v in words.items()}
    dictionaries = {k: language.build_dictionary(v[:20]) for k, v in texts.items()}
    for name, own in texts.items():
        for text in own[20:]:
            assert language.identify(text, list(letters), tuple(dictionaries.values()))[0] == name
    rows = language.identify_languages(corpus(odd_texts), dictionaries).collect()
    assert {r.doc_id for r in rows if r.language.lang == "und"} == {0, 1, 2, 4}
    assert all(0 <= r.language.score <= 1 for r in rows)


def test_leaks_and_paraphrases(spark, corpus, odd_texts):
    rng = random.Random(9)
    items = [made_up_text(rng, rng.randint(12, 50)) for _ in range(60)]
    half = " ".join(w for k, w in enumerate(items[1].split()) if k % 3)
    texts = [*odd_texts, *(made_up_text(rng, 200) for _ in range(60)),
             *(f"{made_up_text(rng, rng.randint(0, 90))} {t.upper()}. {made_up_text(rng, 70)}"
               for t in items), f"{made_up_text(rng, 50)} {half} forty two"]
    answers = [(k, t, {1: "Forty-two", 2: "absent"}.get(k)) for k, t in enumerate(items)]
    benchmark = spark.createDataFrame([*answers, (98, None, None), (99, "", None)],
                                      "item_id long, text string, answer string")
    found = {(r.doc_id, r.item_id) for r in
             contamination.contaminated(corpus(texts), benchmark).collect()}
    first = len(odd_texts) + 60
    planted = {(first + k, k) for k in range(len(items))} | {(first + 60, 1)}
    assert len(found & planted) >= 0.97 * len(planted) and found <= planted
    assert (first + 60, 1) in found
    assert contamination.contaminated(corpus(texts), benchmark.limit(0)).count() == 0
    assert contamination.contaminated(corpus(texts).limit(0), benchmark).count() == 0


@pytest.mark.parametrize("pass_bytes, passes", [(contamination.PASS_BYTES, 1), (1, 5)])
def test_copies_of_many_items_are_found(spark, corpus, monkeypatch, pass_bytes, passes):
    monkeypatch.setattr(contamination, "PASS_BYTES", pass_bytes)
    rng = random.Random(10)
    items = [made_up_text(rng, rng.randint(12, 50)) for _ in range(1100)]
    texts = [f"{made_up_text(rng, rng.randint(0, 60))} {t} {made_up_text(rng, 40)}" for t in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    leaks = contamination.contaminated(corpus(texts), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(k, k) for k in range(len(items))}
    plan = leaks._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == passes


def test_widely_copied_items_are_found(spark, corpus):
    rng = random.Random(11)
    items = [made_up_text(rng, rng.randint(12, 50)) for _ in range(20)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for every, n in ((3, 300), (1, 30), (1, 1)):
        texts = [f"{made_up_text(rng, 40)} {'' if k % every else items[0]} {made_up_text(rng, 40)}"
                 for k in range(n)]
        found = contamination.contaminated(corpus(texts), benchmark).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(k, 0) for k in range(0, n, every)}


def test_common_subsequence():
    assert contamination.common_subsequence([b"a", b"b", b"c", b"a"], [b"b", b"x", b"a"]) == 2
    assert contamination.common_subsequence([b"a"], []) == 0


def test_license_notices(corpus, odd_texts):
    rng = random.Random(12)
    texts, expected = list(odd_texts), set()
    for name, notice in licenses.NOTICES:
        for shape in (notice, notice.upper() + ".", notice.replace(" ", "\n", 3)):
            expected.add((len(texts), name))
            texts.append(f"{made_up_text(rng, rng.randint(0, 60))} {shape} {made_up_text(rng, 40)}")
    texts.append("Released under the BSD License")
    found = {(r.doc_id, r.license) for r in licenses.license_notices(corpus(texts)).collect()}
    assert expected <= found
    assert not {d for d, _ in found} - {d for d, _ in expected}
    assert licenses.meeting_probability(1 / 8) > 0.99999
    assert licenses.license_notices(corpus(texts).limit(0)).count() == 0


def test_usual_wordings_and_versions_of_licenses(corpus):
    rng = random.Random(13)
    wordings = {
        "Licensed under the MIT License": "MIT",
        "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
        "The code is distributed under the GNU Affero General Public License v3.0": "AGPL-3.0",
        "available under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "The data are released under CC0 1.0": "CC0-1.0",
        "Licensed under CC BY-SA 3.0": "CC-BY-SA-3.0",
    }
    texts = [f"{made_up_text(rng, 20)} {w} {made_up_text(rng, 20)}" for w in wordings]
    found = sorted((r.doc_id, r.license) for r in licenses.license_notices(corpus(texts)).collect())
    assert found == list(enumerate(wordings.values()))


def test_license_tags(corpus):
    lines = {  # made up for the test
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "# spdx-license-identifier: apache-2.0\nimport os": {"Apache-2.0"},
        "/* SPDX-License-Identifier: GPL-3.0-or-later */": {"GPL-3.0"},
        "SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR MIT) AND BSD-3-Clause":
            {"GPL-2.0", "MIT", "BSD-3-Clause"},
        "SPDX-License-Identifier: LGPL-2.1+. Or so it says": {"LGPL-2.1"},
        "SPDX-License-Identifier: MIT\nor else": {"MIT"},
        "SPDX-License-Identifier: LicenseRef-own or\nSPDX-License-Identifier: MIT": {"LicenseRef-own", "MIT"},
        "SPDX-License-Identifier:": set(),
        "SPDX-License-Identifier: NONE": set(),
    }
    texts = [f"one two-three {line}" for line in lines]
    rows = licenses.license_notices(corpus(texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [
        (k, name) for k, names in enumerate(lines.values()) for name in sorted(names)]
    assert {(r.first_word, r.containment) for r in rows if r.doc_id < 6} == {(3, 1.0)}


def test_a_license_has_one_name_in_whole_texts_notices_and_tags(corpus):
    texts = ["Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software "
             "without restriction", "Released under the MIT License", "SPDX-License-Identifier: MIT",
             "The MIT License. SPDX-License-Identifier: MIT. Released under the MIT License."]
    rows = licenses.license_notices(corpus(texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(k, "MIT") for k in range(4)]


def test_dictionaries_of_many_languages_take_as_many_jobs_as_those_of_few(spark):
    context, jobs = spark.sparkContext, []
    for kinds in (4, 40):
        docs = spark.createDataFrame([(k, f"text {k}", f"l{k % kinds}") for k in range(400)],
                                     "doc_id long, text string, lang string")
        context.setJobGroup(f"languages-{kinds}", "")
        found = language.learn_dictionaries(docs, per_language=3)
        context.setJobGroup("other", "")
        assert len(found) == kinds and all(d.count(b"text") == 3 for d in found.values())
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"languages-{kinds}")))
    assert jobs[0] == jobs[1] > 0
