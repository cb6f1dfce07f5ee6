"""Licence notices in made-up lines against a plain scan for the fixed phrases."""

import re

from equilake.llm.licenses import LICENSES, PHRASES, license_notices, rules, spellings

TEXTS = [
    "Licensed under CC BY-NC 4.0. Then words.",
    "This is licensed under the GNU General Public License, version 3.",
    "Licensed under the Apache License, Version 2.0.\nReleased under the MIT License",
    "cc by nc cc by nc sa, CC-BY!NC", "Apache Licensé version 2; apache license version 20",
    "from MIT with love, the isc conference", "", None, "é" * 10, "under the mit license " * 3000, "3-clause BSD license; under the 3-clause BSD license",
]
WANTED = [{"cc-by-nc"}, {"gpl-3"}, {"apache-2", "mit"}, {"cc-by-nc", "cc-by-nc-sa"}, set(), set(), set(), set(), set(), {"mit"}, {"bsd-3"}]


def test_labels_and_places(spark):
    assert len(rules()) >= 200
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").selectExpr("*", "'x' as words", "1 as notices")
    got = {r.doc_id: r for r in license_notices(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert got[i].n_words == len(words)
        assert sorted(map(tuple, got[i].phrases)) == places
        assert {n.label for n in got[i].notices} == WANTED[i], (text, got[i].notices)


def test_every_rule_works_by_itself(spark):
    # Made-up notices that hold nothing but one rule's words.
    forms = ["Released under {}", "under the {} license", "SPDX-License-Identifier: {}", "this {} license"]
    names = [pick(spellings(names), key=lambda name: (len(name), name)) for names in LICENSES.values() for pick in (min, max)]
    texts = [form.format(name) for form in forms for name in names]
    found = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).filter("size(notices) = 0").collect()
    assert [texts[r.doc_id] for r in found] == []


def test_headings_name_their_licence(spark):
    wanted = {
        "MIT License": {"mit"}, "BSD 3-Clause License": {"bsd-3"}, "SIL Open Font License": {"ofl-1.1"}, "ISC License (ISC)": {"isc"}, "MPL 2.0": {"mpl-2"},
        "3-Clause BSD": {"bsd-3"}, "European Union Public License v1.2": {"eupl-1.2"}, "GPLv3": {"gpl-3"}, "Microsoft Public License": {"ms-pl"},
        "Python Software Foundation License": {"psf-2"}, "FreeBSD and PostgreSQL, mit Python": set(), "a new BSD": set(),
    }
    found = license_notices(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect()
    assert {list(wanted)[r.doc_id]: {n.label for n in r.notices} for r in found} == wanted
