"""License phrases and quotes against a plain comparison of every block with every template."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from rollfeat.llm import licenses

SCHEMA = "doc_id long, text string"


def _words(text):
    return re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(text):
    words = _words(text)
    phrases = sorted((label, i) for label, phrase in licenses.PHRASES.items() for i in range(len(words))
                     if words[i:i + len(phrase.split())] == phrase.split())
    notices = {}
    for block in re.split(licenses.BLOCK_END, text or ""):
        held = _words(block)
        held = {f"{a} {b}" for a, b in zip(held, held[1:])}
        shared, best = defaultdict(int), defaultdict(float)
        for label, template in licenses.templates():
            if len(held & template) / len(template) >= licenses.CONTAINMENT:
                shared[label] += len(held & template)
                best[label] = max(best[label], len(held & template) / len(template))
        most = max((n for label, n in shared.items() if label in licenses.KIN), default=0)
        for label in best:
            if label not in licenses.KIN or shared[label] == most:
                notices[label] = max(notices.get(label, 0), best[label])
    return len(words), phrases, {label: round(share, 9) for label, share in notices.items()}


def _license_blocks():
    texts = [f.read_text() for f in sorted(licenses.resources.files(licenses).joinpath("license_texts").iterdir())]
    return [b for t in texts for b in re.split(licenses.BLOCK_END, t)] + list(licenses.NOTICES.values()) * 9


def test_equal_to_plain_comparison(spark):
    """Made-up texts with whole, wrapped, shortened and scattered quotes."""
    rng = random.Random(6)
    texts = ["", None, "mit", "MIT  License. mit-license! The MIT\nLicense", "General public licence; GENERAL PUBLIC LICENSE", "é" * 9]
    blocks = _license_blocks()
    for _ in range(250):
        words = rng.choice(blocks).split()
        drop = rng.choice([0, 0.05, 0.1, 0.15])
        words = [w for w in words if rng.random() >= drop]
        if rng.random() < 0.1:
            rng.shuffle(words)
        wrapped = "".join(w + rng.choice([" ", " ", " ", "\n"]) for w in words)
        around = " ".join(rng.choices(["the", "of", "software", "license", "mit", "apache", "ñu", "rights.", "x"], k=rng.choice([0, 3, 40])))
        texts.append(around + rng.choice(["\n\n", ".\n", " "]) + wrapped + rng.choice(["", "\n \n"]) + around)
    frame = spark.createDataFrame([*enumerate(texts), (0, "")], SCHEMA)
    rows = sorted(licenses.find_licenses(frame).collect(), key=lambda r: r.doc_id)[1:]
    got = [(r.n_words, sorted(tuple(p) for p in r.phrases), {m.label: round(m.containment, 9) for m in r.notices}) for r in rows]
    assert got == [_plain(t) for t in texts]
    assert sum(bool(n) for _, _, n in got) > 100


def test_notices_in_their_published_lines(spark):
    notices = {
        "Apache-2.0": """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.""",
        "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.""",
        "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
        "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
        "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
        "all-rights-reserved": "Copyright 2020 The Authors.\nAll rights reserved.\n",
        "cc-by": "This work is licensed under a\nCreative Commons Attribution 4.0 International License.",
        "cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "none": "The members reserved all their rights to the land.",
    }
    rows = licenses.find_licenses(spark.createDataFrame(list(notices.items()), "doc_id string, text string")).collect()
    assert {r.doc_id: [m.label for m in r.notices] for r in rows} == {k: [] if k == "none" else [k] for k in notices}


def test_long_text_with_a_late_quote(spark):
    text = "some words of no interest\n\n" * 100_000 + licenses.NOTICES["cc-by"]
    row = licenses.find_licenses(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert [tuple(m) for m in row.notices] == [("cc-by", 1.0)] and row.n_words == len(_words(text))


def test_labels_of_stored_documents(spark, mid_dir):
    rows = licenses.license_labels_job(spark, mid_dir).collect()
    assert {"mit", "apache", "gpl"} <= {x for r in rows for x in r.base_labels.split(",")}
    assert all(0 <= r.score <= 1 and (r.first_word is None) == (r.n_base == 0) for r in rows)


def test_empty_table(spark):
    assert licenses.find_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
