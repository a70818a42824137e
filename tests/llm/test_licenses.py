"""Licence texts planted in made-up prose are found where they stand."""

import random

from devpulse.llm.licenses import TEMPLATES, scan_licenses


def test_planted_licenses(spark):
    draw = random.Random(4)
    prose = lambda n: [f"w{draw.randrange(500)}" for _ in range(n)]
    rows, want = [], []
    for i in range(200):
        name, text = draw.choice(TEMPLATES[:10])
        words, before = text.split(), prose(draw.randint(0, 80))
        if len(words) > 30:
            words[draw.randrange(5, 25)] = "changed"
            words.insert(draw.randrange(5, 25), "inserted")
        if i % 3:
            rows.append((i, " ".join([*before, *words, *prose(draw.randint(0, 50))]), "x"))
            want.append((i, name, len(before)))
        else:
            rows.append((i, " ".join([*before, *words[:3]]), "x"))
    rows += [(500, None, "x"), (500, "", "x"), (501, "Released under the MIT License. " * 300, "x")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted((r.doc_id, r.license, r.first_word) for r in found if r.doc_id < 500) == sorted(want)
    assert all(0.8 <= r.coverage <= 1 for r in found)
    assert sorted((r.first_word, r.end_word) for r in found if r.doc_id == 501) == [(5 * k, 5 * k + 5) for k in range(300)]
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_relatives_and_versions_have_their_own_names(spark):
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
    texts = {
        "GPL-2.0": gnu.format("program", "General", "2"),
        "GPL-3.0": gnu.format("program", "General", "3"),
        "LGPL-2.1": gnu.format("library", "Lesser General", "2.1"),
        "LGPL-3.0": gnu.format("library", "Lesser General", "3"),
        "AGPL-3.0": gnu.format("program", "Affero General", "3"),
        "BSD-2-Clause": bsd,
        "BSD-3-Clause": bsd + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        "CC-BY-3.0": "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    assert [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(texts)


def test_every_template_has_its_own_name(spark):
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(TEMPLATES)], "doc_id long, text string")
    assert [r.license for r in scan_licenses(docs).orderBy("doc_id").collect()] == [name for name, _ in TEMPLATES]


def test_unknown_licences_and_tags(spark):
    texts = {
        "Released under the Apache License.": [], "Released under the GPL License.": [], "Licensed under the Acme License, Version 2.0.": [],
        "Distributed under the Acme Software License, Version 1.0.": [], "SPDX-License-Identifier: Acme-2.0": [],
        "// SPDX-License-Identifier: MIT": ["MIT"], "SPDX-License-Identifier: Apache-2.0 */ int x;": ["Apache-2.0"],
        "SPDX-License-Identifier: BSD-3-Clause": ["BSD-3-Clause"], "# SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.doc_id, r.license) for r in scan_licenses(docs).orderBy("doc_id").collect()]
    assert found == [(k, name) for k, names in enumerate(texts.values()) for name in names]
