"""The copyright holders in these tests are fictional."""

import random
import re
import textwrap

from rosterspark.llm.license_rules import RULES, SENTENCES
from rosterspark.llm.licenses import (
    MAX_GAP,
    WORD_RULES,
    normalise_wording,
    scan_licenses,
)
from tests.llm.support import generate_text, table

# Opening excerpts of public licences and notices as found in files, mapped to their licence IDs.
REAL_TEXTS = {
    """MIT License

    Copyright (c) 2021 Acme Looms

    Permission is hereby granted, free of charge, to any person obtaining a copy
    of this software and associated documentation files (the "Software"), to deal
    in the Software without restriction, including without limitation the rights
    to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is
    furnished to do so, subject to the following conditions:

    The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software.""": "MIT",
    """Apache License
    Version 2.0, January 2004
    http://www.apache.org/licenses/

    TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

    1. Definitions.

    "License" shall mean the terms and conditions for use, reproduction,
    and distribution as defined by Sections 1 through 9 of this document.""": "Apache-2.0",
    """# Licensed to the Apache Software Foundation (ASF) under one or more
    # contributor license agreements.  See the NOTICE file distributed with
    # this work for additional information regarding copyright ownership.
    # The ASF licenses this file to You under the Apache License, Version 2.0
    # (the "License"); you may not use this file except in compliance with
    # the License.""": "Apache-2.0",
    """GNU GENERAL PUBLIC LICENSE
    Version 2, June 1991

    Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
    51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA
    Everyone is permitted to copy and distribute verbatim copies
    of this license document, but changing it is not allowed.""": "GPL-2.0",
    """GNU LESSER GENERAL PUBLIC LICENSE
    Version 3, 29 June 2007

    Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
    Everyone is permitted to copy and distribute verbatim copies
    of this license document, but changing it is not allowed.

    This version of the GNU Lesser General Public License incorporates
    the terms and conditions of version 3 of the GNU General Public
    License, supplemented by the additional permissions listed below.""": "LGPL-3.0",
    """CC0 1.0 Universal

    Statement of Purpose

    The laws of most jurisdictions throughout the world automatically confer
    exclusive Copyright and Related Rights (defined below) upon the creator""": "CC0-1.0",
    """The contents of this file are subject to the Mozilla Public License
    Version 1.1 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.mozilla.org/MPL/

    The Initial Developer of the Original Code is Acme Looms. Portions created by
    Acme Looms and by the weavers who work there are Copyright (C) 1999. All Rights
    Reserved.""": "MPL-1.1",
    """Copyright (C) 2012 Acme Looms. All Rights Reserved.

    Permission is hereby granted, free of charge, to any person obtaining a
    copy of this software and associated documentation files (the
    "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish,
    distribute, distribute with modifications, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is fur-
    nished to do so, subject to the following conditions:

    The above copyright notice and this permission notice shall be included""": "MIT",
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this
    software and associated documentation files (the "Software"), to deal in the Software
    without restriction, including without limitation the rights to use, copy, modify,
    merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so.

    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND""": "MIT-0",
    """Permission to use, copy, modify, and/or distribute this
    software for any purpose with or without fee is hereby granted.

    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES""": "0BSD",
    """Permission to use, copy, modify, distribute, and sell this software and its
    documentation for any purpose is hereby granted without fee, provided that
    the above copyright notice appear in all copies and that both that
    copyright notice and this permission notice appear in supporting
    documentation.

    The above copyright notice and this permission notice shall be included""": "MIT-open-group",
    """The "Artistic License"

    Preamble

    The intent of this document is to state the conditions under which a
    Package may be copied, such that the Copyright Holder maintains some
    semblance of artistic control""": "Artistic-1.0",
    """Eclipse Public License - v 2.0

    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE
    PUBLIC LICENSE ("AGREEMENT").""": "EPL-2.0",
    """COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version 1.1

    1. Definitions.""": "CDDL-1.1",
    """By exercising the Licensed Rights (defined below), You accept and agree
    to be bound by the terms and conditions of this Creative Commons
    Attribution-NonCommercial-ShareAlike 4.0 International Public License
    ("Public License").""": "CC-BY-NC-SA-4.0",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
    "This project is licensed under the MIT License - see the LICENSE file for details.": "MIT",
    "Copyright 2020 Acme, all rights reserved.": "All-Rights-Reserved",
    "Copyright (c) 2020 Acme All Rights Reserved": "All-Rights-Reserved",
}


def format_as_comment(*sentence_ids: str) -> str:
    """Format known sentences as numbered, hard-wrapped paragraphs in a source comment."""
    paragraphs = (
        f"{n}. " + " ".join(SENTENCES[name][0].split())
        for n, name in enumerate(sentence_ids)
    )
    return "\n *\n".join(
        textwrap.indent(textwrap.fill(text, 60), " * ") for text in paragraphs
    )


def licenses(spark, texts: list) -> list[list[str]]:
    return [
        row.licenses
        for row in scan_licenses(
            table(spark, "documents", [(None, t) for t in texts])
        ).collect()
    ]


def test_every_rule_matches_its_own_sentences(spark):
    texts = [
        format_as_comment(*(step.strip(".?") for step in rule.sentences.split()))
        for rule in RULES
    ]
    assert licenses(spark, texts) == [[rule.license] for rule in RULES]


def test_each_normalised_wording_maps_to_one_sentence_id():
    wording_id_pairs = {
        (normalise_wording(wording), name)
        for name, variants in SENTENCES.items()
        for wording in variants
    }
    assert len(wording_id_pairs) == len(dict(wording_id_pairs))


def test_handles_notices_sentence_order_gaps_and_near_misses(spark):
    rng = random.Random(13)
    bsd = ["bsd_grant", "bsd_source", "bsd_binary"]
    filler = "\n".join(generate_text(rng, 8) + "." for _ in range(10_000))
    cases = {
        "Released under the MIT License.": ["MIT"],
        "junk%%% junk\nLicensed under the Apache License, Version 2.0.\nmore": [
            "Apache-2.0"
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"],
        "LICENCE: GPLv2": ["GPL-2.0"],
        f"{filler}\nLicensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0.": [
            "CC-BY-SA-4.0",
            "CC-BY-4.0",
        ],
        "Copyright 2020 Acme Looms. All rights reserved.": ["All-Rights-Reserved"],
        "Tous droits réservés.": ["All-Rights-Reserved"],
        f"{format_as_comment(*bsd)}\n3. Neither the name of {'Acme Looms, Inc. ' * 30}": [
            "BSD-3-Clause"
        ],
        format_as_comment(*reversed(bsd)): [],
        f"{format_as_comment('mit_grant')}\n{filler[:500]}\n{format_as_comment('mit_condition')}": [],
        "We argued about whether it should be released under the MIT License at all.": [],
        "This code is not licensed under the MIT License.": [],
        "": [],
        None: [],
    }
    assert licenses(spark, [*cases, *cases]) == [*cases.values()] * 2


def test_selects_most_restrictive_licence_and_preserves_other_columns(spark):
    docs = table(
        spark,
        "documents",
        [(1, "Released under MIT. Released under AGPL-3.0."), (2, None)],
    )
    docs = docs.withColumns({"license": docs.doc_id, "category": docs.doc_id})
    result = scan_licenses(docs).select("license", "category", "rank").collect()
    assert list(map(tuple, result)) == [
        ("AGPL-3.0", "copyleft", "extra"),
        (None, None, "extra"),
    ]


def wrap_text(text: str, width: int) -> str:
    return textwrap.fill(" ".join(text.split()), width, break_long_words=False)


def test_detects_real_licences_regardless_of_line_wrapping(spark):
    layouts = [
        str,
        *(lambda text, width=width: wrap_text(text, width) for width in (1, 12, 28)),
    ]
    cases = [(text, name) for text, name in REAL_TEXTS.items() for _ in layouts]
    texts = [
        "\n\n".join(map(layout, text.split("\n\n")))
        for text in REAL_TEXTS
        for layout in layouts
    ]
    assert licenses(spark, texts) == [[name] for _, name in cases]


def test_spdx_category_is_least_restrictive_for_or_and_most_restrictive_for_and(spark):
    cases = {
        "MIT OR Apache-2.0": ("permissive", ["Apache-2.0", "MIT"]),
        "(GPL-2.0-only OR BSD-3-Clause) */": (
            "permissive",
            ["GPL-2.0", "BSD-3-Clause"],
        ),
        "GPL-2.0+ WITH Classpath-exception-2.0": ("copyleft", ["GPL-2.0"]),
        "GPL-2.0 WITH Linux-syscall-note OR MIT": ("permissive", ["GPL-2.0", "MIT"]),
        "(MIT OR ISC) AND LGPL-2.1-or-later": ("copyleft", ["LGPL-2.1", "ISC", "MIT"]),
        "MIT OR GPL-3.0\nThe images are licensed under CC BY-NC 4.0": (
            "non_commercial",
            ["CC-BY-NC-4.0", "GPL-3.0", "MIT"],
        ),
        "LicenseRef-Acme": (None, []),
    }
    docs = table(
        spark,
        "documents",
        [(1, f"/* SPDX-License-Identifier: {text}") for text in cases],
    )
    actual = scan_licenses(docs).select("category", "licenses").collect()
    assert list(map(tuple, actual)) == list(cases.values())


def brute_force_licenses(text: str, sentence_lookup: dict[tuple, str]) -> set[str]:
    """Detect licences by trying every wording at each line start, then every rule at each match."""
    text = text.lower()
    for pattern, replacement in WORD_RULES:
        text = re.sub(pattern, replacement, text)
    words = text.split()
    offset = 0
    matches = []
    previous_end = 0
    for line in filter(str.strip, text.split("\n")):
        window = tuple(normalise_wording(" ".join(words[offset : offset + 90])).split())
        if n := max(
            (n for n in range(len(window) + 1) if window[:n] in sentence_lookup),
            default=0,
        ):
            name, within_gap = (
                sentence_lookup[window[:n]],
                offset - previous_end <= MAX_GAP,
            )
            if not (matches and within_gap and matches[-1][0] == name):
                matches.append((name, within_gap))
            previous_end = offset + n
        offset += len(line.split())

    def find_rule_end(rule, start: int) -> int | None:
        index = start
        for step in rule.sentences.split():
            name, within_gap = matches[index] if index < len(matches) else (None, False)
            if name == step.strip(".?") and (
                within_gap or index == start or step.startswith("...")
            ):
                index += 1
            elif not step.endswith("?"):
                return None
        return index

    detected, start = set(), 0
    while start < len(matches):
        rule = next((rule for rule in RULES if find_rule_end(rule, start)), None)
        detected |= {rule.license} if rule else set()
        start = find_rule_end(rule, start) if rule else start + 1
    return detected


def test_mixed_and_corrupted_texts_match_brute_force(spark):
    rng, texts = random.Random(26), []
    sentence_lookup = {
        tuple(normalise_wording(w).split()): n
        for n, variants in SENTENCES.items()
        for w in variants
    }
    for _ in range(200):
        paragraphs = "\n\n".join(rng.sample(list(REAL_TEXTS), 3)).split("\n\n")
        paragraphs[rng.randrange(len(paragraphs))] = generate_text(rng, 5)
        paragraphs.insert(
            rng.randrange(len(paragraphs)), generate_text(rng, rng.choice([3, 20, 60]))
        )
        texts.append(
            "\n\n".join(wrap_text(part, rng.choice([1, 30, 70])) for part in paragraphs)
        )
    assert list(map(set, licenses(spark, texts))) == [
        brute_force_licenses(text, sentence_lookup) for text in texts
    ]
