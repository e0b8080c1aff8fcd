"""Known sentences from public licence texts and notices, and rules that map them to licences."""

from typing import NamedTuple

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
)


class Rule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a licence.

    A ``?`` suffix makes a sentence optional. A ``...`` prefix allows a gap of any length before it.
    """

    license: str
    category: str
    sentences: str


# Aliases for each licence, as used in one-line notices such as "Released under the MIT License".
_LICENSE_ALIASES = {
    ("MIT", "permissive"): ("MIT", "Expat"),
    ("MIT-0", "permissive"): ("MIT-0", "MIT No Attribution"),
    ("ISC", "permissive"): ("ISC",),
    ("0BSD", "permissive"): ("0BSD", "BSD Zero Clause", "Zero-Clause BSD"),
    ("PostgreSQL", "permissive"): ("PostgreSQL",),
    ("WTFPL", "permissive"): ("WTFPL",),
    ("Zlib", "permissive"): ("zlib",),
    ("BSL-1.0", "permissive"): ("BSL 1.0", "Boost Software"),
    ("Apache-2.0", "permissive"): ("Apache 2.0", "Apache2", "Apache Software 2.0"),
    ("BSD-3-Clause", "permissive"): (
        "BSD 3-Clause",
        "3-Clause BSD",
        "New BSD",
        "Modified BSD",
    ),
    ("BSD-2-Clause", "permissive"): ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD"),
    **{
        (f"MPL-{v}", "copyleft"): (f"MPL {v}", f"Mozilla Public {v}")
        for v in ("1.1", "2.0")
    },
    **{
        (f"EPL-{v}", "copyleft"): (f"EPL {v}", f"Eclipse Public {v}")
        for v in ("1.0", "2.0")
    },
    **{
        (f"CDDL-{v}", "copyleft"): (
            f"CDDL {v}",
            f"Common Development and Distribution {v}",
        )
        for v in ("1.0", "1.1")
    },
    **{(f"Artistic-{v}", "copyleft"): (f"Artistic {v}",) for v in ("1.0", "2.0")},
    **{
        (f"AFL-{v}", "permissive"): (f"AFL {v}", f"Academic Free {v}")
        for v in ("2.1", "3.0")
    },
    ("EUPL-1.2", "copyleft"): ("EUPL 1.2", "European Union Public 1.2"),
    ("OFL-1.1", "copyleft"): ("OFL 1.1", "SIL Open Font 1.1"),
    ("SSPL-1.0", "copyleft"): ("SSPL 1.0", "Server Side Public 1.0"),
    ("BUSL-1.1", "proprietary"): ("BUSL 1.1", "Business Source 1.1"),
    ("Elastic-2.0", "proprietary"): ("Elastic 2.0",),
    ("CC0-1.0", "public_domain"): ("CC0", "CC0 1.0", "CC0 1.0 Universal"),
    ("Unlicense", "public_domain"): ("Unlicense",),
}

_GNU_LICENSES = (
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("LGPL", "GNU Library General Public License", ("2.0",)),
    ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
)

_CREATIVE_COMMONS = (
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "non_commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "non_commercial"),
    ("BY-NC", "Attribution-NonCommercial", "non_commercial"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY", "Attribution", "permissive"),
)

_LICENSE_ALIASES |= {
    (f"{abbr}-{version}", "copyleft"): tuple(
        f"{name} {version}" for name in (abbr, f"GNU {abbr}", full_name)
    )
    for abbr, full_name, versions in _GNU_LICENSES
    for version in versions
}
_LICENSE_ALIASES |= {
    (f"CC-{abbr}-{version}", category): (
        f"CC {abbr} {version}",
        f"Creative Commons {full_name} {version}",
    )
    for abbr, full_name, category in _CREATIVE_COMMONS
    for version in ("3.0", "4.0")
}

# The MIT grant, split at the point where its variants diverge.
_MIT_OPENING = """Permission is hereby granted, free of charge, to any person obtaining a copy of
    this software and associated documentation files (the "Software"), to deal in the Software
    without restriction,"""
_MIT_RIGHTS = """including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so"""

# Maps each sentence ID to its known wordings. A wording may be just a prefix of the sentence.
SENTENCES = {
    "reserved": (
        "All rights reserved.",
        "Tous droits réservés.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
    ),
    "mit_grant": (
        f"{_MIT_OPENING} {_MIT_RIGHTS}, subject to the following conditions:",
    ),
    "mit0_grant": (f"{_MIT_OPENING} {_MIT_RIGHTS}. THE SOFTWARE IS PROVIDED",),
    "mit_variant": (_MIT_OPENING,),
    "mit_condition": ("The above copyright notice and this permission notice",),
    "isc_grant": tuple(
        f"""Permission to use, copy, modify, {conjunction} distribute this software for any purpose
        with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies."""
        for conjunction in ("and/or", "and")
    ),
    "0bsd_grant": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted. THE SOFTWARE IS PROVIDED""",
    ),
    "hpnd_grant": (
        """Permission to use, copy, modify, and distribute this software and its documentation for
        any purpose and without fee is hereby granted, provided that""",
    ),
    "hpnd_sell_grant": (
        """Permission to use, copy, modify, distribute, and sell this software and its documentation
        for any purpose is hereby granted without fee, provided that the above copyright notice
        appear in all copies""",
    ),
    "postgresql_grant": (
        """Permission to use, copy, modify, and distribute this software and its documentation for
        any purpose, without fee, and without a written agreement is hereby granted""",
    ),
    "zlib_grant": (
        "Permission is granted to anyone to use this software for any purpose",
    ),
    "zlib_origin": ("The origin of this software must not be misrepresented",),
    "boost_grant": (
        """Permission is hereby granted, free of charge, to any person or organization obtaining a
        copy of the software and accompanying documentation covered by this license""",
    ),
    "bsd_grant": (
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met:""",
    ),
    "bsd_source": tuple(
        f"Redistributions of source code must retain the above copyright {notice}"
        for notice in ("notice", "notices")
    ),
    "bsd_binary": tuple(
        f"""Redistributions in binary form must reproduce the above copyright {notice}, this list of
        conditions and the {disclaimer}"""
        for notice in ("notice", "notices")
        for disclaimer in ("following disclaimer", "disclaimer that follows")
    ),
    "bsd_advertising": (
        "All advertising materials mentioning features or use of this software",
    ),
    "bsd_endorsement": ("Neither the name", "The name of", "The names of"),
    "compliance": ("you may not use this file except in compliance with the License.",),
    "apache_foundation": (
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements.""",
    ),
    "apache_grant": (
        "The ASF licenses this file to you under the Apache License, Version 2.0",
    ),
    "apache_title": ("Apache License, Version 2.0, January 2004",),
    "apache_definition": (
        """"License" shall mean the terms and conditions for use, reproduction, and distribution as
        defined by Sections 1 through 9 of this document.""",
    ),
    "MPL-2.0_grant": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0 1. Definitions",
    ),
    "MPL-1.1_grant": (
        "The contents of this file are subject to the Mozilla Public License Version 1.1",
        "Mozilla Public License Version 1.1 1. Definitions",
    ),
    **{
        f"EPL-{version}_title": (
            f"Eclipse Public License - v {version} THE ACCOMPANYING PROGRAM IS PROVIDED",
        )
        for version in ("1.0", "2.0")
    },
    **{
        f"CDDL-{version}_title": (
            f"COMMON DEVELOPMENT AND DISTRIBUTION LICENSE (CDDL) Version {version} 1. Definitions",
        )
        for version in ("1.0", "1.1")
    },
    "Artistic-1.0_preamble": (
        """The intent of this document is to state the conditions under which a Package may be
        copied""",
    ),
    "Artistic-2.0_preamble": (
        """This license establishes the terms under which a given free software Package may be
        copied""",
    ),
    "ofl_grant": (
        """Permission is hereby granted, free of charge, to any person obtaining a copy of the Font
        Software, to use, study, copy, merge, embed, modify, redistribute, and sell""",
    ),
    **{
        f"CC-{abbr}-4.0_terms": (
            f"""You accept and agree to be bound by the terms and conditions of this Creative
            Commons {full_name} 4.0 International Public License""",
        )
        for abbr, full_name, _ in _CREATIVE_COMMONS
    },
    "blessing": (
        "The author disclaims copyright to this source code. In place of a legal notice",
    ),
    "psf_grant": ("This LICENSE AGREEMENT is between the Python Software Foundation",),
    "cc0_title": ("CC0 1.0 Universal",),
    "cc0_purpose": (
        """The laws of most jurisdictions throughout the world automatically confer exclusive
        Copyright and Related Rights""",
    ),
    "unlicense_dedication": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "free_software": (
        "This program is free software:",
        "This library is free software;",
    ),
    "verbatim_copies": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document",
        "but changing it is not allowed.",
    ),
    **{
        f"{abbr}-{version}_title": (f"{full_name}, Version {version}",)
        for abbr, full_name, versions in _GNU_LICENSES
        for version in versions
    },
    **{
        f"{abbr}-{version}_grant": tuple(
            f"you can redistribute it and/or modify it under the terms of the {full_name} {suffix}"
            for suffix in (
                f"as published by the Free Software Foundation, either version {version}",
                f"as published by the Free Software Foundation, version {version}",
                f"version {version}",
            )
        )
        for abbr, full_name, versions in _GNU_LICENSES
        for version in versions
    },
    **{
        f"{license}_notice": tuple(f"Licensed under {alias}" for alias in aliases)
        for (license, _), aliases in _LICENSE_ALIASES.items()
    },
    # SPDX expression operators, in the form produced by text normalisation.
    **{operator: (f"SPDX {operator}",) for operator in ("or", "and", "with")},
}

# Earlier rules take precedence when several match a sentence, so longer rules come first.
RULES = (
    *(
        Rule(
            f"BSD-{n}-Clause",
            "permissive",
            f"reserved? bsd_grant bsd_source bsd_binary {last}",
        )
        for n, last in ((4, "bsd_advertising"), (3, "bsd_endorsement"), (2, ""))
    ),
    Rule("bzip2-1.0.6", "permissive", "reserved? bsd_grant bsd_source zlib_origin"),
    Rule("MIT", "permissive", "reserved? mit_grant mit_condition"),
    Rule("MIT", "permissive", "reserved? mit_variant ...mit_condition"),
    Rule("MIT-0", "permissive", "reserved? mit0_grant"),
    Rule("MIT-open-group", "permissive", "reserved? hpnd_sell_grant mit_condition"),
    Rule("HPND-sell-variant", "permissive", "reserved? hpnd_sell_grant"),
    Rule("HPND", "permissive", "reserved? hpnd_grant"),
    Rule("PostgreSQL", "permissive", "reserved? postgresql_grant"),
    Rule("0BSD", "permissive", "reserved? 0bsd_grant"),
    Rule("ISC", "permissive", "reserved? isc_grant"),
    Rule("Zlib", "permissive", "reserved? zlib_grant zlib_origin"),
    Rule("BSL-1.0", "permissive", "reserved? boost_grant"),
    Rule("Apache-2.0", "permissive", "reserved? Apache-2.0_notice compliance"),
    Rule("Apache-2.0", "permissive", "reserved? apache_foundation? apache_grant"),
    Rule("Apache-2.0", "permissive", "reserved? apache_title? apache_definition"),
    Rule("PSF-2.0", "permissive", "reserved? psf_grant" + " ...reserved?" * 3),
    Rule("MPL-2.0", "copyleft", "reserved? MPL-2.0_grant"),
    Rule("MPL-1.1", "copyleft", "reserved? MPL-1.1_grant compliance? ...reserved?"),
    *(Rule(f"EPL-{v}", "copyleft", f"reserved? EPL-{v}_title") for v in ("1.0", "2.0")),
    *(
        Rule(f"CDDL-{v}", "copyleft", f"reserved? CDDL-{v}_title")
        for v in ("1.0", "1.1")
    ),
    *(
        Rule(f"Artistic-{v}", "copyleft", f"Artistic-{v}_preamble")
        for v in ("1.0", "2.0")
    ),
    Rule("OFL-1.1", "copyleft", "ofl_grant"),
    *(
        Rule(f"CC-{abbr}-4.0", category, f"CC-{abbr}-4.0_terms")
        for abbr, _, category in _CREATIVE_COMMONS
    ),
    Rule("blessing", "public_domain", "blessing"),
    Rule("CC0-1.0", "public_domain", "cc0_title ...cc0_purpose"),
    Rule("CC0-1.0", "public_domain", "cc0_purpose"),
    Rule("Unlicense", "public_domain", "unlicense_dedication"),
    *(
        Rule(f"{abbr}-{version}", "copyleft", template.format(f"{abbr}-{version}"))
        for abbr, _, versions in _GNU_LICENSES
        for version in versions
        for template in (
            "reserved? free_software? {}_grant",
            "reserved? {}_title ...verbatim_copies",
        )
    ),
    *(
        Rule(license, category, f"reserved? {license}_notice")
        for license, category in _LICENSE_ALIASES
    ),
    Rule("All-Rights-Reserved", "proprietary", "reserved"),
)
