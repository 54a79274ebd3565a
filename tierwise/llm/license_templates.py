"""License detection templates, built from published license names and notices."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, product

# Ordered from least to most restrictive.
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, NO_DERIVATIVES, NON_COMMERCIAL, PROPRIETARY = (
    CATEGORIES
) = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "All-Rights-Reserved"


@dataclass(frozen=True)
class Restriction:
    """A phrase that escalates a notice to ``category`` if found in it or within ``reach`` words.

    ``pattern`` and ``unless`` are regular expressions over lowercase words and single spaces.
    """

    name: str
    category: str
    pattern: str
    reach: int
    unless: str | None = None


# False positives to exclude: "for commercial and non-commercial use", and a GPL clause that
# describes one of several ways to distribute source code.
_NON_COMMERCIAL_EXCEPTIONS = (
    r"commercial(ly)?( \w+)? (and|or|and or|as well as)( for)? (non ?)?commercial(ly)?"
    "|noncommercial distribution and only if"
)

# The Creative Commons conditions in English, Spanish, French and German, and their abbreviations.
RESTRICTIONS = (
    Restriction(
        "NonCommercial",
        NON_COMMERCIAL,
        "non ?commercial(ly)?|(no|not for|not|except( for)?|excluding) commercial(ly)?"
        "|no ?comercial|pas d utilisation commerciale|nicht ?kommerziell|keine kommerzielle",
        reach=12,
        unless=_NON_COMMERCIAL_EXCEPTIONS,
    ),
    Restriction(
        "NoDerivatives",
        NO_DERIVATIVES,
        r"non? ?deriv\w*|sin ?(obra ?)?derivadas?|pas de modification|keine ?bearbeitung(en)?",
        reach=12,
    ),
    Restriction(
        "ShareAlike",
        COPYLEFT,
        "share ?alike|compartir ?igual|partage dans les|weitergabe unter gleichen",
        reach=4,
    ),
)
_ABBREVIATED_RESTRICTIONS = (
    Restriction("NonCommercial", NON_COMMERCIAL, "nc", reach=1),
    Restriction("NoDerivatives", NO_DERIVATIVES, "nd", reach=1),
    Restriction("ShareAlike", COPYLEFT, "sa", reach=1),
)


@dataclass(frozen=True)
class Template:
    """One variant of a license notice.

    The ``required`` words distinguish it from similar templates, and the ``forbidden`` pattern must
    not occur in or next to it. With ``covers_text``, a match anywhere applies to the whole text.
    """

    license: str
    category: str
    text: str
    required: str = ""
    forbidden: str | None = None
    restrictions: tuple[Restriction, ...] = RESTRICTIONS
    covers_text: bool = False


_GRANTS = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "under the terms of",
)
_SPDX_TAG = "SPDX-License-Identifier:"

# SPDX identifiers by category. GNU and Creative Commons identifiers are generated below.
_IDENTIFIERS = {
    PUBLIC_DOMAIN: "CC0-1.0 Unlicense WTFPL",
    PERMISSIVE: "0BSD Apache-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 ISC MIT ODC-By-1.0 PSF-2.0 Zlib",
    COPYLEFT: "Artistic-2.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 MPL-1.1 MPL-2.0 ODbL-1.0 OFL-1.1",
    NON_COMMERCIAL: "PolyForm-Noncommercial-1.0.0",
    PROPRIETARY: "BUSL-1.1 Elastic-2.0 LicenseRef-Proprietary SSPL-1.0",
}

# License id, category, name used in notices, and required words.
_NAMES = (
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0", "CC0"),
    ("Unlicense", PUBLIC_DOMAIN, "the Unlicense", "Unlicense"),
    ("MIT", PERMISSIVE, "the MIT License", "MIT"),
    ("ISC", PERMISSIVE, "the ISC License", "ISC"),
    ("Apache", PERMISSIVE, "the Apache License", "Apache"),
    ("Apache-2.0", PERMISSIVE, "the Apache License, version 2.0", "Apache 2"),
    ("Apache-2.0", PERMISSIVE, "the Apache 2.0 License", "Apache 2"),
    ("BSD", PERMISSIVE, "the BSD License", "BSD"),
    ("BSD-2-Clause", PERMISSIVE, "the BSD 2-Clause License", "BSD 2"),
    ("BSD-2-Clause", PERMISSIVE, "the 2-Clause BSD License", "BSD 2"),
    ("BSD-3-Clause", PERMISSIVE, "the BSD 3-Clause License", "BSD 3"),
    ("BSD-3-Clause", PERMISSIVE, "the 3-Clause BSD License", "BSD 3"),
    ("BSL-1.0", PERMISSIVE, "the Boost Software License, version 1.0", "Boost"),
    ("EPL-1.0", COPYLEFT, "the Eclipse Public License, version 1.0", "Eclipse 1"),
    ("EPL-2.0", COPYLEFT, "the Eclipse Public License, version 2.0", "Eclipse 2"),
    ("MPL-2.0", COPYLEFT, "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("ODbL-1.0", COPYLEFT, "the Open Database License", "Open Database"),
    ("BUSL-1.1", PROPRIETARY, "the Business Source License", "Business Source"),
)

# Titles, URLs and short phrases that identify a license on their own. Every word is required.
_TITLES = (
    ("CC0-1.0", PUBLIC_DOMAIN, "CC0 1.0"),
    ("CC0-1.0", PUBLIC_DOMAIN, "Creative Commons Zero"),
    ("CC0-1.0", PUBLIC_DOMAIN, "creativecommons.org/publicdomain/zero"),
    ("MIT", PERMISSIVE, "MIT licensed"),
    ("CC-BY", PERMISSIVE, "CC BY license"),
    ("Apache-2.0", PERMISSIVE, "Apache License, Version 2.0, January 2004"),
    ("BSL-1.0", PERMISSIVE, "Boost Software License, Version 1.0"),
    ("PSF-2.0", PERMISSIVE, "Python Software Foundation License Version 2"),
    ("MPL-1.1", COPYLEFT, "Mozilla Public License Version 1.1"),
    ("MPL-2.0", COPYLEFT, "Mozilla Public License Version 2.0"),
    ("OFL-1.1", COPYLEFT, "SIL Open Font License"),
    ("Proprietary", PROPRIETARY, "proprietary and confidential"),
    ("Proprietary", PROPRIETARY, "confidential and proprietary"),
    ("Proprietary", PROPRIETARY, "Unauthorized copying of this file"),
)

# GNU licenses: identifier, name, required words, and versions.
_GNU_LICENSES = (
    ("GPL", "General Public License", "General", ("1.0", "2.0", "3.0")),
    ("LGPL", "Library General Public License", "Library", ("2.0",)),
    ("LGPL", "Lesser General Public License", "Lesser", ("2.0", "2.1", "3.0")),
    ("AGPL", "Affero General Public License", "Affero", ("3.0",)),
    ("GFDL", "Free Documentation License", "Documentation", ("1.2", "1.3")),
)

# Creative Commons licenses: each condition's category, its spellings in English, Spanish,
# French and German, and the valid combinations of conditions.
_CC_CATEGORIES = {"NC": NON_COMMERCIAL, "ND": NO_DERIVATIVES, "SA": COPYLEFT}
_CC_SPELLINGS = (
    {
        "BY": ("Attribution",),
        "NC": ("NonCommercial", "Non-Commercial"),
        "ND": ("NoDerivatives", "NoDerivs", "No Derivatives", "No Derivative Works"),
        "SA": ("ShareAlike", "Share Alike"),
    },
    {
        "BY": ("Atribución", "Reconocimiento"),
        "NC": ("NoComercial",),
        "ND": ("SinDerivadas", "SinObraDerivada"),
        "SA": ("CompartirIgual",),
    },
    {
        "BY": ("Attribution",),
        "NC": ("Pas d'Utilisation Commerciale",),
        "ND": ("Pas de Modification",),
        "SA": ("Partage dans les Mêmes Conditions",),
    },
    {
        "BY": ("Namensnennung",),
        "NC": ("Nicht-kommerziell",),
        "ND": ("Keine Bearbeitungen",),
        "SA": ("Weitergabe unter gleichen Bedingungen",),
    },
)
_CC_COMBINATIONS = ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND"))
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Standard notices included in works under these licenses.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = f"""{_BSD_2} Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_ZLIB = """Permission is granted to anyone to use this software for any purpose, including
commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions:"""

_BSD_STYLE = "Use of this source code is governed by a BSD-style license"

_MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Non-commercial terms that can appear on their own or alongside any license.
_NON_COMMERCIAL_TERMS = (
    *(
        phrase.format(spelling)
        for phrase in ("for {}", "{} use", "{} purposes", "{} license", "{} only")
        for spelling in _CC_SPELLINGS[0]["NC"]
    ),
    *(
        f"{purpose} {use} only"
        for purpose in ("academic", "educational", "evaluation", "personal", "research")
        for use in ("use", "purposes")
    ),
    "Commons Clause",
    "commercial use requires",
    "no commercial use",
    "not for commercial use",
    "not be used for commercial",
    "not be used commercially",
    "not use for commercial purposes",
    *(
        f"commercial use is {prohibition}"
        for prohibition in ("prohibited", "not permitted", "not allowed")
    ),
)

# Map spelling variants to the canonical words used in templates.
SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
SPELLINGS |= {f"v{number}": number for number in "1234"}


def _identifier_templates(
    identifier: str, category: str, **options
) -> Iterator[Template]:
    """Yield templates for an SPDX tag, an AND clause (if restrictive) and license grant phrases."""
    template_kwargs = {"required": identifier, **options}
    yield Template(
        identifier,
        category,
        f"{_SPDX_TAG} {identifier}",
        covers_text=True,
        **template_kwargs,
    )
    if category not in (PUBLIC_DOMAIN, PERMISSIVE):
        yield Template(identifier, category, f"AND {identifier}", **template_kwargs)
    for prefix in (*_GRANTS, "License:"):
        yield Template(
            identifier, category, f"{prefix} {identifier}", **template_kwargs
        )


def _name_templates(
    license_id: str, category: str, name: str, required: str
) -> Iterator[Template]:
    """Yield a template per grant phrase for a license name, with and without the word "version"."""
    name_variants = dict.fromkeys([name, name.replace(", version", "")])
    for grant, variant in product(_GRANTS, name_variants):
        yield Template(license_id, category, f"{grant} {variant}", required)


def _gnu_templates(
    family: str, name: str, required: str, versions: tuple[str, ...]
) -> Iterator[Template]:
    yield from _name_templates(family, COPYLEFT, f"the GNU {name}", f"GNU {required}")
    yield from _name_templates(family, COPYLEFT, f"the {family}", family)
    for version in versions:
        identifier = f"{family}-{version}"
        short_version = version.removesuffix(".0")
        required_words = f"GNU {required} {short_version}"
        yield Template(
            identifier, COPYLEFT, _GNU.format(name, short_version), required_words
        )
        yield Template(
            identifier, COPYLEFT, f"GNU {name}, version {short_version}", required_words
        )
        yield from _name_templates(
            identifier,
            COPYLEFT,
            f"the GNU {name}, version {short_version}",
            required_words,
        )
        short_name = f"{family}v{short_version}"
        for abbreviation in (
            f"the GNU {family}, version {short_version}",
            f"{family}, version {short_version}",
        ):
            yield from _name_templates(
                identifier, COPYLEFT, abbreviation, f"{family} {short_version}"
            )
        yield from _name_templates(identifier, COPYLEFT, short_name, short_name)
        yield Template(identifier, COPYLEFT, f"License: {short_name}", short_name)
        for suffix in ("", "-only", "-or-later"):
            yield from _identifier_templates(identifier + suffix, COPYLEFT)


def _creative_commons_templates(
    conditions: tuple[str, ...], version: str
) -> Iterator[Template]:
    """Yield templates for a license's abbreviation, URL and full name. ``version`` may be empty."""
    category = _CC_CATEGORIES[conditions[0]] if conditions else PERMISSIVE
    code = "-".join(filter(None, ["BY", *conditions, version]))
    identifier = f"CC-{code}"
    options = {"restrictions": RESTRICTIONS + _ABBREVIATED_RESTRICTIONS}
    yield from _identifier_templates(identifier, category, **options)
    phrases = [f"creativecommons.org/licenses/{code}"]
    if conditions or version:
        phrases += [identifier, f"Creative Commons {code}"]
    localized_names = (
        product(*map(spellings.get, ["BY", *conditions])) for spellings in _CC_SPELLINGS
    )
    for name in map(" ".join, chain.from_iterable(localized_names)):
        phrases.append(f"Creative Commons {name} {version}")
        if version:
            phrases.append(f"Creative Commons {name} License {version}")
        if conditions:
            phrases.append(f"{name} {version}")
    yield from (
        Template(identifier, category, text, text, **options) for text in phrases
    )


def _generate_templates() -> Iterator[Template]:
    for entry in _NAMES:
        yield from _name_templates(*entry)
    for license_id, category, title in _TITLES:
        yield Template(license_id, category, title, title)
    for category, identifiers in _IDENTIFIERS.items():
        for identifier in identifiers.split():
            yield from _identifier_templates(identifier, category)
    for family in _GNU_LICENSES:
        yield from _gnu_templates(*family)
    for conditions, version in product(_CC_COMBINATIONS, (*_CC_VERSIONS, "")):
        yield from _creative_commons_templates(conditions, version)
    yield Template("Unlicense", PUBLIC_DOMAIN, _UNLICENSE, "unencumbered")
    yield Template("MIT", PERMISSIVE, _MIT)
    yield Template("ISC", PERMISSIVE, _ISC)
    yield Template("Zlib", PERMISSIVE, _ZLIB)
    yield Template("Apache-2.0", PERMISSIVE, _APACHE, "Apache")
    yield Template("BSD", PERMISSIVE, _BSD_STYLE, "BSD")
    yield Template("BSD-2-Clause", PERMISSIVE, _BSD_2)
    yield Template("BSD-3-Clause", PERMISSIVE, _BSD_3, "endorse")
    yield Template("MPL-2.0", COPYLEFT, _MPL, "Mozilla")
    for terms in _NON_COMMERCIAL_TERMS:
        yield Template(
            "NonCommercial", NON_COMMERCIAL, terms, terms, _NON_COMMERCIAL_EXCEPTIONS
        )
    yield Template(ALL_RIGHTS_RESERVED, PROPRIETARY, "All rights reserved", "reserved")


TEMPLATES = tuple(dict.fromkeys(_generate_templates()))
