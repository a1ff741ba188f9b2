"""Regex patterns for known licence sentences, and rules mapping sentence sequences to licences.

Sentence patterns match normalised text: lowercased, with "licence" replaced by "license", and each
run of characters other than ASCII letters, digits and plus signs collapsed to one space. The
wording comes from the public licences and their standard notices. Within each table, earlier
entries take precedence.
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "unknown",
    "proprietary",
)

# Identifier for licence-like wording that matches no known sentence.
UNKNOWN_SENTENCE = "unknown"


class LicenceRule(NamedTuple):
    """A licence and its ordered sentence identifiers. A trailing ``?`` marks one as optional."""

    licence: str
    terms: str
    sentences: str


_LICENSED_UNDER = (
    "(?<!not )(?<!not be )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under"
    "|governed by|subject to|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)
_VERSION = "(?: ?v ?| version | )"
_AS_PUBLISHED = "(?: as published by the free software foundation(?: either)?)?"
_OR_LATER = (
    r"(?:\+|(?: of the license)? or(?: at your option)?(?: any)? later(?: version)?)"
)

_GNU = {
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.1", "2.0", "3.0")),
    "GPL": ("general public license|gpl", ("2.0", "3.0")),
    "GFDL": ("free documentation license|g?fdl", ("1.2", "1.3")),
}
_CC_ELEMENTS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
_CC_TERMS = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_VERSIONS = ("2.5", "2.0", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"{_VERSION}{major}(?: 0)?" if minor == "0" else f"{_VERSION}{major} {minor}"


def _named_licences() -> dict[str, tuple[str, str]]:
    """Return the terms and name pattern of each licence that a single sentence can grant."""
    licences = {
        "MIT": ("permissive", "mit(?: style)?"),
        "ISC": ("permissive", "isc"),
        "Zlib": ("permissive", "zlib"),
        "Apache-2.0": (
            "permissive",
            f"apache(?: software)?(?: license)?{_version_pattern('2.0')}",
        ),
        "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        "BSD": ("permissive", "bsd"),
        "BSL-1.0": ("permissive", "boost software license|bsl 1 0"),
        "MPL-2.0": (
            "copyleft",
            f"(?:mozilla public license|mpl){_version_pattern('2.0')}",
        ),
        "EPL-2.0": (
            "copyleft",
            f"(?:eclipse public license|epl){_version_pattern('2.0')}",
        ),
        "Unlicense": ("public_domain", "unlicense"),
        "CC0-1.0": ("public_domain", "(?:creative commons )?cc0|creative commons zero"),
    }
    for family, (aliases, versions) in _GNU.items():
        pattern = f"(?:gnu )?(?:{aliases})"
        for version in versions:
            versioned_pattern = pattern + _AS_PUBLISHED + _version_pattern(version)
            licences[f"{family}-{version}-or-later"] = (
                "copyleft",
                versioned_pattern + _OR_LATER,
            )
            licences[f"{family}-{version}-only"] = ("copyleft", versioned_pattern)
        licences[family] = ("copyleft", pattern)
    for variant, terms in _CC_TERMS.items():
        pattern = " ".join(
            ["(?:cc|creative commons)", *map(_CC_ELEMENTS.get, variant.split("-"))]
        )
        for version in _CC_VERSIONS:
            licences[f"CC-{variant}-{version}"] = (
                terms,
                f"{pattern}(?: license)?{_version_pattern(version)}",
            )
        licences[f"CC-{variant}"] = (terms, pattern)
    return licences


_NAMED_LICENCES = _named_licences()

# Prefilter: every sentence below contains one of these substrings, so text with none is skipped.
KEYWORDS = (
    "licen under governed subject right permi warrant liable domain advertising".split()
)

SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all",
    "mit_as_is": "the software is provided as is without warranty of any kind",
    "mit_liability": "in no event shall the authors or copyright holders be liable for any claim",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification "
    "are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without "
    "specific prior written permission",
    "bsd_as_is": "this software is provided by .{1,100} as is and any express or implied "
    "warranties",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "isc_as_is": "the software is provided as is and .{1,60} disclaims? all warranties",
    "zlib_as_is": "this software is provided as is without any express or implied warranty",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including "
    "commercial applications",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "public_domain": "(?<!not )(?:(?:released|dedicated|placed) (?:in|into|to)"
    "|this (?:work|file|text|software) is in) the public domain",
    "rights_reserved": "all rights reserved",
    **{
        f"under_{licence}": f"{_LICENSED_UNDER} (?:{pattern})"
        for licence, (_, pattern) in _NAMED_LICENCES.items()
    },
    UNKNOWN_SENTENCE: f"{_LICENSED_UNDER}(?<= the| a| an)(?: \\S+){{0,8}} license|spdx license identifier"
    "|permission is hereby granted",
}

# "All rights reserved" often precedes a licence grant, so allow it as an optional prefix.
RULES = (
    *(
        rule._replace(sentences=f"rights_reserved? {rule.sentences}")
        for rule in (
            LicenceRule(
                "MIT", "permissive", "mit_grant mit_notice mit_as_is? mit_liability?"
            ),
            LicenceRule("MIT-0", "permissive", "mit_grant mit_as_is mit_liability?"),
            LicenceRule(
                "BSD-4-Clause",
                "permissive",
                "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement bsd_as_is?",
            ),
            LicenceRule(
                "BSD-3-Clause",
                "permissive",
                "bsd_grant bsd_source bsd_binary bsd_endorsement bsd_as_is?",
            ),
            LicenceRule(
                "BSD-2-Clause",
                "permissive",
                "bsd_grant bsd_source bsd_binary bsd_as_is?",
            ),
            LicenceRule("ISC", "permissive", "isc_grant isc_as_is?"),
            LicenceRule("Zlib", "permissive", "zlib_as_is zlib_grant"),
            LicenceRule("Unlicense", "public_domain", "unlicense_grant mit_as_is?"),
            LicenceRule("Public-Domain", "public_domain", "public_domain"),
            *(
                LicenceRule(name, terms, f"under_{name}")
                for name, (terms, _) in _NAMED_LICENCES.items()
            ),
        )
    ),
    LicenceRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
