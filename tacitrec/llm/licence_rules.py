"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Sentence patterns are Java regular expressions over normalised sentences: lower case, American
spelling, and each run of non-alphanumeric characters replaced by a space, so "2.0" becomes "2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Licence categories, from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

_GRANT = (
    r"(?:(?:licensed|released|distributed|published|available|provided|shared|modify it) under"
    r"|license identifier|governed by|subject to)(?: the terms of)?(?: the| an?)? "
)
_NOTICE = (
    "the above copyright notice this list of conditions and the following disclaimer"
)


class Rule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it; "?" marks optional ids."""

    licence: str
    category: str
    sentences: str


def _version_pattern(version: str) -> str:
    publisher = "(?: as published by the free software foundation)?"
    return rf"{publisher}(?: either)? ?(?:version |v ?)?{version}\b"


def _creative_commons_pattern(code: str, name_suffix: str) -> str:
    return rf"(?:cc by{code}|creative commons attribution{name_suffix})\b"


_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES = r" no ?deriv\w*"
_GPL = r"(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = r"(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
_AGPL = r"(?:gnu )?(?:affero general public license(?: agpl)?|agpl)"

# Licences that a single sentence can grant by name, as (SPDX id, category, name pattern). Longer
# names must precede their prefixes. Notices without a version map to an unversioned id.
_NAMED_LICENCES = (
    ("AGPL-3.0", "copyleft", _AGPL + _version_pattern("3")),
    ("AGPL", "copyleft", _AGPL),
    ("LGPL-3.0", "copyleft", _LGPL + _version_pattern("3")),
    ("LGPL-2.1", "copyleft", _LGPL + _version_pattern("2 1")),
    ("LGPL", "copyleft", _LGPL),
    ("GPL-3.0", "copyleft", _GPL + _version_pattern("3")),
    ("GPL-2.0", "copyleft", _GPL + _version_pattern("2")),
    ("GPL", "copyleft", _GPL),
    ("GFDL", "copyleft", r"(?:gnu free documentation license|gfdl)\b"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl)" + _version_pattern("2")),
    ("EPL-2.0", "copyleft", "(?:eclipse public license|epl)" + _version_pattern("2")),
    (
        "Apache-2.0",
        "permissive",
        "apache(?: software)?(?: license)?" + _version_pattern("2"),
    ),
    ("MIT", "permissive", r"mit\b"),
    ("ISC", "permissive", r"isc\b"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)\b"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)\b"),
    ("BSD", "permissive", r"bsd\b"),
    (
        "CC0-1.0",
        "public_domain",
        r"(?:(?:creative commons )?cc0|creative commons zero)\b",
    ),
    ("Unlicense", "public_domain", r"unlicense\b"),
    *(
        (f"CC-BY{code.upper().replace(' ', '-')}{version_suffix}", category, pattern)
        for code, name_suffix, category in (
            (" nc sa", _NON_COMMERCIAL + _SHARE_ALIKE, "restricted"),
            (" nc nd", _NON_COMMERCIAL + _NO_DERIVATIVES, "restricted"),
            (" nc", _NON_COMMERCIAL, "restricted"),
            (" nd", _NO_DERIVATIVES, "restricted"),
            (" sa", _SHARE_ALIKE, "copyleft"),
            ("", "", "permissive"),
        )
        for version_suffix, pattern in (
            ("-4.0", _creative_commons_pattern(code, name_suffix) + " 4 0"),
            ("-3.0", _creative_commons_pattern(code, name_suffix) + " 3 0"),
            ("", _creative_commons_pattern(code, name_suffix)),
        )
    ),
)


def _to_raw_text_pattern(pattern: str) -> str:
    """Convert a pattern for normalised sentences to one that matches text with punctuation."""
    separator = "[^a-z0-9]"
    raw_pattern = pattern.replace(" ?", f"{separator}*").replace(" ", f"{separator}+")
    return raw_pattern.replace(r"\b", "(?![a-z0-9])")


# Prefilter: a sentence counts as legal text, and is matched against the sentence patterns, only if
# it contains one of these keywords or grants a licence by name.
LEGAL_CUES = (
    r"licen[cs]|copyright|©|rights|warrant|liab[il]|permission|redistribut|endorse"
    r"|creative\W*commons|public\W+domain|\b(?:[al]?gpl|cc0|cc\Wby)|"
) + _to_raw_text_pattern(
    f"{_GRANT}(?:{'|'.join(pattern for _, _, pattern in _NAMED_LICENCES)})"
)

# Order matters: a sentence gets the id of the first pattern that matches anywhere in it.
SENTENCE_PATTERNS = {
    "denial": rf"\b(?:not|never|no longer|\w+n t)(?: be| been)? {_GRANT}",
    **{f"grant:{licence}": _GRANT + pattern for licence, _, pattern in _NAMED_LICENCES},
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "copyright notice and this permission notice shall be included in all copies",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any "
    "purpose with or without fee is hereby granted",
    "bsd-permission": "redistribution and use in source and binary forms with or without "
    "modification are permitted",
    "bsd-source": f"redistributions of source code must retain {_NOTICE}",
    "bsd-binary": f"redistributions in binary form must reproduce {_NOTICE}",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "copy-available": "you (?:may obtain|should have received) a copy of the .{0,40}license",
    "see-licence": "see the .{0,40}license for (?:the specific language|more details)",
    "no-warranty": r"\bas is\b.{0,80}warrant|without any warranty",
    "no-liability": "in no event shall .{0,120}be liable",
    "unlicense-dedication": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated|released|placed) (?:in|into|to) the public domain"
    r"|\bthis \w+ is in the public domain",
    "rights-reserved": r"\ball rights reserved\b",
    "copyright": r"\bcopyright (?:c )?\d{4}\b",
}

_GRANT_SUFFIX = (
    "apache-compliance? copy-available? no-warranty? see-licence? copy-available?"
)
_BSD = "bsd-permission bsd-source bsd-binary"
_DISCLAIMER = "no-warranty? no-liability?"
# Open licences often start with "All rights reserved" before granting those rights.
_HEADING = "copyright? rights-reserved?"

# Rules are applied in order, and each consumes the sentences it matches.
RULES = (
    Rule(
        "BSD-3-Clause", "permissive", f"{_HEADING} {_BSD} bsd-endorsement {_DISCLAIMER}"
    ),
    Rule("BSD-2-Clause", "permissive", f"{_HEADING} {_BSD} {_DISCLAIMER}"),
    Rule("MIT", "permissive", f"{_HEADING} mit-permission mit-condition {_DISCLAIMER}"),
    Rule("MIT-0", "permissive", f"{_HEADING} mit-permission no-warranty no-liability?"),
    Rule("ISC", "permissive", f"{_HEADING} isc-permission {_DISCLAIMER}"),
    Rule("Unlicense", "public_domain", "unlicense-dedication"),
    *(
        Rule(licence, category, f"{_HEADING} grant:{licence} {_GRANT_SUFFIX}")
        for licence, category, _ in _NAMED_LICENCES
    ),
    Rule("Public-Domain", "public_domain", "dedication"),
    Rule("All-Rights-Reserved", "proprietary", "copyright? rights-reserved"),
)
