"""Sentence patterns for license detection, and the rules that map sentence IDs to licenses.

Sentence patterns are regular expressions over normalised text: lowercased, with ``licence``
rewritten as ``license`` and each run of non-alphanumeric characters replaced by a single space.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# Case-insensitive prefilter. Every known sentence contains one of these keywords, so texts and
# sentences without any are skipped.
KEYWORDS = (
    "advertising",
    "copyright",
    "domain",
    "endorse",
    "licen",
    "misrepresent",
    "permission",
    "redistribut",
    "reserved",
    "terms",
    r"under(?![a-z])",
    "warrant",
    "©",
)

# Terms that make an unrecognised sentence a candidate for manual review.
LEGAL_TERMS_PATTERN = r"\b(?:licens(?:e[ds]?|ing)|copyright(?:ed)?)\b"


class LicenseRule(NamedTuple):
    """A license, its category (``terms``), and a regex over ``;``-terminated sentence IDs."""

    license: str
    terms: str
    pattern: str


def _gnu_pattern(name: str, abbreviation: str, version: str) -> str:
    publisher = "(?:as published by the free software foundation )?(?:either )?"
    return f"(?:gnu )?(?:{name} public license|{abbreviation}) ?{publisher}(?:version |v ?)?{version}"


def _creative_commons_pattern(short_suffix: str, long_suffix: str) -> str:
    return f"(?:(?:creative commons )?cc by{short_suffix}|creative commons attribution{long_suffix})"


# Tuples of (SPDX ID, category, pattern for the name used in notices). The ID omits the version when
# any version matches. If one name is a prefix of another, the longer one must come first.
_NAMES = (
    ("AGPL-3.0", "copyleft", _gnu_pattern("affero general", "agpl", "3")),
    ("LGPL-3.0", "copyleft", _gnu_pattern("lesser general", "lgpl", "3")),
    ("LGPL-2.1", "copyleft", _gnu_pattern("lesser general", "lgpl", "2 1")),
    ("GPL-3.0", "copyleft", _gnu_pattern("general", "gpl", "3")),
    ("GPL-2.0", "copyleft", _gnu_pattern("general", "gpl", "2")),
    ("GPL", "copyleft", "(?:gnu )?(?:general public license|gpl)"),
    ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) (?:version |v ?)?2"),
    ("EPL-2.0", "copyleft", "eclipse public license (?:version |v ?)?2"),
    (
        "Apache-2.0",
        "permissive",
        "apache (?:software )?(?:license )?(?:version |v ?)?2",
    ),
    ("MIT-0", "permissive", "mit (?:0|no attribution)"),
    ("MIT", "permissive", "mit"),
    (
        "BSD-3-Clause",
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified) bsd)",
    ),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    (
        "CC-BY-NC-SA",
        "non_commercial",
        _creative_commons_pattern(" nc sa", " non ?commercial share ?alike"),
    ),
    (
        "CC-BY-NC-ND",
        "non_commercial",
        _creative_commons_pattern(" nc nd", " non ?commercial no ?deriv[a-z]*"),
    ),
    (
        "CC-BY-NC-4.0",
        "non_commercial",
        _creative_commons_pattern(" nc", " non ?commercial") + " 4 0",
    ),
    (
        "CC-BY-NC",
        "non_commercial",
        _creative_commons_pattern(" nc", " non ?commercial"),
    ),
    (
        "CC-BY-ND",
        "no_derivatives",
        _creative_commons_pattern(" nd", " no ?deriv[a-z]*"),
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        _creative_commons_pattern(" sa", " share ?alike") + " 4 0",
    ),
    ("CC-BY-SA", "copyleft", _creative_commons_pattern(" sa", " share ?alike")),
    ("CC-BY-4.0", "permissive", _creative_commons_pattern("", "") + " 4 0"),
    ("CC-BY", "permissive", _creative_commons_pattern("", "")),
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
    ("Unlicense", "public_domain", "unlicense"),
)

_GRANT_VERB_PATTERN = "(?:licensed|released|distributed|published|provided|available)"
_LICENSED_UNDER_PATTERN = (
    f"(?:(?:{_GRANT_VERB_PATTERN}|modify it|this file to you) under(?: the terms of)?"
    "|subject to the terms of|spdx license identifier) (?:the |an? )?"
)

# Maps each sentence ID to a pattern for its distinguishing phrase in the published license text.
SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer) (?:be |been )?(?:{_GRANT_VERB_PATTERN} under|in the public domain)",
    **{
        f"under:{name}": _LICENSED_UNDER_PATTERN + name_pattern
        for name, _, name_pattern in _NAMES
    },
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any",
    "isc_notice": "this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "be used to endorse or promote products",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "origin of this software must not be misrepresented",
    "unencumbered": "free and unencumbered software released into the public domain",
    "dedication": "(?:dedicated to|released into|placed in|work is in) the public domain",
    "no_warranty": "(?:without (?:any )?warrant(?:y|ies)|express or implied warranties)",
    "rights_reserved": "all rights reserved",
    "copyright": "copyright (?:c |copyright )?(?:19|20)[0-9]{2}",
}

# A copyright notice directly before a license's text is part of that license, so it must not also
# match as All-Rights-Reserved.
_COPYRIGHT_HOLDER_PATTERN = "(?:copyright;)?(?:rights_reserved;)?"
_BSD_BASE_PATTERN = f"{_COPYRIGHT_HOLDER_PATTERN}bsd_grant;bsd_source;bsd_binary;"

# Rules are applied in order, and each one consumes the sentences it matches.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_BASE_PATTERN}bsd_advertising;(?:prose;)?bsd_endorsement;",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_BASE_PATTERN}bsd_endorsement;"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_BASE_PATTERN),
    LicenseRule(
        "MIT", "permissive", f"{_COPYRIGHT_HOLDER_PATTERN}mit_grant;mit_notice;"
    ),
    LicenseRule(
        "MIT-0", "permissive", f"{_COPYRIGHT_HOLDER_PATTERN}mit_grant;no_warranty;"
    ),
    LicenseRule(
        "ISC", "permissive", f"{_COPYRIGHT_HOLDER_PATTERN}isc_grant;isc_notice;"
    ),
    LicenseRule("0BSD", "permissive", f"{_COPYRIGHT_HOLDER_PATTERN}isc_grant;"),
    LicenseRule("Zlib", "permissive", "zlib_grant;zlib_origin;"),
    LicenseRule("Unlicense", "public_domain", "unencumbered;"),
    *(
        LicenseRule(
            name, category, rf"(?:copyright;rights_reserved;)?\Qunder:{name}\E;"
        )
        for name, category, _ in _NAMES
    ),
    LicenseRule("Public-Domain", "public_domain", "dedication;"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved;"),
)
