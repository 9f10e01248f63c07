"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lowercased, with ``SPELLING_REPLACEMENTS`` applied, and with a single space
replacing anything but letters, digits and the dot in a version number. They match anywhere in the sentence, at word
boundaries.
"""

from itertools import permutations
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its category, and the ordered sentence ids that make up its notice."""

    license: str
    terms: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
)
RIGHTS_RESERVED = "reserved"

# Prefilter: every known sentence contains one of these, so texts and sentences without any can be skipped.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permi",
    "distribut",
    "warrant",
    "released",
    "published",
    "available",
    "governed",
    "domain",
    "advertis",
)

# Maps spelling variants and meaningful punctuation to their canonical wording.
SPELLING_REPLACEMENTS = {
    "licenc": "licens",
    r"\blicense *:": "licensed under ",
    r"(?<=[0-9])\+": " or later",
    r"n['’]t\b": " not",
}

_GRANT_PATTERN = (
    "(?<!not |not be |never |no longer )(?:spdx license identifier|governed by"
    "|(?:licensed|released|distributed|published|available|redistribute it and or modify it) (?:to you )?under)"
    " (?:either (?:of )?|both )?(?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION_PREFIX_PATTERN = (
    "(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_OR_LATER_PATTERN = "(?: of the license)? or (?:at your option )?(?:any )?later"

# GNU licence families, each with its name pattern and versions.
_GNU_LICENSES = {
    "AGPL": ("affero general public license|agpl", ("3.0",)),
    "LGPL": ("(?:lesser|library) general public license|lgpl", ("2.0", "2.1", "3.0")),
    "GPL": ("general public license|gpl", ("2.0", "3.0")),
}

# Creative Commons licences with their categories, element name patterns and versions.
_CC_LICENSES = {
    "BY-NC-ND": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
_CC_ELEMENT_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
    "SA": "(?:sa|share ?alike)",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_version_pattern(version: str) -> str:
    """Build a regex for a version number, treating a trailing ".0" as optional."""
    major, minor = version.split(".")
    return rf"{major}(?:\.{minor}){'?' if minor == '0' else ''}(?![.0-9])"


def _build_short_notices() -> list[tuple[str, str, str]]:
    """Return (licence, category, pattern) for each single-sentence notice, most specific first."""
    notices = [
        ("MIT", "permissive", "(?:mit|expat)"),
        (
            "Apache-2.0",
            "permissive",
            f"apache (?:software )?(?:license )?{_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
        ),
        ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|(?:3 clause|new|revised) bsd)"),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("ISC", "permissive", "isc"),
        ("BSL-1.0", "permissive", "boost software license"),
        (
            "MPL-2.0",
            "copyleft",
            f"(?:mozilla public license|mpl) ?{_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "copyleft",
            f"(?:eclipse public license|epl) ?{_VERSION_PREFIX_PATTERN}{_build_version_pattern('2.0')}",
        ),
        ("CC0-1.0", "public_domain", "(?:cc0|creative commons (?:cc0|zero))"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, (aliases, versions) in _GNU_LICENSES.items():
        name_pattern = f"(?:gnu )?(?:{aliases})"
        for version in versions:
            versioned_pattern = f"{name_pattern} ?{_VERSION_PREFIX_PATTERN}{_build_version_pattern(version)}"
            notices.append(
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    versioned_pattern + _OR_LATER_PATTERN,
                )
            )
            notices.append((f"{family}-{version}-only", "copyleft", versioned_pattern))
        notices.append((family, "copyleft", name_pattern))
    for elements, category in _CC_LICENSES.items():
        attribution, *restrictions = (
            _CC_ELEMENT_PATTERNS[element] for element in elements.split("-")
        )
        elements_pattern = "|".join(
            " ".join([attribution, *order]) for order in permutations(restrictions)
        )
        name_pattern = f"(?:cc|creative commons) (?:{elements_pattern})"
        notices += [
            (
                f"CC-{elements}-{version}",
                category,
                f"{name_pattern} {_build_version_pattern(version)}",
            )
            for version in _CC_VERSIONS
        ]
        notices.append((f"CC-{elements}", category, name_pattern))
    return notices


# Sentences from standard licence texts and headers, followed by those that name a licence. If two patterns match at
# the same position, the one listed first determines the sentence id.
SENTENCE_PATTERNS = {
    "copyright": "copyright (?:c )?[0-9]{4}",
    "rights_reserved": "all rights reserved",
    "as_is": "(?:provided|distributed)(?: [a-z0-9]+){0,12} as is(?: [a-z]+){0,12} warrant(?:y|ies)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "endorse or promote products derived from this software without [a-z ]{0,30}permission",
    "mpl_notice": rf"is subject to the terms of the mozilla public license {_VERSION_PREFIX_PATTERN}2\.0",
    "unlicense_grant": "free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:dedicated to|released into|placed in) the public domain",
    **{
        f"under_{name}": _GRANT_PATTERN + pattern
        for name, _, pattern in _build_short_notices()
    },
}

# Patterns for a sentence that grants a licence by name, and for a licence name followed by another in a list.
_LICENSE_NAME_PATTERN = (
    rf"(?:{'|'.join(pattern for _, _, pattern in _build_short_notices())})\b"
)
NAMED_GRANT_PATTERN = rf"\b{_GRANT_PATTERN}{_LICENSE_NAME_PATTERN}"
LICENSE_LIST_PATTERN = (
    rf"\b({_LICENSE_NAME_PATTERN})(?: only)?(?: license)? (?:and )?(?:or )?(?:at your option )?(?:under )?(?:the |an? )?"
    f"(?={_LICENSE_NAME_PATTERN})"
)

# Applied in order. A rule consumes the sentences it matches, so a longer notice takes precedence over those it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_advertising", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "as_is")),
    LicenseRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenseRule("Zlib", "permissive", ("as_is", "zlib_grant")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_notice",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant", "dedication")),
    LicenseRule("Public-Domain", "public_domain", ("dedication",)),
    *(
        LicenseRule(name, category, (f"under_{name}",))
        for name, category, _ in _build_short_notices()
    ),
    LicenseRule("All-Rights-Reserved", RIGHTS_RESERVED, ("rights_reserved",)),
)
