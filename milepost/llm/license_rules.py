"""License names, sentence patterns and sentence-sequence rules for the license scanner.

Patterns are matched against normalized sentences: lowercase, American spelling, and tokens of
letters, digits, ``+`` and decimal points separated by single spaces.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license (by SPDX id where available) and the sentence sequence that identifies it. Each
    step is one or more sentence ids, and a trailing ``?`` makes the step optional.
    """

    license: str
    terms: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
TERMS = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

# A sentence that contains one of these keywords but matches no pattern is labeled unknown.
LEGAL_WORDS = ("licens", "licenc", "warrant", "redistribut")
# Prefilter: sentences without these keywords are skipped, so every GRANTS or CLAUSES match must
# contain one. They must be single words, as the check runs before separators are normalized.
CUE_WORDS = (
    *LEGAL_WORDS,
    *(
        "under",
        "subject",
        "governed",
        "copyright",
        "reserved",
        "later",
        "gpl",
        "gnu",
        "domain",
    ),
    *(
        "unencumbered",
        "permission",
        "advertising",
        "endorse",
        "misrepresent",
        "altered",
    ),
    *("distribut", "provided", "liable"),
)

_GRANT = (
    r"(?<!not )(?<!never )(?<!n t )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|published|available|provided|shared|modify it) under"
    r"(?: the terms(?: and conditions)? of)?|subject to the terms of|governed by"
    r"|spdx license identifier)(?: either)?(?: the| an?)? "
    r"(?:(?:\S+ ){1,8}?(?:or|and)(?: the| an?)? )?"
)
_GENERAL_PUBLIC = (
    "general public license(?: as published by the free software foundation)?"
)
_COMMONS = "(?:cc|creative commons) (?:by|attribution)"
_NON_COMMERCIAL = "(?:nc|non ?commercial)"
_SHARE_ALIKE = "(?:sa|share ?alike)"
_NO_DERIVATIVES = "(?:nd|no ?deriv[a-z]*(?: works)?)"


def _version(number: str) -> str:
    number_pattern = number.replace(".0", "(?:.0)?").replace(".", r"\.")
    return rf"(?: license)?(?: either)? ?(?:v ?|version )?{number_pattern}\+?"


# Versioned license families, mapped to (name pattern, versions, terms).
_GNU = {
    "AGPL": (f"(?:gnu )?(?:agpl|affero {_GENERAL_PUBLIC})", ("3.0",), "copyleft"),
    "LGPL": (
        f"(?:gnu )?(?:lgpl|(?:lesser|library) {_GENERAL_PUBLIC})",
        ("2.1", "3.0"),
        "copyleft",
    ),
    "GPL": (f"(?:gnu )?(?:gpl|{_GENERAL_PUBLIC})", ("2.0", "3.0"), "copyleft"),
}
_CREATIVE_COMMONS = {
    "CC-BY-NC-SA": (f" {_NON_COMMERCIAL} {_SHARE_ALIKE}", "non_commercial"),
    "CC-BY-NC-ND": (f" {_NON_COMMERCIAL} {_NO_DERIVATIVES}", "non_commercial"),
    "CC-BY-NC": (f" {_NON_COMMERCIAL}", "non_commercial"),
    "CC-BY-SA": (f" {_SHARE_ALIKE}", "copyleft"),
    "CC-BY-ND": (f" {_NO_DERIVATIVES}", "no_derivatives"),
    "CC-BY": ("", "permissive"),
}
_NO_MORE_CONDITIONS = f"(?! (?:{_NON_COMMERCIAL}|{_SHARE_ALIKE}|{_NO_DERIVATIVES}) )"
_FAMILIES = {
    **_GNU,
    **{
        name: (
            _COMMONS + conditions + _NO_MORE_CONDITIONS,
            ("2.0", "3.0", "4.0"),
            terms,
        )
        for name, (conditions, terms) in _CREATIVE_COMMONS.items()
    },
    "Apache": ("apache(?: software)?", ("1.1", "2.0"), "permissive"),
    "MPL": ("(?:mpl|mozilla public)", ("1.1", "2.0"), "copyleft"),
    "EPL": ("(?:epl|eclipse public)", ("1.0", "2.0"), "copyleft"),
}

# Every license that a grant can name, mapped to (name pattern, terms). The unversioned family name
# is used for grants without a recognized version.
_NAMES = {
    **{
        f"{family}-{version}": (pattern + _version(version), terms)
        for family, (pattern, versions, terms) in _FAMILIES.items()
        for version in versions
    },
    **{
        family: (f"(?>{pattern})(?!(?:{'|'.join(map(_version, versions))}) )", terms)
        for family, (pattern, versions, terms) in _FAMILIES.items()
    },
    "MIT": ("(?:mit|expat)", "permissive"),
    "ISC": ("isc", "permissive"),
    "Zlib": ("zlib", "permissive"),
    "BSL-1.0": (r"(?:boost software license|bsl 1\.0)", "permissive"),
    "BSD-2-Clause": ("(?:bsd 2 clause|(?:2 clause|simplified) bsd)", "permissive"),
    "BSD-3-Clause": (
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
        "permissive",
    ),
    "BSD": ("bsd(?! [23] clause)", "permissive"),
    "CC0-1.0": ("(?:cc0|(?:cc|creative commons) (?:zero|cc0))", "public_domain"),
    "Unlicense": ("unlicense", "public_domain"),
}

# Patterns for sentences that name their license. Only evaluated when ANY_GRANT matches.
ANY_GRANT = _GRANT
GRANTS = {f"grant:{name}": _GRANT + pattern for name, (pattern, _) in _NAMES.items()}

# Key phrases that identify the other sentences in license texts and headers.
CLAUSES = {
    "copyright": "copyright(?: c)? (?:19|20)[0-9][0-9]",
    "rights_reserved": "all rights reserved",
    "or_later": r"(?:any later version|or later|[al]?gpl ?v?[0-9.]+\+)",
    "public_domain": "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "unencumbered": "this is free and unencumbered software",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining",
    "mit_notice": r"this permission notice (?:\S+ ){0,5}?shall be included in all copies",
    "isc_permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd_permission": "redistribution and use in source and binary forms",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features",
    "bsd_endorsement": "be used to endorse or promote products",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "zlib_altered": "altered source versions must be plainly marked",
    "zlib_notice": "this notice may not be removed or altered",
    "apache_compliance": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_details": "see the license for the specific language governing",
    "gnu_no_warranty": "is distributed in the hope that it will be useful",
    "gnu_details": r"see the gnu (?:\S+ )?general public license for more details",
    "gnu_copy": "you should have received a copy of the gnu",
    "as_is": r"(?:provided|distributed) (?:\S+ ){0,10}?as is",
    "no_liability": r"in no event (?:shall|will) (?:\S+ ){1,12}?liable",
}

_DISCLAIMER = ("as_is?", "no_liability?")
_BSD = ("bsd_permission", "bsd_source", "bsd_binary")
_APACHE_HEADER = ("apache_compliance?", "apache_copy?", "as_is?", "apache_details?")
_GNU_HEADER = ("gnu_no_warranty?", "gnu_details?", "gnu_copy?")

# Rules apply in order and consume the sentences they match, so longer overlapping rules go first.
_GRANTING_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD, "bsd_advertising", "bsd_endorsement", *_DISCLAIMER),
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_endorsement", *_DISCLAIMER)),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD, *_DISCLAIMER)),
    LicenseRule("MIT", "permissive", ("mit_permission", "mit_notice", *_DISCLAIMER)),
    LicenseRule("ISC", "permissive", ("isc_permission", "as_is", "no_liability?")),
    LicenseRule(
        "Zlib",
        "permissive",
        ("zlib_permission", "zlib_origin", "zlib_altered", "zlib_notice"),
    ),
    LicenseRule("Unlicense", "public_domain", ("unencumbered", "public_domain")),
    LicenseRule("Apache-2.0", "permissive", ("grant:Apache-2.0", *_APACHE_HEADER)),
    *(
        LicenseRule(
            f"{name}-{version}-{scope}",
            terms,
            (f"grant:{name}-{version}", *extra_steps, *_GNU_HEADER),
        )
        for name, (_, versions, terms) in _GNU.items()
        for version in versions
        for scope, extra_steps in (("or-later", ["or_later"]), ("only", []))
    ),
    *(
        LicenseRule(name, terms, (f"grant:{name}",))
        for name, (_, terms) in _NAMES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
)

# "All rights reserved" between a copyright line and a license is just header boilerplate.
_HEADER = "copyright rights_reserved?"
RULES = (
    *(rule._replace(sentences=(_HEADER, *rule.sentences)) for rule in _GRANTING_RULES),
    LicenseRule("All-Rights-Reserved", "reserved", ("rights_reserved",)),
)
