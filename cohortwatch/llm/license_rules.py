"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences."""

from typing import NamedTuple

# Sentences without any of these keywords are skipped, so the patterns below only match sentences that contain one.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "warrant",
    "redistribut",
    "endorse",
    "domain",
    "creative",
)

_GRANT_PREFIX = r"(?:licensed|released|distributed|available|published|provided|modify it) under (?:the terms of )?(?:the |a )?"
_VERSION = (
    r"(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_CC = r"(?:licensed under (?:the |a )?cc by|creative commons attribution)"
_NON_COMMERCIAL = r" (?:nc|non ?commercial)"
_NO_DERIVATIVES = r" (?:nd|no ?deriv(?:s|atives))"
_SHARE_ALIKE = r" (?:sa|share ?alike)"


def _build_gnu_pattern(variant: str, abbreviation: str, version: str = "") -> str:
    name_pattern = rf"{_GRANT_PREFIX}gnu {variant}general public license|(?:licensed under (?:the )?(?:gnu )?|license identifier ){abbreviation}"
    return (
        f"(?:{name_pattern}){_VERSION}{version}" if version else f"(?:{name_pattern})"
    )


def _build_named_license_pattern(name: str) -> str:
    return rf"{_GRANT_PREFIX}{name} license|licensed under (?:the )?{name}|license identifier {name}"


# Maps sentence ids to regexes over normalised text (lowercase letters, digits and single spaces). If several
# patterns match at the same position, the first takes precedence.
SENTENCE_PATTERNS = {
    "cc_by_nc_nd": _CC + _NON_COMMERCIAL + _NO_DERIVATIVES,
    "cc_by_nc_sa": _CC + _NON_COMMERCIAL + _SHARE_ALIKE,
    "cc_by_nc_4": _CC + _NON_COMMERCIAL + " 4 0",
    "cc_by_nc": _CC + _NON_COMMERCIAL,
    "cc_by_nd": _CC + _NO_DERIVATIVES,
    "cc_by_sa_4": _CC + _SHARE_ALIKE + " 4 0",
    "cc_by_sa": _CC + _SHARE_ALIKE,
    "cc_by_4": _CC + " 4 0",
    "cc_by": _CC,
    "cc0": _build_named_license_pattern("cc0") + "|creative commons (?:zero|cc0)",
    "agpl_3": _build_gnu_pattern("affero ", "agpl", "3"),
    "lgpl_3": _build_gnu_pattern("(?:lesser|library) ", "lgpl", "3"),
    "lgpl_2_1": _build_gnu_pattern("(?:lesser|library) ", "lgpl", "2 1"),
    "gpl_3": _build_gnu_pattern("", "gpl", "3"),
    "gpl_2": _build_gnu_pattern("", "gpl", "2"),
    "gpl": _build_gnu_pattern("", "gpl"),
    "or_later": r"of the license or at your option any later version",
    "mpl_2": r"terms of the mozilla public license v(?:ersion)? 2 0|"
    + _build_named_license_pattern("mpl 2 0"),
    "apache_2": _GRANT_PREFIX
    + r"apache license (?:version |v ?)?2 0|"
    + _build_named_license_pattern("apache 2 0"),
    "mit_name": _build_named_license_pattern("mit"),
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee",
    "isc_warranty": r"the authors? disclaims? all warranties",
    "bsd_3_name": _build_named_license_pattern("bsd 3 clause"),
    "bsd_2_name": _build_named_license_pattern("bsd 2 clause"),
    "bsd_grant": r"redistribution and use in source and binary forms",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_endorse": r"be used to endorse or promote products",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    "reserved": r"all rights reserved",
}


class LicenseRule(NamedTuple):
    """A rule that detects a licence when the given sentence ids appear in sequence."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Rules are applied in order, most restrictive first. A match consumes its sentences, so a longer rule must precede
# any rule it contains. "All rights reserved" comes last because many open licences begin with that sentence.
LICENSE_RULES = (
    LicenseRule("CC-BY-NC-ND", "non_commercial", ("cc_by_nc_nd",)),
    LicenseRule("CC-BY-NC-SA", "non_commercial", ("cc_by_nc_sa",)),
    LicenseRule("CC-BY-NC-4.0", "non_commercial", ("cc_by_nc_4",)),
    LicenseRule("CC-BY-NC", "non_commercial", ("cc_by_nc",)),
    LicenseRule("CC-BY-ND", "no_derivatives", ("cc_by_nd",)),
    LicenseRule("AGPL-3.0-or-later", "copyleft", ("agpl_3", "or_later")),
    LicenseRule("AGPL-3.0", "copyleft", ("agpl_3",)),
    LicenseRule("GPL-3.0-or-later", "copyleft", ("gpl_3", "or_later")),
    LicenseRule("GPL-3.0", "copyleft", ("gpl_3",)),
    LicenseRule("GPL-2.0-or-later", "copyleft", ("gpl_2", "or_later")),
    LicenseRule("GPL-2.0", "copyleft", ("gpl_2",)),
    LicenseRule("GPL", "copyleft", ("gpl",)),
    LicenseRule("CC-BY-SA-4.0", "copyleft", ("cc_by_sa_4",)),
    LicenseRule("CC-BY-SA", "copyleft", ("cc_by_sa",)),
    LicenseRule("LGPL-3.0", "weak_copyleft", ("lgpl_3",)),
    LicenseRule("LGPL-2.1", "weak_copyleft", ("lgpl_2_1",)),
    LicenseRule("MPL-2.0", "weak_copyleft", ("mpl_2",)),
    LicenseRule("CC-BY-4.0", "permissive", ("cc_by_4",)),
    LicenseRule("CC-BY", "permissive", ("cc_by",)),
    LicenseRule("Apache-2.0", "permissive", ("apache_2",)),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorse"),
    ),
    LicenseRule("BSD-3-Clause", "permissive", ("bsd_3_name",)),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenseRule("BSD-2-Clause", "permissive", ("bsd_2_name",)),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("MIT", "permissive", ("mit_name",)),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_warranty")),
    LicenseRule("CC0-1.0", "public_domain", ("cc0",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense",)),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("reserved",)),
)
