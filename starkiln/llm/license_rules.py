"""Signature rules of the license scan.

Rules match *normalised* text: lower-case words joined by single blanks (see
``license_scan``), so "Apache License, Version 2.0" reads
``apache license version 2 0``. ``BASE_PHRASES`` are exact phrases. The other
rules come from two short tables, license names and the statements that name a
license, because a name means little outside such a statement.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """One signature. A lower ``priority`` wins over a higher one on the same words."""

    label: str
    keyword: str
    pattern: str
    priority: int
    score: float


BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: label: (keyword that any match holds, pattern of the name)
NAMES = {
    "0bsd": ("bsd", r"(?:0 ?bsd|zero clause bsd)"),
    "afl-3": ("academic", r"academic free license(?: version)?(?: v?3(?: 0)?)?"),
    "agpl-3": ("gpl|affero", r"(?:gnu )?(?:agpl|affero general public license)(?: version)?(?: v?3(?: 0)?)?"),
    "apache-1.1": ("apache", r"apache(?: software)? license(?: version)? v?1 1"),
    "apache-2": ("apache", r"apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    "artistic-2": ("artistic", r"artistic license(?: version)?(?: v?2(?: 0)?)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)"),
    "bsl-1": ("boost", r"boost software license(?: version)?(?: v?1(?: 0)?)?"),
    "busl-1.1": ("business", r"business source license(?: version)?(?: v?1 1)?"),
    "cc-by": ("by|attribution", r"(?:cc by|creative commons attribution)(?: [1-4] [05])?"),
    "cc-by-nc": ("by|noncommercial|commercial", r"(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] [05])?"),
    "cc-by-nc-nd": ("nd|derivatives|derivs", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    "cc-by-nc-sa": ("sa|sharealike|alike", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] [05])?"),
    "cc-by-nd": ("nd|derivatives|derivs", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1-4] [05])?"),
    "cc-by-sa": ("sa|sharealike|alike", r"(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] [05])?"),
    "cc0-1": ("cc0|zero", r"(?:cc0(?: 1 0)?|creative commons zero)"),
    "cddl-1": ("cddl|common", r"(?:cddl|common development and distribution license)(?: version)?(?: v?1(?: [01])?)?"),
    "cecill-2.1": ("cecill", r"cecill(?: free software license)?(?: version)?(?: v?2(?: 1)?)?"),
    "cpl-1": ("common", r"common public license(?: version)?(?: v?1(?: 0)?)?"),
    "ecl-2": ("educational", r"educational community license(?: version)?(?: v?2(?: 0)?)?"),
    "epl-1": ("eclipse", r"eclipse public license(?: version)? v?1(?: 0)?"),
    "epl-2": ("eclipse", r"eclipse public license(?: version)?(?: v?2(?: 0)?)?"),
    "eupl-1.2": ("eupl|european", r"(?:eupl|european union public licen[cs]e)(?: version)?(?: v?1 2)?"),
    "gfdl-1.3": ("documentation|gfdl", r"(?:gfdl|gnu free documentation license)(?: version)?(?: v?1 [123])?"),
    "gpl-2": ("gpl|general", r"(?:gnu )?(?:gpl|general public license)(?: version)? v?2(?: 0)?"),
    "gpl-3": ("gpl|general", r"(?:gnu )?(?:gpl|general public license)(?: version)? v?3(?: 0)?"),
    "isc": ("isc", r"isc"),
    "lgpl-2.1": ("lgpl|lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version)? v?2(?: 1)?"),
    "lgpl-3": ("lgpl|lesser", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version)? v?3(?: 0)?"),
    "mit": ("mit|expat", r"(?:mit|expat)"),
    "mpl-1.1": ("mozilla|mpl", r"(?:mpl|mozilla public license)(?: version)? v?1 1"),
    "mpl-2": ("mozilla|mpl", r"(?:mpl|mozilla public license)(?: version)?(?: v?2(?: 0)?)?"),
    "ms-pl": ("microsoft", r"microsoft public license"),
    "ms-rl": ("microsoft", r"microsoft reciprocal license"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    "odbl-1": ("odbl|database", r"(?:odbl|open (?:data commons open )?database license)(?: version)?(?: v?1(?: 0)?)?"),
    "ofl-1.1": ("ofl|font", r"(?:ofl|sil open font license)(?: version)?(?: v?1 1)?"),
    "osl-3": ("open", r"open software license(?: version)?(?: v?3(?: 0)?)?"),
    "postgresql": ("postgresql", r"postgresql"),
    "psf-2": ("python", r"python software foundation license(?: version)?(?: v?2)?"),
    "sspl-1": ("sspl|server", r"(?:sspl|server side public license)(?: version)?(?: v?1)?"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "zlib": ("zlib", r"zlib"),
}

#: (statement around a name, priority, score)
STATEMENTS = [
    (r"spdx license identifier {name}", 1, 1.0),
    (r"(?:re)?licensed under (?:the )?(?:terms of the )?{name}(?: licen[cs]e)?", 2, 0.95),
    (r"(?:released|distributed|available|published|provided|made available) under (?:the )?(?:terms of the )?{name}(?: licen[cs]e)?", 3, 0.9),
    (r"(?:subject to|governed by|covered by) (?:the )?(?:terms of the )?{name}(?: licen[cs]e)?", 4, 0.85),
    (r"licen[cs]e {name}", 5, 0.8),
    (r"(?:the )?{name} licen[cs]e", 6, 0.7),
]

#: Statements that settle the terms without naming a license: (label, keyword, pattern, priority, score)
NOTICES = [
    ("mit", "granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1, 1.0),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose", 1, 1.0),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 1, 0.95),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 1, 1.0),
    ("public-domain", "domain", r"(?:in|into|to) the public domain", 6, 0.7),
    ("proprietary", "reserved", r"all rights reserved", 7, 0.4),
    ("proprietary", "confidential", r"confidential and proprietary", 5, 0.7),
]


def signature_rules() -> list[Rule]:
    """Every rule but the base phrases, ordered by priority."""
    named = [
        Rule(label, keyword, statement.format(name=name), priority, score)
        for label, (keyword, name) in NAMES.items()
        for statement, priority, score in STATEMENTS
    ]
    return sorted(named + [Rule(*notice) for notice in NOTICES], key=lambda rule: rule.priority)
