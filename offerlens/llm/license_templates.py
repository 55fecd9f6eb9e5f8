"""Text templates used by the license scanner, labeled with their SPDX identifiers."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. Matching ignores case, punctuation and layout in ``text``."""

    license: str
    text: str


# The published texts of the short licenses, and the standard file headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. The Software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
provided "as is" and the author disclaims all warranties with regard to this software including all implied warranties
of merchantability and fitness."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License."""

_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# The GNU licenses by family, name and version.
_GNU_LICENSES = [
    ("GPL", "General Public License", "2"),
    ("GPL", "General Public License", "3"),
    ("LGPL", "Lesser General Public License", "2.1"),
    ("LGPL", "Lesser General Public License", "3"),
    ("AGPL", "Affero General Public License", "3"),
]

# The Creative Commons licenses by code and name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

TEMPLATES = (
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("MIT", "under the MIT License"),
    LicenseTemplate("MIT", "under the terms of the MIT License"),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("ISC", "under the ISC License"),
    LicenseTemplate("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    LicenseTemplate("BSD-2-Clause", "under the BSD 2-Clause License"),
    LicenseTemplate(
        "BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"
    ),
    LicenseTemplate("BSD-3-Clause", "under the BSD 3-Clause License"),
    LicenseTemplate("Apache-2.0", _APACHE_HEADER),
    LicenseTemplate("Apache-2.0", "under the Apache License, Version 2.0"),
    LicenseTemplate("Apache-2.0", "under the Apache License 2.0"),
    LicenseTemplate("MPL-2.0", _MOZILLA_HEADER),
    LicenseTemplate("Unlicense", _UNLICENSE),
    LicenseTemplate("CC0-1.0", "CC0 1.0 Universal"),
    LicenseTemplate("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    *(
        LicenseTemplate(
            f"{family}-{float(version)}-{scope}",
            template_text.format(name=name, version=version),
        )
        for family, name, version in _GNU_LICENSES
        for scope, template_text in [
            ("only", "under the GNU {name}, version {version}"),
            ("or-later", "under the GNU {name}, version {version} or later"),
            ("or-later", _GNU_HEADER),
        ]
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", template_text)
        for code, name in _CREATIVE_COMMONS.items()
        for template_text in [f"under CC {code} 4.0", f"Creative Commons {name} 4.0"]
    ),
)

# Keyword stems for locating notices. Every template contains at least one, and they recur throughout license texts.
CUE_PATTERN = (
    "licen[cs]|copyright|rights|permi[st]|redistribut|warrant|liab|disclaim|free software|public domain"
    "|creative commons|cc[ -]by|cc0"
)

# Words that change the license when added or removed.
DECISIVE_WORDS = frozenset(
    "no not non nor neither never without except only later lesser affero commercial noncommercial nc nd sa".split()
)
