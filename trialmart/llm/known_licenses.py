"""Reference data for the default license catalogue: license terms, texts and standard notices."""

from collections.abc import Iterator
from itertools import product

# SPDX identifiers grouped by license terms, from least to most restrictive.
LICENSES_BY_TERMS = {
    "public_domain": ("0BSD", "CC0-1.0", "Unlicense"),
    "permissive": (
        "Apache-2.0",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "CC-BY-4.0",
        "ISC",
        "MIT",
        "Zlib",
    ),
    "weak_copyleft": (
        "Artistic-1.0-Perl",
        "LGPL-2.0",
        "LGPL-2.1",
        "LGPL-3.0",
        "MPL-1.1",
        "MPL-2.0",
    ),
    "copyleft": (
        "AGPL-3.0",
        "CC-BY-SA-4.0",
        "GFDL-1.2",
        "GFDL-1.3",
        "GPL-1.0",
        "GPL-2.0",
        "GPL-3.0",
    ),
    "no_derivatives": ("CC-BY-ND-4.0",),
    "noncommercial": ("CC-BY-NC-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0"),
    "proprietary": ("LicenseRef-All-Rights-Reserved",),
}

# Precomputed `licenses.canonical_digest` values for the published texts of the long licenses.
LICENSE_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "Artistic-1.0-Perl": "a39214726c05f47d077916b533faf652733fc2d88e8e742a45d26457427c43fe",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0": "7322acc694eca8d3f7afe8d8217075356a4a367594faa308e0173f8548438a49",
    "GPL-2.0": "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273",
    "GPL-3.0": "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64",
    "LGPL-2.0": "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    "LGPL-2.1": "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "0681c93d88621f00c0fd4af9e1a2cbc5561de76df757c144199d57a7baf7a2ce",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{proviso}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_CLAUSES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
    " following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution.",
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission.",
)

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to
alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.
If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is
not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original
software.
3. This notice may not be removed or altered from any source distribution.
"""

# The opening paragraphs of the standard file headers.
_LICENSE_HEADERS = {
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except'
    " in compliance with the License. You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the"
    " MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}
_GNU_HEADER = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published"
    " by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)

# Full name of each license family, which notices may use instead of its identifier.
_LICENSE_NAMES = {
    "AGPL": "GNU Affero General Public License",
    "Apache": "Apache License",
    "GFDL": "GNU Free Documentation License",
    "GPL": "GNU General Public License",
    "LGPL": "GNU Lesser General Public License",
    "MPL": "Mozilla Public License",
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _iter_full_license_texts() -> Iterator[tuple[str, str]]:
    yield from {
        "MIT": _MIT,
        "ISC": _ISC.format(proviso=_ISC_CONDITION),
        "0BSD": _ISC.format(proviso=""),
    }.items()
    yield "Zlib", _ZLIB
    for num_clauses, bullet in product((2, 3), ("{}.", "*")):
        clauses = (
            f"{bullet.format(number)} {clause}"
            for number, clause in enumerate(_BSD_CLAUSES[:num_clauses], start=1)
        )
        yield f"BSD-{num_clauses}-Clause", _BSD.format(clauses="\n".join(clauses))


def texts() -> Iterator[tuple[str, str]]:
    """Yield (license ID, text) pairs for the short licenses, with and without a title, and for standard headers."""
    for license_id, text in _iter_full_license_texts():
        for title in ("", "{0} License", "The {0} License", "The {0} License ({0})"):
            yield license_id, title.format(license_id) + text
    yield from _LICENSE_HEADERS.items()
    for license_id, work in product(
        ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"),
        ("program", "library"),
    ):
        family, version = license_id.removesuffix(".0").split("-")
        yield f"{license_id}-or-later", _GNU_HEADER.format(
            work=work, name=_LICENSE_NAMES[family], version=version
        )


def names() -> Iterator[tuple[str, str]]:
    """Yield (license ID, alias) pairs for the names a one-line notice may use for each license."""
    for license_id in (
        license_id for group in LICENSES_BY_TERMS.values() for license_id in group
    ):
        family, *terms, version = (
            license_id.split("-") if "-" in license_id else (license_id, "")
        )
        aliases = {license_id}
        if family in _LICENSE_NAMES:
            for name, prefix, number in product(
                (family, _LICENSE_NAMES[family]),
                ("", "v", "version"),
                (version, version[:-2]),
            ):
                if number == version or version.endswith(".0"):
                    aliases.add(f"{name} {prefix} {number}")
        elif family == "CC":
            name = f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms))} {version}"
            aliases |= {name, f"{name} International"}
        suffixes = (
            ("", "-only", "-or-later")
            if _LICENSE_NAMES.get(family, "").startswith("GNU")
            else ("",)
        )
        yield from (
            (license_id + suffix, alias + suffix)
            for alias, suffix in product(sorted(aliases), suffixes)
        )
