"""Built-in licence texts and standard notices that licence scans use by default."""

from collections.abc import Iterator
from itertools import product

# Sections of the BSD licences.
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

# Texts of short, widely used licences, keyed by SPDX identifier, without title or copyright line.
_FULL_TEXTS = {
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
}

# Templates for the optional title above a licence text.
_TITLES = ("", "{0} License", "The {0} License", "The {0} License ({0})")

# Long standard licences as (identifier, opening, length, digest), computed by ``licence_digests``
# from the published text. Where a licence has two entries, the shorter one omits the appendix.
LONG_TEXTS = (
    (
        "Apache-2.0",
        "apachelicens",
        7_441,
        "b09e48379efb3bf53c5c950d904ebea346e7e8f0320a4d6db6406eebdc0fe1e9",
    ),
    (
        "Apache-2.0",
        "apachelicens",
        8_286,
        "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    ),
    (
        "CC0-1.0",
        "creativecomm",
        5_605,
        "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    ),
    (
        "GFDL-1.2",
        "gnufreedocum",
        16_264,
        "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    ),
    (
        "GFDL-1.3",
        "gnufreedocum",
        18_282,
        "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    ),
    (
        "GPL-1.0",
        "gnugeneralpu",
        9_671,
        "0e2722251bddbdbeea490a0df5098369c3dc26dd08b6daab249d63ed22fd0018",
    ),
    (
        "GPL-2.0",
        "gnugeneralpu",
        11_980,
        "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
    ),
    (
        "GPL-2.0",
        "gnugeneralpu",
        14_115,
        "98679ad8fff192f56b51aed909017124640f0ca06213c546a6100aeef377e571",
    ),
    (
        "GPL-3.0",
        "gnugeneralpu",
        25_727,
        "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42",
    ),
    (
        "GPL-3.0",
        "gnugeneralpu",
        27_694,
        "c3e387dc080dd7b0d59f128af2a027bc69b031a629faa8def6d2a3516d2c5f77",
    ),
    (
        "LGPL-2.0",
        "gnulibraryge",
        19_929,
        "f62dd3f57d2677b01d5d16a02285206a89d25a40d1f8b41f48f3a27ff355ba62",
    ),
    (
        "LGPL-2.1",
        "gnulessergen",
        19_301,
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
    ),
    (
        "LGPL-2.1",
        "gnulessergen",
        20_815,
        "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
    ),
    (
        "LGPL-3.0",
        "gnulessergen",
        5_874,
        "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    ),
    (
        "MPL-1.1",
        "mozillapubli",
        18_650,
        "4baa0fea698a09c914d2fb712a118c58e38adf0a62124a1a107094138837e843",
    ),
    (
        "MPL-2.0",
        "mozillapubli",
        11_917,
        "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
    ),
)

# Notices that appear as a standalone paragraph or line.
_NOTICES = (
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Licence families as (identifier prefix, common names, versions).
_FAMILIES = (
    ("Apache", ("Apache License",), ("1.1", "2.0")),
    ("GPL", ("GNU General Public License", "GNU GPL"), ("2.0", "3.0")),
    ("LGPL", ("GNU Lesser General Public License", "GNU LGPL"), ("2.1", "3.0")),
    ("AGPL", ("GNU Affero General Public License", "GNU AGPL"), ("3.0",)),
    ("GFDL", ("GNU Free Documentation License",), ("1.2", "1.3")),
    ("MPL", ("Mozilla Public License",), ("1.1", "2.0")),
    ("EPL", ("Eclipse Public License",), ("1.0", "2.0")),
    ("CC0", ("Creative Commons Zero",), ("1.0",)),
)
# Families whose current SPDX identifiers take an "-only" or "-or-later" suffix.
_GNU_FAMILIES = ("GPL", "LGPL", "AGPL", "GFDL")
_UNVERSIONED = ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib", "Unlicense")
_CC_USE_TERMS = {"": "", "-NC": " NonCommercial"}
_CC_DERIVATIVE_TERMS = {"": "", "-SA": " ShareAlike", "-ND": " NoDerivatives"}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Templates for sentences that grant a licence by name.
_GRANT_TEMPLATES = (
    "License: {}",
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is licensed under {}",
    "Text is available under {}",
)
_MENTION_TEMPLATES = (
    "{}",
    "the {}",
    "the {} License",
    "a {} License",
    "a {} International License",
)


def _iter_licence_names() -> Iterator[tuple[str, str]]:
    yield from ((licence, licence) for licence in _UNVERSIONED)
    for use, derivative, version in product(
        _CC_USE_TERMS, _CC_DERIVATIVE_TERMS, _CC_VERSIONS
    ):
        licence = f"CC-BY{use}{derivative}-{version}"
        terms = _CC_USE_TERMS[use] + _CC_DERIVATIVE_TERMS[derivative]
        yield licence, licence
        yield licence, f"Creative Commons Attribution{terms} {version}"
    for family, names, versions in _FAMILIES:
        for name, version, prefix in product(
            (family, *names), versions, ("", "v", "version ")
        ):
            for number in sorted({version, version.removesuffix(".0")}):
                yield f"{family}-{version}", f"{name} {prefix}{number}"


def standard_licences() -> Iterator[tuple[str, str]]:
    """Yield (identifier, text) pairs for the built-in licence texts, notices and grants."""
    for licence, text in _FULL_TEXTS.items():
        yield from ((licence, title.format(licence) + text) for title in _TITLES)
    yield from _NOTICES
    names = list(_iter_licence_names())
    for licence in dict(names):
        yield licence, f"SPDX-License-Identifier: {licence}"
        if licence.startswith(_GNU_FAMILIES):
            for variant in (f"{licence}-only", f"{licence}-or-later"):
                yield variant, f"SPDX-License-Identifier: {variant}"
                yield from (
                    (variant, grant.format(variant)) for grant in _GRANT_TEMPLATES
                )
    for (licence, name), grant, mention in product(
        names, _GRANT_TEMPLATES, _MENTION_TEMPLATES
    ):
        yield licence, grant.format(mention.format(name))
