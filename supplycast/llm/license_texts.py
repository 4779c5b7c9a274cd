"""Built-in licence definitions: licence texts, file headers and one-line notices."""

from __future__ import annotations

from collections.abc import Iterator

# Categories of licence terms, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "copyleft",
    "non-commercial",
    "restricted",
    "proprietary",
)

# Category for a licence with an additional custom restriction.
RESTRICTED = "restricted"

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# SPDX identifier -> (terms, aliases used in notices).
LICENSES = {
    "0BSD": ("permissive", ["BSD Zero Clause License"]),
    "AGPL-3.0": (
        "copyleft",
        ["GNU Affero General Public License, version 3", "AGPLv3", "AGPL-3.0-or-later"],
    ),
    "Apache-2.0": ("permissive", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "Artistic-1.0-Perl": ("copyleft", ["Perl Artistic License"]),
    "BSD-2-Clause": ("permissive", ["2-Clause BSD License", "Simplified BSD License"]),
    "BSD-3-Clause": ("permissive", ["3-Clause BSD License", "New BSD License"]),
    "CC-BY-4.0": (
        "permissive",
        ["Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    ),
    "CC0-1.0": ("public-domain", ["CC0", "CC0 1.0 Universal"]),
    "GFDL-1.2": ("copyleft", ["GNU Free Documentation License, version 1.2"]),
    "GFDL-1.3": ("copyleft", ["GNU Free Documentation License, version 1.3"]),
    "GPL-1.0": ("copyleft", ["GNU General Public License, version 1"]),
    "GPL-2.0": (
        "copyleft",
        [
            "GNU General Public License, version 2",
            "GPLv2",
            "GPL-2.0-only",
            "GPL-2.0-or-later",
        ],
    ),
    "GPL-3.0": (
        "copyleft",
        [
            "GNU General Public License, version 3",
            "GPLv3",
            "GPL-3.0-only",
            "GPL-3.0-or-later",
        ],
    ),
    "ISC": ("permissive", []),
    "LGPL-2.0": ("copyleft", ["GNU Library General Public License, version 2"]),
    "LGPL-2.1": (
        "copyleft",
        ["GNU Lesser General Public License, version 2.1", "LGPL-2.1-or-later"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["GNU Lesser General Public License, version 3", "LGPLv3", "LGPL-3.0-or-later"],
    ),
    "MIT": ("permissive", ["Expat License"]),
    "MPL-1.1": ("copyleft", ["Mozilla Public License, Version 1.1"]),
    "MPL-2.0": (
        "copyleft",
        ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    ),
    "Unlicense": ("public-domain", []),
}

# Templates for common one-line licence notices.
NOTICES = (
    "Licensed under {}",
    "Licensed under the {}",
    "Licensed under the terms of the {}",
    "Released under {}",
    "Released under the {}",
    "Distributed under the {}",
    "Distributed under the terms of the {}",
    "This work is licensed under {}",
    "This work is licensed under a {}",
    "This work is licensed under the {}",
    "This project is licensed under the {}",
    "This software is licensed under the {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Published texts of the short licences and standard file headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_OPENING = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or
as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright
interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the
detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of
all present and future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE
LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <https://unlicense.org>"""

TEXTS = {
    "0BSD": [_ISC.format("")],
    "AGPL-3.0": [_GNU_OPENING.format("Affero General", 3)],
    "Apache-2.0": [_APACHE_HEADER],
    "BSD-2-Clause": [_BSD.format("")],
    "BSD-3-Clause": [_BSD.format(_BSD_THIRD_CLAUSE)],
    "GPL-2.0": [_GNU_OPENING.format("General", 2)],
    "GPL-3.0": [_GNU_OPENING.format("General", 3)],
    "ISC": [_ISC.format(_ISC_CONDITION)],
    "LGPL-2.1": [
        _GNU_OPENING.format("Lesser General", 2.1).replace("program", "library")
    ],
    "LGPL-3.0": [_GNU_OPENING.format("Lesser General", 3)],
    "MIT": [_MIT],
    "MPL-2.0": [_MPL_HEADER],
    "Unlicense": [_UNLICENSE],
}

# Precomputed (identifier, first canonical word, word count, digest) for the published texts of the long licences.
# Where a licence appears twice, the shorter variant omits the appendix on how to apply it.
LONG_TEXTS = (
    (
        "Apache-2.0",
        "apache",
        1588,
        "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2",
    ),
    (
        "Apache-2.0",
        "apache",
        1417,
        "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe",
    ),
    (
        "Artistic-1.0-Perl",
        "the",
        965,
        "4834e699353522cfb463bd8b374752ecf02156bb3f5dfb53d0edb502a112a651",
    ),
    (
        "BSD-3-Clause",
        "all",
        214,
        "ed0104d130ef02966836b3c8fb16c58ca9a91d49ed78ed3281531b463296f124",
    ),
    (
        "CC0-1.0",
        "creative",
        1083,
        "adf75bc38a3fbbdcbadda90b262623acbb176db40d4de0538e4bddaa4c7f8d2a",
    ),
    (
        "GFDL-1.2",
        "gnu",
        3304,
        "f48e356f25fcd212122463ee8f7893f9f8067df767a6755dba15c164d5912553",
    ),
    (
        "GFDL-1.3",
        "gnu",
        3718,
        "78c6e766f112b428d1444954bc97e24751afbfd4a0b42e196c687dcbeb063733",
    ),
    (
        "GPL-1.0",
        "gnu",
        2048,
        "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746",
    ),
    (
        "GPL-1.0",
        "gnu",
        1622,
        "0460830f1601ab5f615dd93818221b48820590af661686bdf540c70fe3d696a4",
    ),
    (
        "GPL-2.0",
        "gnu",
        2955,
        "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee",
    ),
    (
        "GPL-2.0",
        "gnu",
        2484,
        "80edaf5771a2ca5e7df6a5c023beb15391e60cf1bbae81a82600bb184fecef39",
    ),
    (
        "GPL-3.0",
        "gnu",
        5649,
        "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64",
    ),
    (
        "GPL-3.0",
        "gnu",
        5206,
        "8c24ccf35998bd73317aa0801f6e6cbd865514baf55f246a48a8e890d1abc3d1",
    ),
    (
        "LGPL-2.0",
        "gnu",
        4173,
        "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2",
    ),
    (
        "LGPL-2.0",
        "gnu",
        3838,
        "2894b2cb46a2c83844eec54a57337498c55bc0779fe2dbdd14bc94a567a3c32e",
    ),
    (
        "LGPL-2.1",
        "gnu",
        4373,
        "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98",
    ),
    (
        "LGPL-2.1",
        "gnu",
        4037,
        "303c35384a2d8ff561e8480f4d8bc87bd79ea2d92d62ba0b24d22e2c1f88f1e3",
    ),
    (
        "LGPL-3.0",
        "gnu",
        1211,
        "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45",
    ),
    (
        "MPL-1.1",
        "mozilla",
        3761,
        "359d8e23fce3481f0ebc05ffac20e2ef99dc2d2f7983a4931cf9ac7ade8fa10a",
    ),
    (
        "MPL-2.0",
        "mozilla",
        2405,
        "2dca1486b3652fa5c4043c17f6755fcb372a3ea6a1721c5c6dcf83806278116b",
    ),
)


def iter_known_digests() -> Iterator[tuple[str, str, str, int, str]]:
    """Yield (licence, terms, first word, word count, digest) for each long licence text."""
    return (
        (spdx_id, LICENSES[spdx_id][0], *digest_fields)
        for spdx_id, *digest_fields in LONG_TEXTS
    )


def iter_known_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield (licence, terms, text) for each built-in notice, and for each licence text with and without a title."""
    yield ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved."
    for spdx_id, (terms, aliases) in LICENSES.items():
        title = f"{spdx_id} License"
        notices = [
            template.format(name)
            for template in NOTICES
            for name in (spdx_id, title, *aliases)
        ]
        headings = ("", title, f"The {title} ({spdx_id})")
        texts = [
            f"{heading}\n\n{text}"
            for heading in headings
            for text in TEXTS.get(spdx_id, [])
        ]
        yield from ((spdx_id, terms, text) for text in notices + texts)
