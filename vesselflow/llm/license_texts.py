"""Public licence texts, standard headers and one-line notices, keyed by SPDX identifier."""

from collections.abc import Iterator
from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR
THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted"""

_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may
be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/."""

FULL_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": f"{_BSD_GRANT}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_GRANT}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"{_ISC_GRANT}, {_ISC_CONDITION}.\n\n{_ISC_DISCLAIMER}",
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA_HEADER,
}

# Canonical digests of long licences, from ``licenses.compute_license_digests`` on the published texts. A second
# entry covers the same text up to "END OF TERMS AND CONDITIONS", since copies often omit the appendix.
LONG_TEXT_DIGESTS = (
    ("Apache-2.0", "0749610a78259d76009a76118733627086b1b11e7443e83d06f0a3fa9aca5d95"),
    ("Apache-2.0", "a7c807bfdc58531154e513c1ee428b4831125fc73c75412a5256fe1b3b1e37d1"),
    (
        "Artistic-1.0-Perl",
        "e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c",
    ),
    ("CC0-1.0", "aba1398113b53ba127892a07baa6b41f6cfe0439ee508dc0ced350d5e6e0f1fa"),
    ("GFDL-1.2", "bb7062759ff930466c05e337db80133b493bf29c7b89e8ef218edae09db8ebef"),
    ("GFDL-1.3", "a20d2b52f5491c175f0f9b0098e402f73f3bab155b04ee5157de5d7758767611"),
    ("GPL-1.0", "b9137337ed5a8dfd98e79769ae02ed70a8204d663d26cdf8f27b98deacbea7d2"),
    ("GPL-1.0", "43a2aede284c1490d2525de198f986a7a7048c28b67de3f56e8cad940e53a245"),
    ("GPL-2.0", "8b138a773c38c52fde763521cd3a56b92ab109bb12bdeff577371d8becf4ca02"),
    ("GPL-2.0", "d8cea4d4f2876529460ef4f8e5c5a0eec1882c02e89c8d3a55f479d427a08acc"),
    ("GPL-3.0", "527828c5dc784fd6eee7c11259da97323b900e509a03eb153ce0b1c600b54a80"),
    ("GPL-3.0", "77c8e668ab8b8e49b2b158e0ceb378360b47c895695321ec310503791f0418be"),
    ("LGPL-2.0", "a8c68c146edace0ba39a1cfd62a515dec3b6e4463c506896efd50c0f2c513510"),
    ("LGPL-2.0", "8c4c8e6b295f20556cc0d2ba4e2515eaeb128a58a932bcbe2a6ba36cbbdfcdb2"),
    ("LGPL-2.1", "ee9b76cea32c902fd70e3018c492245e78f05227ed5745dc8adecb658d5e792f"),
    ("LGPL-2.1", "b5b7f0e53b5d0cb31166db6eec298f0b28e1ec7da63eea32aec6d5e74df8b516"),
    ("LGPL-3.0", "3fd8c609ab9d50abd8cf8a51de58489cc08be69be96b0cae8e720ee4670ed12a"),
    ("MPL-1.1", "9c6cd3a9f79aee184bdae428d355d2a800e91cb7e32214036a79f6c38792c594"),
    ("MPL-2.0", "52f2e9622ac8e81625bc9fcdb095f6651f7fddc2cf72a2e2ace7d1da5367f5e5"),
)

# Licence names used in notices, in addition to the SPDX identifier.
LICENSE_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "BSD-2-Clause": "Simplified BSD License",
    "BSD-3-Clause": "New BSD License",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "Unlicense": "Unlicense",
}

# The full name and versions of each licence family.
LICENSE_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["2.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["2.0"]),
}

# Phrases that precede the licence name in a notice.
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def iter_known_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every full text, with and without a title, and for every notice."""
    for license_id, body in FULL_TEXTS.items():
        for title in (
            "",
            f"{license_id} License",
            f"The {license_id} License ({license_id})",
        ):
            yield license_id, f"{title}\n\n{body}"
    for license_id, names in _iter_name_variants():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        names = dict.fromkeys([license_id, f"{license_id} License", *names])
        for parts in product(NOTICE_SUBJECTS, NOTICE_VERBS, ("", "the"), names):
            yield license_id, " ".join(parts)


def _iter_name_variants() -> Iterator[tuple[str, list[str]]]:
    for license_id, name in LICENSE_NAMES.items():
        yield license_id, [name]
    for family, (name, versions) in LICENSE_FAMILIES.items():
        for version in versions:
            numbers = (version, version.removesuffix(".0"))
            yield f"{family}-{version}", [
                f"{name} {prefix}{n}"
                for prefix in ("", "v", "version ")
                for n in numbers
            ]
