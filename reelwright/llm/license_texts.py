"""Built-in reference licences for the licence scan, by SPDX identifier."""

from itertools import product

_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_NO_ENDORSEMENT = """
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

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted
"""

_ISC_CONDITION = """
provided that the above copyright notice and this permission notice appear in all copies.
"""

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

# Full texts of short licences, plus the standard Apache-2.0 header.
LICENSE_TEXTS = {
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "MIT": _MIT,
}

# Digests of long licences, precomputed from their official texts with ``license_digests``.
# Apache-2.0 also has variants without its appendix and without its end-of-terms line.
LICENSE_DIGESTS = {
    "e961d19e170c9587a2d9801a7659562f465092fdb7891f9e970b1a9cc37a10d6": "Apache-2.0",
    "23872cbdb2df4fd14b60c9cb73418bbfa538d94c9c0f817ef6769225f7b87988": "Apache-2.0",
    "7be7accb7608ba6a9a0474c1cdb2a4f8b49e3c2a3d04d58acb01847205ee07c3": "Apache-2.0",
    "983e254ef8ba41784ab3ab852968114cdd12e89682b95ff97771c3226b1083c0": "Artistic-1.0-Perl",
    "948b28c1a669820041428a2de8df1b47e4a7d759650b5dc7d186e3d0e8f35c7c": "CC0-1.0",
    "26f04845aa64c46dfca29949be061945edce52a394e69c1a9e1f5f26f71a3c57": "GFDL-1.2",
    "8ce9d78cc79822020fa821b766670a0b150318ec225a08f2ff475cb20a1ce681": "GFDL-1.3",
    "c0b2d028c2d85586103787bf865e46017f9939c09356567b97a3ddac6031985c": "GPL-1.0",
    "a644eeaae42a577660935a83bacbb7d92973bf9a456810c74b2a434d294efcf1": "GPL-2.0",
    "c02810b9cba3acdeebc3d89f184aa4ce5b79fce2e470a842a4f2e033213a5e29": "GPL-3.0",
    "e8650954519afb261a69495834f02bfdca29f68b33026cc908947e4c2c2a8ac2": "LGPL-2.0",
    "dcf68c6c50b14875d31a8b46c8af3aca7181916ade3a56c95124216fed44520a": "LGPL-2.1",
    "a50d3fb9b4c0b6decf39ea3892d8e3ec523a3a11b0a132d1bb6ce92374c4793c": "LGPL-3.0",
    "299fc66a1a884e032234a6e97ec92dd80bd1b4c0df7ef212ff2393a5ab94705f": "MPL-1.1",
    "3f154e895aa8c37304011daa0a22388416a14a93c2bc126d33e597965d5f11b1": "MPL-2.0",
}

# Aliases used in prose for each SPDX identifier.
LICENSE_NAMES = {
    "0BSD": ["BSD Zero Clause", "Zero-Clause BSD"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache Software License 2.0",
    ],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}

RIGHTS_RESERVED = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")

_NOTICE_PREFIXES = ["Licensed under", "Released under", "This work is licensed under"]


def list_license_variants() -> list[tuple[str, str]]:
    """Return ``(identifier, text)`` pairs for titled and untitled licences and one-line notices."""
    variants = [RIGHTS_RESERVED, *LICENSE_TEXTS.items()]
    for identifier, aliases in LICENSE_NAMES.items():
        variants.append((identifier, f"SPDX-License-Identifier: {identifier}"))
        for parts in product(["", "a", "the"], [identifier, *aliases], ["", "License"]):
            title = " ".join(parts)
            variants += [
                (identifier, f"{prefix} {title}") for prefix in _NOTICE_PREFIXES
            ]
            if identifier in LICENSE_TEXTS:
                variants.append((identifier, title + LICENSE_TEXTS[identifier]))
    return variants
