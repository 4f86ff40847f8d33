"""Built-in reference texts for license scanning: full license texts, file headers and one-line notices.

Licenses are named by their SPDX identifiers. Long license texts are stored as files in ``long_licenses``.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from itertools import product

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The appendix after this marker only explains how to apply the license, and copies often omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Paragraphs shared by several licenses.
_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so"""
_MIT_CONDITION = """, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""
_MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies."
_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_GRANT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

# Full texts of short licenses, and the standard file headers of long ones.
TEXTS = {
    "MIT": _MIT_GRANT + _MIT_CONDITION + _MIT_DISCLAIMER,
    "MIT-0": _MIT_GRANT + _MIT_DISCLAIMER,
    "ISC": _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER,
    "0BSD": _ISC_GRANT + _ISC_DISCLAIMER,
    "BSD-2-Clause": _BSD_GRANT + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_GRANT + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}

# License aliases used in prose, in addition to the SPDX identifiers.
_NAMES = {
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MIT-0": ("MIT No Attribution",),
    "ISC": ("ISC License",),
    "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "Apache-2.0": ("Apache License, Version 2.0",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "Unlicense": (),
}
_GNU_FAMILIES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}


def known_licenses() -> list[tuple[str, str]]:
    """Return ``(license_id, text)`` pairs for all built-in reference texts.

    Notices are listed only in the "Licensed under" form, because the scan normalizes variants such as
    "This work is released under the" to that form.
    """
    names_by_id = {
        license_id: (license_id, *aliases) for license_id, aliases in _license_names()
    }
    licenses = [(ALL_RIGHTS_RESERVED, "All rights reserved.")]
    for license_id, names in names_by_id.items():
        licenses += [
            (license_id, f"Licensed under {name}{suffix}")
            for name, suffix in product(names, ("", " License"))
        ]
    for license_id, text in {**TEXTS, **dict(_gnu_headers())}.items():
        titles = [
            "",
            *(
                article + name
                for name in _NAMES.get(license_id, ())
                for article in ("", "The ")
            ),
        ]
        licenses += [
            (license_id, f"{title}\n{notice}{text}")
            for title, notice in product(titles, ("", licenses[0][1]))
        ]
    return [*licenses, *_long_texts()]


def _long_texts() -> Iterator[tuple[str, str]]:
    """Yield each long license with and without its appendix. GNU texts are "only" unless a notice adds "or later"."""
    for file in sorted(
        (files(__package__) / "long_licenses").iterdir(), key=lambda file: file.name
    ):
        text = file.read_text(encoding="utf-8")
        terms, marker, _ = text.partition(_END_OF_TERMS)
        yield from (
            (file.name.removesuffix(".txt"), variant)
            for variant in dict.fromkeys([text, terms + marker, terms])
        )


def _license_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from _NAMES.items()
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            version_numbers = dict.fromkeys([version, version.removesuffix(".0")])
            aliases = tuple(
                f"{title} {number}"
                for title in (name, family, f"GNU {family}")
                for number in version_numbers
            )
            yield f"{family}-{version}-only", aliases
            yield f"{family}-{version}-or-later", tuple(
                f"{alias} or later" for alias in aliases
            )
    for variant, (version, jurisdiction) in product(_CC_VARIANTS, _CC_VERSIONS.items()):
        name = f"Creative Commons {'-'.join(_CC_TERMS[term] for term in variant.split('-'))} {version}"
        yield f"CC-{variant}-{version}", (name, f"{name} {jurisdiction}")


def _gnu_headers() -> Iterator[tuple[str, str]]:
    for family, (name, versions) in _GNU_FAMILIES.items():
        for version in versions:
            yield f"{family}-{version}-or-later", _GNU_HEADER.format(
                name=name, version=version.removesuffix(".0")
            )
