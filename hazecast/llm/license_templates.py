"""Text templates for licence detection, keyed by SPDX identifier.

The templates are the licences' public notices, standard headers and texts. Braces mark required phrases, which
distinguish a licence from related ones. A match must contain them, however similar the rest of the text is.
"""

from collections import defaultdict
from collections.abc import Iterator

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = (
    ("GPL-1.0", "GNU General Public License", "1"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.0", "GNU Library General Public License", "2"),
    ("LGPL-2.0", "GNU Lesser General Public License", "2"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)
_GNU_GRANT = "{NAME} as published by the Free Software Foundation; either {version NUMBER} of the License"
_GNU_HEADER = f"""
This program is free software; you can redistribute it and/or modify it under the terms of the {_GNU_GRANT}, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the NAME for more details.
"""

_APACHE_HEADER = """
Licensed under the {Apache License, Version 2.0} (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_MIT_GRANT = """
Permission is hereby granted, {free of charge}, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction
"""
_MIT_TERMS = """
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED
TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in {binary form must} reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_THIRD_CLAUSE = """
nor the names of its contributors may be used to {endorse or promote} products derived from this software without
specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose {with or without fee} is hereby
granted, provided that the above copyright notice and this permission notice {appear in all copies}.
"""

_MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_TEMPLATES_BY_LICENSE = {
    "Apache-2.0": (
        "{Apache License, Version 2.0}",
        "{www.apache.org/licenses/LICENSE-2.0}",
        _APACHE_HEADER,
    ),
    "MIT": ("{under the MIT License}", _MIT_GRANT, _MIT_GRANT + _MIT_TERMS),
    "MIT-0": ("{MIT No Attribution}",),
    "BSD-2-Clause": ("{BSD 2-Clause License}", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    "BSD-3-Clause": (
        "{BSD 3-Clause License}",
        _BSD_THIRD_CLAUSE,
        f"{_BSD_CONDITIONS}3. Neither the name of the copyright holder{_BSD_THIRD_CLAUSE}{_BSD_DISCLAIMER}",
    ),
    "ISC": ("{under the ISC License}", _ISC_GRANT),
    "MPL-2.0": (
        "{Mozilla Public License, v. 2.0}",
        "{Mozilla Public License Version 2.0}",
        _MOZILLA_HEADER,
    ),
    "Unlicense": (
        "This is {free and unencumbered} software released into the public domain",
    ),
    "CC0-1.0": ("{CC0 1.0 Universal}", "{creativecommons.org/publicdomain/zero/1.0}"),
}


def _as_required_phrase(notice: str) -> str:
    return "{" + notice + "}"


def _expand_license_families() -> Iterator[tuple[str, tuple[str, ...]]]:
    for code, name in _CREATIVE_COMMONS.items():
        yield f"CC-{code}-4.0", (
            _as_required_phrase(f"CC {code} 4.0"),
            _as_required_phrase(f"Creative Commons {name} 4.0"),
        )
    for spdx_id, name, version in _GNU:
        templates = (
            _as_required_phrase("NAME, version NUMBER"),
            _GNU_GRANT,
            _GNU_HEADER,
        )
        yield spdx_id, tuple(
            template.replace("NAME", name).replace("NUMBER", version)
            for template in templates
        )


def _build_templates() -> dict[str, tuple[str, ...]]:
    templates = defaultdict(tuple, _TEMPLATES_BY_LICENSE)
    for spdx_id, family_templates in _expand_license_families():
        templates[spdx_id] += family_templates
    tagged = {
        name: (*texts, _as_required_phrase(f"SPDX-License-Identifier: {name}"))
        for name, texts in templates.items()
    }
    return tagged | {
        "LicenseRef-All-Rights-Reserved": (_as_required_phrase("All rights reserved"),)
    }


TEMPLATES = _build_templates()
