"""Standard notices for common licenses and the full text of short ones, keyed by SPDX identifier."""

_GNU = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Creative Commons versions, mapped to each version's name for the no-derivatives term.
_NO_DERIVATIVES = {
    "2.0": "NoDerivs",
    "2.5": "NoDerivs",
    "3.0": "NoDerivs",
    "4.0": "NoDerivatives",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE"""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE"""

# Phrases that name a license, including the version if it has more than one.
_LICENSE_NAMES = {
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "Artistic-1.0": [],
    "MIT": ["under the MIT License"],
    "BSD-2-Clause": ["under the BSD 2-Clause License"],
    "BSD-3-Clause": ["under the BSD 3-Clause License"],
    "ISC": ["under the ISC License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1", "Mozilla Public License, v. 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", "Mozilla Public License, v. 2.0"],
    "Unlicense": [],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        name: [f"{title}, version {version}"] for name, (title, version) in _GNU.items()
    },
    **{
        f"CC-{terms}-{version}": [
            f"CC {terms} {version}",
            f"Creative Commons {title.replace('NoDerivatives', wording)} {version}",
        ]
        for terms, title in _CREATIVE_COMMONS.items()
        for version, wording in _NO_DERIVATIVES.items()
    },
}

_LICENSE_TEXTS = {
    "Apache-2.0": [
        "under the Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "Artistic-1.0": [
        "The name of the Copyright Holder may not be used to endorse or promote products derived "
        "from this software without specific prior written permission. 10. THIS PACKAGE IS PROVIDED"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        _MIT,
    ],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission",
        # Distinguishes this license from BSD-2-Clause regardless of who the third clause names.
        "be used to endorse or promote products derived from this software without specific prior "
        "written permission",
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice",
        _ISC,
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    **{
        name: [
            f"{title} as published by the Free Software Foundation, either version {version}"
        ]
        for name, (title, version) in _GNU.items()
    },
}

_NAMES_WITH_SPDX_TAGS = {
    name: [*texts, f"SPDX-License-Identifier: {name}"]
    for name, texts in _LICENSE_NAMES.items()
}

NOTICES = {
    name: [*texts, *_LICENSE_TEXTS.get(name, ())]
    for name, texts in _NAMES_WITH_SPDX_TAGS.items()
}
NOTICES["LicenseRef-All-Rights-Reserved"] = ["All rights reserved"]

# Phrases that distinguish related licenses, so they must match exactly in notices that contain them.
DISTINGUISHING_PHRASES = _NAMES_WITH_SPDX_TAGS | {
    name: [*_NAMES_WITH_SPDX_TAGS[name], title, f"version {version}"]
    for name, (title, version) in _GNU.items()
}

# Passages in a license text that only cross-reference other licenses.
MENTIONS = (
    "means either the GNU General Public License, Version 2.0, the GNU Lesser General Public "
    "License, Version 2.1, the GNU Affero General Public License, Version 3.0",
    "refer to the ordinary GNU General Public License, version 2",
)
