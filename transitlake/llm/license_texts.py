"""Texts of public licences and the notices that name a licence.

Short texts stand here, long ones in the folder ``licenses``, one file per SPDX name.
"""

from __future__ import annotations

import re
from importlib.resources import files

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

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF
USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.

"""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission.

"""
_BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED
TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

#: SPDX name, usual titles and licence text, without copyright lines.
_LICENSES = (
    ("MIT", ("", "MIT License", "The MIT License", "The MIT License (MIT)"), _MIT),
    ("ISC", ("", "ISC License"), _ISC),
    ("BSD-2-Clause", ("", "BSD 2-Clause License"), _BSD_OPENING + _BSD_WARRANTY),
    ("BSD-3-Clause", ("", "BSD 3-Clause License"), _BSD_OPENING + _BSD_NAMES + _BSD_WARRANTY),
)
_LONG_TEXTS = ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0")
_TERMS_END = "END OF TERMS AND CONDITIONS"
#: Places where published copies of the GNU licences differ: each tuple's (pattern, replacement) go together.
_REVISIONS = (
    ((r"51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),),
    ((r"write\s+to\s+the\s+Free\s+Software\s+Foundation, Inc.,\s+51 Franklin[^.]*USA", "see <https://www.gnu.org/licenses/>"),
     (r"51 Franklin[^.\n]*USA", "<https://fsf.org/>"), (r"Ty Coon", "Moe Ghoul")),
    ((r"GNU\s+Lesser", "GNU Library"),),
    ((r"licenses/why-not-lgpl", "philosophy/why-not-lgpl"),),
)


def _long_forms(name: str) -> set[str]:
    """The text as published, in its revisions, also without the advice after its terms."""
    forms = {files(__package__).joinpath("licenses", f"{name}.txt").read_text(encoding="utf-8")}
    for changes in _REVISIONS if name.startswith("GPL") else ():
        for form in list(forms):
            for pattern, replacement in changes:
                form = re.sub(pattern, replacement, form)
            forms.add(form)
    return forms | {form.partition(_TERMS_END)[0] + end for form in forms for end in ("", _TERMS_END)}


#: (SPDX name, whole text), with and without a title, and with numbered or unnumbered conditions.
FULL_TEXTS = [(name, f"{title}\n{form}") for name, titles, text in _LICENSES for title in titles
              for form in sorted({text, re.sub(r"(?m)^\d\. ", "* ", text)})]
FULL_TEXTS += [(name, form) for name in _LONG_TEXTS for form in sorted(_long_forms(name))]

#: SPDX name to the ways a notice names the licence.
NOTICE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache 2.0"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL v2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL v3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL v3"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
#: What a notice says around the name.
NOTICE_FORMS = (
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
    "This work is licensed under {}", "This work is licensed under the {}",
    "This work is licensed under a {}", "This project is licensed under the {}",
    "This software is released under the {}", "SPDX-License-Identifier: {}",
)
