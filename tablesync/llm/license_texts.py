"""Wordings of common licence notices, by SPDX identifier."""

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

GNU = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""

GNU_ONLY = """This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {},
version {}, as published by the Free Software Foundation."""

CC0 = """To the extent possible under law, the person who associated CC0 with this work has waived all copyright and
related or neighboring rights to this work."""

MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

#: The GNU licences: what their headers call the work and the licence, and the version.
GNU_LICENSES = {
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
    "GPL-2.0": ("program", "General Public License", "2"),
    "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.0": ("library", "Library General Public License", "2"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "Lesser General Public License", "3"),
}

#: The Creative Commons licences by what stands between "CC" and the version.
CC_LICENSES = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-SA": "Attribution-ShareAlike",
}

#: How notices name each licence, besides its identifier. Articles, case and punctuation do not matter, nor does ".0".
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache v2"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "ISC": ["ISC License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL v2"],
}
for _part, _words in CC_LICENSES.items():
    NAMES[f"CC-{_part}-4.0"] = [
        f"{_lead} 4.0{_end}" for _lead in (f"CC {_part}", f"Creative Commons {_words}") for _end in ("", " License", " International", " International License")]
for _name, (_, _words, _version) in GNU_LICENSES.items():
    _short = _name.split("-")[0]
    NAMES[_name] = [
        f"{_called}{_end}"
        for _called in (_name, f"{_short}v{_version}", f"{_short} v{_version}", f"{_short} version {_version}", *(
            f"{_gnu}{_words}{_joint}{_version}" for _gnu in ("GNU ", "") for _joint in (", version ", " v", " ")))
        for _end in ("", " only", " or later")]

#: Pairs of identifier and each way to name it.
CALLED = [(name, called) for name, ways in NAMES.items() for called in dict.fromkeys([name, *ways])]

#: One-line notices name the licence in one of these ways.
SHORT_FORMS = (
    "This work is licensed under {}.", "SPDX-License-Identifier: {}", "Subject to the terms of {}.", "Marked with {}.",
    *(f"{verb} under {terms}{{}}." for terms in ("", "the terms of ", "either of ")
      for verb in ("Licensed", "Released", "Distributed", "Published", "Provided", "Available", "Shared", "Offered")),
)

#: All templates as pairs of identifier and wording.
TEMPLATES = [
    ("MIT", MIT), ("ISC", ISC), ("Apache-2.0", APACHE), ("MPL-2.0", MPL), ("CC0-1.0", CC0), ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """ Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""),
    *((name, header.format(*words)) for name, words in GNU_LICENSES.items() for header in (GNU, GNU_ONLY)),
    *((name, form.format(called)) for name, called in CALLED for form in SHORT_FORMS),
]
