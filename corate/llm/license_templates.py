"""Templates for common public licenses: license texts, file headers and short license statements."""

from typing import NamedTuple


class Template(NamedTuple):
    """One ``form`` of a ``license``. A match must contain all of the ``required`` words."""

    license: str
    form: str
    text: str
    required: str = ""


# Standard license texts and file headers, without their copyright lines.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS
BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version. This program is distributed in the hope that it will be useful, but
WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
PURPOSE. See the GNU {name} for more details."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to
copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means."""

# The short name, full name and version of each GNU license.
_GNU_FAMILY = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
_CREATIVE_COMMONS_TERMS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

TEMPLATES = (
    Template("MIT", "text", _MIT),
    Template("MIT", "statement", "Released under the MIT License", "MIT License"),
    Template("MIT", "statement", "Licensed under the MIT License", "MIT License"),
    Template("Apache-2.0", "header", _APACHE),
    Template(
        "Apache-2.0",
        "statement",
        "Licensed under the Apache License, Version 2.0",
        "Apache 2",
    ),
    Template("BSD-2-Clause", "text", _BSD),
    Template("BSD-3-Clause", "text", f"{_BSD} {_BSD_THIRD_CLAUSE}", "endorse"),
    Template("ISC", "text", _ISC, "fee"),
    Template("MPL-2.0", "header", _MOZILLA, "Mozilla"),
    Template("Unlicense", "text", _UNLICENSE),
    Template(
        "All-Rights-Reserved", "statement", "All rights reserved", "all rights reserved"
    ),
    *(
        Template(
            short_name,
            form,
            text.format(name=name, version=version),
            f"GNU {name} {version}",
        )
        for short_name, name, version in _GNU_FAMILY
        for form, text in (
            ("header", _GNU),
            ("statement", "Licensed under the GNU {name}, version {version}"),
        )
    ),
    *(
        Template(
            f"CC-{terms}-4.0",
            "statement",
            f"Licensed under CC {terms} 4.0",
            f"CC {terms} 4",
        )
        for terms in _CREATIVE_COMMONS_TERMS
    ),
)
