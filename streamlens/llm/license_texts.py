"""Wording of common licences, by SPDX identifier: grants, headers and notices."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    """A licence, its wording, and the phrases in it that other licences word
    differently: without one of them it is another licence's notice."""

    license: str
    text: str
    telling: tuple[str, ...]


MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so"""
MIT = MIT_GRANT + """, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all copies
    or substantial portions of the Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
    EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
    ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
    OTHER DEALINGS IN THE SOFTWARE."""

BSD_SOURCE = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer."""
BSD_BINARY = """ Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_ADVERTISING = """ All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the organization."""
BSD_NAMES = """ Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""
BSD_AUTHOR = """ The name of the author may not be used to endorse or promote products derived from this software
    without specific prior written permission."""
BSD_DISCLAIMER = """ THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES"""

#: GNU licences: identifier, name, and the ways to write the version.
GNU = (
    ("GPL-2.0", "GNU General Public License", ("2", "2.0")),
    ("GPL-3.0", "GNU General Public License", ("3", "3.0")),
    ("LGPL-2.0", "GNU Library General Public License", ("2", "2.0")),
    ("LGPL-2.1", "GNU Lesser General Public License", ("2.1",)),
    ("LGPL-3.0", "GNU Lesser General Public License", ("3", "3.0")),
    ("AGPL-3.0", "GNU Affero General Public License", ("3", "3.0")),
)


def gnu_notices(license: str, name: str, version: str) -> list[Notice]:
    """Short and long notices of a GNU licence, for one version or later ones too."""
    short = f"This work is licensed under the {name}, version {version}"
    long = ("This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{name}{{}} as published by the Free Software Foundation")
    only, later = (name, version), (name, version, "later")
    return [
        Notice(f"{license}-only", f"{short}.", only),
        Notice(f"{license}-or-later", f"{short} or later.", later),
        Notice(f"{license}-or-later", f"{short} or (at your option) any later version.", later),
        Notice(f"{license}-only", f"{long.format(f' version {version}')}.", only),
        Notice(f"{license}-only", f"{long.format('')}, version {version} of the License.", only),
        Notice(f"{license}-or-later", f"{long.format('')}, either version {version} of the License, or (at your "
               "option) any later version.", later),
    ]


#: Each notice as it usually stands in a document; a licence may have several.
#: A "LicenseRef-BSD" is a BSD licence of which the text doesn't say which.
NOTICES: tuple[Notice, ...] = (
    Notice("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ("Apache License", "2.0")),
    Notice("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS
        OF ANY KIND, either express or implied. See the License for the specific language governing permissions and
        limitations under the License.""", ("Apache License", "2.0")),
    Notice("MIT", "Released under the MIT License.", ("MIT License",)),
    Notice("MIT", MIT, ("shall be included",)),
    Notice("MIT-0", f"{MIT_GRANT}. {MIT_DISCLAIMER}", ("to do so the software is provided",)),
    Notice("X11", f"""{MIT} {MIT_DISCLAIMER} Except as contained in this notice, the name of the copyright holders shall
        not be used in advertising or otherwise to promote the sale, use or other dealings in this Software without
        prior written authorization.""", ("shall be included", "except as contained in this notice")),
    *(notice for license, name, versions in GNU for version in versions
      for notice in gnu_notices(license, name, version)),
    Notice("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0.", ("Mozilla Public License", "2.0")),
    Notice("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
        of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
           ("Mozilla Public License", "2.0")),
    Notice("MPL-1.1", "Licensed under the Mozilla Public License, Version 1.1.", ("Mozilla Public License", "1.1")),
    Notice("MPL-1.1", """The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain a copy of the
        License at http://www.mozilla.org/MPL/""", ("Mozilla Public License", "1.1")),
    Notice("LicenseRef-BSD", "Released under the BSD License.", ("BSD License",)),
    Notice("LicenseRef-BSD", BSD_SOURCE, ("Redistributions of source code",)),
    *(Notice(f"BSD-{n}-Clause", f"Released under the {name} License.", (name,))
      for n in (2, 3, 4) for name in (f"BSD {n}-Clause", f"{n}-Clause BSD", f"BSD-{n}-Clause")),
    Notice("BSD-2-Clause", BSD_SOURCE + BSD_BINARY + BSD_DISCLAIMER, ("distribution this software is provided",)),
    Notice("BSD-3-Clause", BSD_SOURCE + BSD_BINARY + BSD_NAMES, ("endorse or promote products",)),
    Notice("BSD-3-Clause", BSD_SOURCE + BSD_BINARY + BSD_AUTHOR, ("endorse or promote products",)),
    Notice("BSD-4-Clause", BSD_SOURCE + BSD_BINARY + BSD_ADVERTISING + BSD_NAMES,
           ("advertising materials", "endorse or promote products")),
    Notice("ISC", "Released under the ISC License.", ("ISC License",)),
    Notice("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""", ("this permission notice appear in all copies",)),
    Notice("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted. THE SOFTWARE IS PROVIDED "AS IS" """, ("granted the software is provided",)),
    *(Notice(f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", (f"CC {kind} {version}",))
      for version in ("4.0", "3.0", "2.5", "2.0")
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    Notice("LicenseRef-all-rights-reserved", "All rights reserved.", ("All rights reserved",)),
)
