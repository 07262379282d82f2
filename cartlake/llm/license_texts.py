"""Default templates for the license scanner: key phrases, short notices and public license texts."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A labeled text to scan for. A ``phrase`` is reported on every exact match; others need sufficient coverage."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    LicenseTemplate("cc-by", "cc by", phrase=True),
    LicenseTemplate("gpl", "general public license", phrase=True),
    LicenseTemplate("reserved", "all rights reserved", phrase=True),
)

# The names that notices use for each license.
_LICENSE_NAMES = {
    "mit": ("the MIT License",),
    "apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "bsd-2-clause": ("the BSD 2-Clause License",),
    "bsd-3-clause": ("the BSD 3-Clause License",),
    "isc": ("the ISC License",),
    "mpl-2.0": ("the Mozilla Public License 2.0",),
    "gpl-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2"),
    "gpl-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3"),
    "lgpl-3.0": ("the GNU Lesser General Public License, version 3",),
    "agpl-3.0": ("the GNU Affero General Public License, version 3",),
    "cc0-1.0": ("CC0 1.0",),
    "cc-by-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "cc-by-sa-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0"),
    "cc-by-nd-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "cc-by-nc-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "cc-by-nc-sa-4.0": (
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "cc-by-nc-nd-4.0": (
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

NOTICES = (
    *(
        LicenseTemplate(label, f"under {name}")
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {label}")
        for label in _LICENSE_NAMES
    ),
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_NO_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public
License as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more
details."""

LICENSE_TEXTS = (
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("apache-2.0", _APACHE),
    LicenseTemplate("bsd-2-clause", _BSD),
    LicenseTemplate("bsd-3-clause", f"{_BSD} {_NO_ENDORSEMENT}"),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("mpl-2.0", _MOZILLA),
    LicenseTemplate("unlicense", _UNLICENSE),
    LicenseTemplate("gpl-2.0", _GNU.format("General", "2")),
    LicenseTemplate("gpl-3.0", _GNU.format("General", "3")),
    LicenseTemplate("lgpl-2.1", _GNU.format("Lesser General", "2.1")),
    LicenseTemplate("lgpl-3.0", _GNU.format("Lesser General", "3")),
    LicenseTemplate("agpl-3.0", _GNU.format("Affero General", "3")),
)

TEMPLATES = PHRASES + NOTICES + LICENSE_TEXTS
