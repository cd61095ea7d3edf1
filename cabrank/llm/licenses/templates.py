"""Labeled names, standard notices and short texts of common public licenses."""

# Phrases that are reported at every occurrence, regardless of context.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)

_LICENSE_NAMES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("apache-2.0", "Apache License 2.0"),
    ("bsd-2-clause", "BSD 2-Clause"),
    ("bsd-3-clause", "BSD 3-Clause"),
    ("cc-by", "Creative Commons Attribution"),
    ("cc0", "CC0 1.0"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl-2.0", "GNU General Public License, version 2"),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("isc", "ISC License"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "MIT License"),
    ("mpl-2.0", "Mozilla Public License Version 2.0"),
)

_SPDX_TAGS = tuple(
    (label, f"SPDX-License-Identifier: {label}")
    for label in (
        "agpl",
        "apache-2.0",
        "gpl-2.0",
        "gpl-3.0",
        "isc",
        "lgpl",
        "mit",
        "mpl-2.0",
        "unlicense",
    )
)

_CC_CONDITIONS = {
    "nc": "NonCommercial",
    "nc-nd": "NonCommercial-NoDerivatives",
    "nc-sa": "NonCommercial-ShareAlike",
    "nd": "NoDerivatives",
    "sa": "ShareAlike",
}
_CREATIVE_COMMONS = tuple(
    (f"cc-by-{codes}", license_name)
    for codes, conditions in _CC_CONDITIONS.items()
    for license_name in (f"CC BY-{codes}", f"Creative Commons Attribution-{conditions}")
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the
GNU {name} Public License for more details."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

TEMPLATES = (
    *_LICENSE_NAMES,
    *_SPDX_TAGS,
    *_CREATIVE_COMMONS,
    ("agpl", _GNU_NOTICE.format(name="Affero General", version="3")),
    ("apache-2.0", _APACHE_NOTICE),
    ("bsd-2-clause", _BSD_TWO_CLAUSES),
    ("bsd-3-clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    ("gpl-2.0", _GNU_NOTICE.format(name="General", version="2")),
    ("gpl-3.0", _GNU_NOTICE.format(name="General", version="3")),
    ("isc", _ISC_GRANT),
    ("lgpl", _GNU_NOTICE.format(name="Lesser General", version="2.1")),
    ("lgpl", _GNU_NOTICE.format(name="Lesser General", version="3")),
    ("mit", _MIT_GRANT),
    ("mpl-2.0", _MOZILLA_NOTICE),
    ("unlicense", _UNLICENSE_GRANT),
)
